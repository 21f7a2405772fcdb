"""Helpers for handling Arrow string and list arrays as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_to_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row offsets of ``texts``, which must have no nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts))
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int32)[texts.offset]
    return np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from ascending byte ``offsets``, which must not split a character."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat ``values`` and ascending ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Take the next of ``true_values`` where ``mask`` is set, else the next of ``false_values``."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def flat_map_distinct(
    lists: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``expand`` over each list, expanding each distinct item only once."""
    items = lists.flatten().dictionary_encode()
    expanded = expand(items.dictionary).take(items.indices)
    offsets = lengths_to_offsets(expanded.value_lengths())[
        lengths_to_offsets(lists.value_lengths())
    ]
    return build_list_array(expanded.flatten(), offsets)
