"""Batch encoding and decoding from a tokenizer file, matching the ``tokenizers`` library's output.

The library spends most of its time tracking offsets and processing repeated words. The two common
byte-level pipelines never merge across the start of a whitespace run. For those, a batch is split
into words at these boundaries, deduplicated, and encoded with vectorized BPE merges. Unusual words
and all other pipelines fall back to the library.
"""

from __future__ import annotations

import json
import os
import unicodedata
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stopclock.llm.ragged import (
    lengths_to_offsets,
    build_list_array,
    build_string_array,
    flatten_to_bytes,
    flat_map_distinct,
    interleave,
)
from stopclock.llm.tasks import PerWorker, iter_values, find_true_runs

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Each pipeline's pre-tokenization regex for plain words, and its steps in the tokenizer config.
_LOSSLESS_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)
_LOSSLESS_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_LOWER_CASE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "pattern": {"Regex": _LOWER_CASE_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_MAX_PLAIN_WORD_LENGTH = 96
_MERGE_BATCH_SIZE = 2**15


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def broadcast_vocabulary(spark: SparkSession, path: str) -> PerWorker[Vocabulary]:
    """Broadcast a tokenizer file's vocabulary, so executors do not need a copy of the file."""
    return PerWorker(spark, Vocabulary, Path(path).read_text(encoding="utf-8"))


def is_lossless(path: str) -> bool:
    """Return whether the file defines a byte-level BPE that round-trips text unchanged."""
    return _matches_bpe_config(json.loads(Path(path).read_bytes()), _LOSSLESS_STEPS)


class Vocabulary:
    """A tokenizer that adds no special tokens, and neither truncates nor pads."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._spellings = _spellings(self._library.get_vocab())
        self.token_bytes = pc.binary_length(self._spellings).to_numpy()
        self.smallest_id_type = np.min_scalar_type(len(self._spellings))

        self._lower_case = _matches_bpe_config(config, _LOWER_CASE_STEPS)
        is_supported = self._lower_case or _matches_bpe_config(config, _LOSSLESS_STEPS)
        self._merges = _MergeRules(config["model"]) if is_supported else None
        self._unusual = _build_fallback_pattern(
            {token["content"][0] for token in config["added_tokens"]}
        )
        spaces = filter(str.isspace, map(chr, range(2**16)))
        self._may_end_space = np.isin(
            np.arange(256), [space.encode()[-1] for space in spaces]
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token IDs. The input must not contain nulls."""
        if not self._merges:
            return self._ask_library(texts)
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = self.word_edges(data, text_offsets)
        words = build_list_array(
            build_string_array(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )
        return flat_map_distinct(words, self._encode_words)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode lists of byte-level token IDs, skipping unknown IDs and replacing invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        )
        tokens_by_text = build_list_array(
            tokens, lengths_to_offsets(ids.value_lengths().fill_null(0))
        )
        byte_strings = iter_values(pc.binary_join(tokens_by_text, b""))
        return pa.array(
            (text.decode(errors="replace") for text in byte_strings), pa.string()
        )

    def word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets no token spans: text boundaries, and whitespace known to end a word."""
        before_space = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[before_space + 1] = ~self._may_end_space[data[before_space]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        needs_fallback = np.array(pc.match_substring_regex(words, self._unusual))
        needs_fallback |= pc.binary_length(words).to_numpy() > _MAX_PLAIN_WORD_LENGTH
        merged = flat_map_distinct(
            self._pieces(words.filter(~needs_fallback)), self._merges.apply
        )
        return interleave(
            needs_fallback, self._ask_library(words.filter(needs_fallback)), merged
        )

    def _pieces(self, words: pa.StringArray) -> pa.ListArray:
        if self._lower_case:
            delimited = pc.replace_substring_regex(
                pc.utf8_lower(words), _LOWER_CASE_SPLIT_PATTERN, r"\0 "
            )
            return pc.ascii_split_whitespace(delimited)
        return pc.split_pattern(
            pc.replace_substring_regex(words, _LOSSLESS_SPLIT_PATTERN, "\\0\v"), "\v"
        )

    def _ask_library(self, texts: pa.StringArray) -> pa.ListArray:
        encode = self._library.encode
        return pa.array(
            (encode(t, add_special_tokens=False).ids for t in iter_values(texts)),
            TOKEN_IDS_TYPE,
        )


class _MergeRules:
    """The merge rules of a byte-level BPE model."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._inner = np.array([vocab[symbol] for symbol in _byte_alphabet()])
        self._final = np.array([vocab[symbol + suffix] for symbol in _byte_alphabet()])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs])

    def apply(self, pretokens: pa.StringArray) -> pa.ListArray:
        """Repeatedly merge each pre-token's best-ranked pair until no rule applies."""
        starts = range(0, len(pretokens) + 1, _MERGE_BATCH_SIZE)
        return pa.concat_arrays(
            [self._merge(pretokens.slice(start, _MERGE_BATCH_SIZE)) for start in starts]
        )

    def _merge(self, pretokens: pa.StringArray) -> pa.ListArray:
        """Merge equal-length pre-tokens as one matrix, adding shorter ones as merges narrow it."""
        data, offsets = flatten_to_bytes(pretokens)
        starts, widths = offsets[:-1], np.diff(offsets)
        max_width = widths.max(initial=0)
        no_merge_rank = len(self._merged)
        result = np.full(len(data), -1, np.int32)
        active_starts = starts[:0]
        ids = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = starts[widths == width]
            new_bytes = data[new_starts[:, None] + columns]
            new_ids = np.hstack(
                [self._inner[new_bytes[:, :-1]], self._final[new_bytes[:, -1:]]]
            )
            active_starts = np.concatenate([active_starts, new_starts])
            ids = np.concatenate([ids, new_ids])
            ranks = self._pairs.get_indexer((ids[:, :-1] << 32 | ids[:, 1:]).ravel())
            ranks = np.where(ranks < 0, no_merge_rank, ranks).reshape(
                len(ids), width - 1
            )
            ranks = np.pad(ranks, ((0, 0), (0, 1)), constant_values=no_merge_rank)
            merge_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(ids)), merge_pos]
            done = best_rank == no_merge_rank
            result[active_starts[done, None] + columns] = ids[done]
            active_starts = active_starts[~done]
            ids = ids[~done]
            merge_pos = merge_pos[~done]
            best_rank = best_rank[~done]
            ids = np.where(columns[:-1] < merge_pos[:, None], ids[:, :-1], ids[:, 1:])
            ids[np.arange(len(ids)), merge_pos] = self._merged[best_rank]
        return build_list_array(
            result[result >= 0], lengths_to_offsets(result >= 0)[offsets]
        )


def _matches_bpe_config(config: dict, expected_steps: list[dict]) -> bool:
    """Return whether a tokenizer is a standard BPE with the expected preprocessing steps."""
    model, steps = config["model"], []
    for component, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[component]:
            steps += config[component].get(steps_key, [config[component]])
    added_tokens_span_whitespace = any(
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    return (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and model["vocab"].keys() >= set(_byte_alphabet())
        and len(set(map(str, model["merges"]))) == len(model["merges"]) > 0
        and not added_tokens_span_whitespace
        and len(steps) == len(expected_steps)
        and all(
            expected.items() <= step.items()
            for step, expected in zip(steps, expected_steps)
        )
    )


def _build_fallback_pattern(reserved_chars: set[str]) -> str:
    """Build a regex matching fallback words: those with a whitespace run or an unusual character."""

    def is_plain(character: str) -> bool:
        """Check that category and lowercasing are stable across Unicode versions, with no composition."""
        category = unicodedata.category(character)
        return character in " \n" or (
            category[0] in "LNPS"
            and category == unicodedata.ucd_3_2_0.category(character)
            and len(character.lower()) == 1
            and unicodedata.is_normalized("NFC", character)
            and "SEONG" not in unicodedata.name(character, "")
            and character not in reserved_chars
        )

    spans = zip(
        *find_true_runs(
            np.array([is_plain(chr(codepoint)) for codepoint in range(2**16)])
        )
    )
    return (
        r"\s\s|[^"
        + "".join(rf"\x{{{start:x}}}-\x{{{end - 1:x}}}" for start, end in spans)
        + "]"
    )


def _byte_alphabet() -> str:
    """Return the vocabulary character for each byte. Visible characters map to themselves."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


def _spellings(vocab: dict[str, int]) -> pa.BinaryArray:
    """Return each token's bytes, indexed by ID and followed by an empty sentinel entry."""
    char_to_byte = {character: byte for byte, character in enumerate(_byte_alphabet())}
    bytes_by_id = [b""] * (max(vocab.values()) + 2)
    for token, token_id in vocab.items():
        in_alphabet = char_to_byte.keys() >= set(token)
        bytes_by_id[token_id] = (
            bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
        )
    return pa.array(bytes_by_id, pa.binary())
