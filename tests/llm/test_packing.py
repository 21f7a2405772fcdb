"""Tests that sequence packing preserves all tokens and follows best-fit decreasing placement."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stopclock.llm import packing, queries
from stopclock.llm.vocabulary import resolve_tokenizer_path
from tests.brute_force import group_by
from tests.builders import make_df
from tests.comparing import collect_records, values
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def reference_chunks(
    tokenizer_path: str, rows: list[tuple], window: int
) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    ids_with_eos = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    return [
        (doc_id, start, len(ids), ids[start : start + window].tobytes())
        for (doc_id, _), ids in zip(rows, ids_with_eos)
        for start in range(0, len(ids), window)
    ]


def sequence_lengths(pieces: list[dict]) -> list[int]:
    lengths = []
    for sequence_pieces in group_by(
        pieces, lambda piece: piece["sequence_id"]
    ).values():
        lengths.append(0)
        for piece in sorted(sequence_pieces, key=lambda piece: piece["offset"]):
            assert piece["offset"] == lengths[-1]
            lengths[-1] += piece["length"]
    return lengths


def test_query_packs_each_token_once_with_low_padding(
    spark, sample_dir, sample_texts, path
):
    pieces = collect_records(queries.sequence_packing(spark, sample_dir))
    expected = reference_chunks(path, list(sample_texts.items()), 4096)
    assert sorted(
        (p["doc_id"], p["start"], p["doc_tokens"], p["ids_crc32"]) for p in pieces
    ) == [(*metadata, zlib.crc32(ids)) for *metadata, ids in sorted(expected)]
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


def test_handles_edge_case_rows_across_shards(path, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [
        (None, "no id"),
        (1, None),
        (2, " \n"),
        (3, generate_text(1, 20_000)),
        (4, "a " * 63),
    ]
    rows += [(5, "twice over")] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(rows), "start", "length", "ids"
    )
    pieces_df = with_conflicting_columns(
        packing.split_into_pieces(docs_df, path, 2, window=64),
        "shard",
        "offset",
        "piece",
    )
    packed_df = packing.pack_pieces(pieces_df, shards=3, window=64)
    assert values(
        packed_df, "doc_id", "start", "doc_tokens", "ids"
    ) == reference_chunks(path, rows, 64)
    assert max(sequence_lengths(collect_records(packed_df))) == 64


def test_empty_input_returns_no_rows():
    assert queries.packing_plan(make_documents_df([])).isEmpty()


@pytest.mark.parametrize("window", [1, 64, 100])
def test_open_sequences_selects_best_fit(window):
    rng, sequences, fill_levels = (
        random.Random(window),
        packing.OpenSequences(window),
        [],
    )
    for length in sorted((rng.randint(1, window) for _ in range(500)), reverse=True):
        expected_offset = max(
            (fill for fill in fill_levels if fill + length <= window), default=0
        )
        sequence_id, offset = sequences.place(length)
        fill_levels += [0] * (sequence_id == len(fill_levels))
        assert offset == fill_levels[sequence_id] == expected_offset
        fill_levels[sequence_id] += length


def test_pads_sequences_unless_length_is_power_of_two():
    def pack_and_assemble(*lengths: int) -> list[list[int]]:
        rows = [(n, 0, n, np.full(n, n, "<u4").tobytes()) for n in lengths]
        pieces_df = make_df(rows, "doc_id long, start long, length long, ids binary")
        sequences_df = packing.assemble_sequences(
            packing.pack_pieces(pieces_df, 1, 8), 9, window=8
        )
        return [
            np.frombuffer(ids, "<u4").tolist() for ids in values(sequences_df, "ids")
        ]

    assert pack_and_assemble(1, 4, 6) == [[4] * 4, [6] * 6 + [1, 9]]
    assert pack_and_assemble(2, 3, 5, 6) == [[5] * 5 + [3] * 3, [6] * 6 + [2] * 2]
