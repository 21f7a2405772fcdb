"""Tests that BPE encoding and decoding exactly match the tokenizers library."""

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopclock.llm import queries
from stopclock.llm.bpe import find_chunk_boundaries, decode_documents, encode_documents
from stopclock.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.builders import make_df
from tests.comparing import values
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\v",
        "\x1c",
        "\x00",
        "\xa0",
        "\N{EM SPACE}",
    ),
    *("a", "Word", "it", "'s", "'LL", "'", "12", "½", ".", "!?", "<", "<|endoftext|>"),
    *(
        "é",
        "à",
        "e\N{COMBINING ACUTE ACCENT}",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "日本語",
        "한",
        "😀",
        "aaaaaaa",
    ),
]
edge_case_texts = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join) | st.text()
)


def encode_with_library(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.ENCODING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(
    scope="module", params=[queries.ENCODING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def both(request) -> tuple[Vocabulary, Tokenizer]:
    definition = Path(resolve_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Vocabulary(definition), Tokenizer.from_str(definition)


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(edge_case_texts, max_size=8))
def test_vocabulary_encoding_matches_library(both, texts):
    vocabulary, tokenizer = both
    assert vocabulary.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == encode_with_library(tokenizer, texts)


def test_vocabulary_character_classes_match_library(both):
    vocabulary, tokenizer = both
    characters = [
        chr(codepoint) for codepoint in range(2**16) if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [f"a{c}b 1{c}2 .{c}{c}" for c in characters]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_library(
        tokenizer, texts
    )


def test_unsupported_pipeline_falls_back_to_library_without_truncation(path):
    definition = json.loads(Path(path).read_bytes())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    expected = encode_with_library(
        Tokenizer.from_str(json.dumps(definition)), ["one two three"]
    )
    definition["truncation"] = {
        "max_length": 1,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    actual = Vocabulary(json.dumps(definition)).encode(pa.array(["one two three"]))
    assert actual.to_pylist() == expected


def test_round_trip_query_matches_library(spark, sample_dir, sample_texts, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for doc_id, ids in zip(
            sample_texts, encode_with_library(library, list(sample_texts.values()))
        )
    ]
    result_df = queries.bpe_round_trip(spark, sample_dir).drop("reused_bytes")
    assert values(result_df) == sorted(expected)


def test_repairs_chunk_boundaries_inside_words_whitespace_and_special_tokens(
    path, library
):
    shared_text = "".join(
        a + b for a in EDGE_CASE_FRAGMENTS for b in EDGE_CASE_FRAGMENTS
    ) + generate_text(1, 300)
    unspaced_text = generate_text(2, 300).replace(" ", "")
    texts = [
        generate_text(n, n)
        + shared_text[n * 7 :]
        + generate_text(-n, 5)
        + unspaced_text[n:]
        for n in range(8)
    ]
    actual = values(
        encode_documents(make_documents_df(enumerate(texts)), path, chunk_bytes=12)
    )
    assert [ids for _, ids, _ in actual] == encode_with_library(library, texts)
    assert all(
        reused_bytes > 0.9 * len(text.encode())
        for (*_, reused_bytes), text in zip(actual, texts)
    )


def test_handles_edge_case_rows(path, library):
    long_text = generate_text(3, 100_000)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"x{long_text}"),
        (5, "a"),
        (5, "b"),
    ]
    rows += [(6, "twice over")] * 2 + [(7, "a hot row")] * 3000
    docs_df = with_conflicting_columns(
        make_documents_df(rows), "ids", "row_key", "reused", "decoded"
    )
    result_df = encode_documents(docs_df, path, decoded=True)
    assert values(result_df, "doc_id", "decoded", "ids") == [
        (doc_id, text or "", *encode_with_library(library, [text or ""]))
        for doc_id, text in rows
    ]


def test_empty_input_returns_no_rows(path):
    assert encode_documents(make_documents_df([]), path).isEmpty()


def test_decoding_arbitrary_ids_matches_library(path, library):
    id_lists = [
        [],
        [50256, 64],
        [127],
        [172, 253, 64],
        [64, 60_000],
        list(range(0, 50257, 7)),
    ]
    encoded_df = make_df(
        [*enumerate(id_lists), (8, None), (9, [None, -5, 64])],
        "number int, ids array<int>",
    )
    actual = [
        text for _, text in values(decode_documents(encoded_df, path), "number", "text")
    ]
    assert actual == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="lossless"):
        encode_documents(
            make_documents_df([]), resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        )


def test_chunk_boundaries_are_content_defined():
    text = generate_text(4, 3000).encode()
    boundaries = find_chunk_boundaries(text, 256)
    shifted = find_chunk_boundaries(b"seven b" + text, 256)
    assert (
        len(set(boundaries) - {boundary - 7 for boundary in shifted})
        <= 2
        < len(boundaries) / 20
    )
