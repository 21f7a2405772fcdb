"""Tests for deduplicating lines, paragraphs and passages while keeping the first occurrence."""

import random
import re
import unicodedata

import pytest
from pyspark.sql.functions import col

from stopclock.llm import queries
from stopclock.llm.substring_dedup import (
    UnitConfig,
    cut_spans,
    remove_duplicate_spans,
    find_duplicate_units,
    deduplicate_substrings,
)
from tests.comparing import collect_records, values
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

BOILERPLATE = "Subscribe to our café newsletter"


def find_repeated_word_offsets(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return the start offsets of words in previously seen lines or passages, using brute force."""
    first_seen = {}
    duplicate_offsets = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        words, units = [], []
        for line in re.finditer(".+", text):
            line_words = list(re.compile(r"\S+").finditer(text, *line.span()))
            for word in line_words:
                words.append(word)
                if len(words) >= 50:
                    units.append(words[-50:])
            if line_words and len(line_words) != 50:
                units.append(line_words)
        for unit in units:
            normalised = unicodedata.normalize(
                "NFC", " ".join(word[0] for word in unit)
            ).casefold()
            first_seen.setdefault(normalised, (doc_id, unit[-1].end()))
            duplicate_offsets[doc_id] |= {
                w.start() for w in unit if (doc_id, w.start()) > first_seen[normalised]
            }
    return duplicate_offsets


def test_query_matches_brute_force_and_reports_removed_spans(
    spark, sample_dir, sample_texts
):
    expected = find_repeated_word_offsets(sample_texts)
    actual = {}
    for row in collect_records(queries.substring_dedup(spark, sample_dir)):
        original = sample_texts[row["doc_id"]]
        removed_offsets = {
            i for span in row["removed"] for i in range(span["start"], span["end"])
        }
        assert row["text"] == "".join(
            c for i, c in enumerate(original) if i not in removed_offsets
        )
        actual[row["doc_id"]] = {
            word.start() for word in re.finditer(r"\S+", original)
        } & removed_offsets
        assert row["removed_chars"] == len(removed_offsets)
        assert row["removed_words"] == len(actual[row["doc_id"]])
    assert actual == expected


def test_lines_of_any_length_match_after_normalising():
    variant = unicodedata.normalize("NFD", BOILERPLATE.upper()).replace(" ", " \t")
    docs_df = make_documents_df(
        [
            (2, f"😀 Yes.\r\n{variant}\r\nYes."),
            (1, f"Yes.\n{BOILERPLATE}\n{BOILERPLATE}"),
        ]
    )
    assert values(
        remove_duplicate_spans(docs_df),
        "doc_id",
        "text",
        "removed.start",
        "has_passage",
    ) == [
        (1, f"Yes.\n{BOILERPLATE}", [5 + len(BOILERPLATE)], False),
        (2, "😀 Yes.", [6], False),
    ]


@pytest.mark.parametrize("line", ["Read more.", "Advertisement", "*"])
def test_frequent_short_line_is_kept_only_in_first_document(line):
    docs_df = make_documents_df(
        (n, f"Top {n}\n{line}\nEnd {n}\n\n{line} {n}") for n in range(300)
    )
    assert values(remove_duplicate_spans(docs_df), "doc_id", "text") == [
        (0, f"Top 0\n{line}\nEnd 0\n\n{line} 0"),
        *((n, f"Top {n}\nEnd {n}\n\n{line} {n}") for n in range(1, 300)),
    ]


def test_removes_inline_duplicates_of_at_least_fifty_words():
    long_passage = generate_text(1, 50)
    short_passage = generate_text(2, 50).split(" ", 1)[1]
    texts = [
        f"first {long_passage} one {short_passage} end",
        f"second {long_passage} two {short_passage} close",
    ]
    actual = values(
        remove_duplicate_spans(make_documents_df(enumerate(texts))),
        "doc_id",
        "text",
        "has_passage",
    )
    assert actual == [
        (0, texts[0], False),
        (1, f"second two {short_passage} close", True),
    ]


def test_removes_duplicate_passages_at_arbitrary_offsets():
    rng = random.Random(0)
    source_words = generate_text(4, 600).replace(".", "").split()
    texts = {}
    for doc_id in range(120):
        words = []
        for part in range(rng.randint(1, 4)):
            start = rng.randrange(len(source_words))
            should_repeat = rng.random() < 0.2
            excerpt = source_words[
                start : start + rng.choice([1, 7, 30, 49, 50, 51, 64, 130])
            ]
            words += excerpt * (rng.randint(2, 12) if should_repeat else 1)
            words += generate_text(
                1000 + 10 * doc_id + part, rng.choice([0, 1, 20])
            ).split()
        texts[doc_id] = "".join(word + rng.choice(" " * 40 + "\n") for word in words)
    actual = {}
    for row in collect_records(
        remove_duplicate_spans(make_documents_df(texts.items()))
    ):
        removed_offsets = {
            i for span in row["removed"] for i in range(span["start"], span["end"])
        }
        word_offsets = {
            word.start() for word in re.finditer(r"\S+", texts[row["doc_id"]])
        }
        actual[row["doc_id"]] = word_offsets & removed_offsets
    assert actual == find_repeated_word_offsets(texts)


def test_repetitive_text_keeps_first_passage():
    assert values(
        remove_duplicate_spans(make_documents_df([(1, "Ha! " * 400)])), "text"
    ) == ["Ha! " * 49 + "Ha!"]


def test_later_copy_of_repetitive_text_is_fully_removed():
    docs_df = make_documents_df([(1, "Ha! " * 60), (2, "Ha! " * 400)])
    assert values(remove_duplicate_spans(docs_df), "doc_id", "text") == [
        (1, "Ha! " * 49 + "Ha!"),
        (2, ""),
    ]


def test_finds_line_shared_by_all_documents_without_joining_on_digest(capsys):
    duplicates_df = find_duplicate_units(
        make_documents_df((n, f"{BOILERPLATE}\n{n}") for n in range(300)), UnitConfig()
    )
    assert values(duplicates_df, "row_key.id", "spans") == [
        (n, [len(BOILERPLATE)]) for n in range(1, 300)
    ]
    duplicates_df.explain()
    assert not re.search(r"Join\S* \[digest", capsys.readouterr().out)


def test_deduplicates_paragraphs_with_custom_rank():
    paragraph = f"{BOILERPLATE}\nEvery week"
    docs_df = make_documents_df(
        [(1, f"{paragraph}\n\nEnd"), (2, f"{BOILERPLATE}\nDaily"), (3, paragraph)]
    )
    result_df = remove_duplicate_spans(
        docs_df, UnitConfig(line_breaks=2, passage_words=None), rank=-col("doc_id")
    )
    assert values(result_df, "doc_id", "text") == [
        (1, "End"),
        (2, f"{BOILERPLATE}\nDaily"),
        (3, paragraph),
    ]


def test_handles_edge_case_rows(capsys):
    long_text = generate_text(3, 100_000)
    rows = [
        (None, f"{BOILERPLATE}\nno id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, BOILERPLATE)] * 2,
    ]
    docs_df = make_documents_df(
        [*rows, (5, long_text), (6, f"{long_text} more"), (7, BOILERPLATE)]
    )
    docs_df = with_conflicting_columns(
        docs_df, "row", "row_key", "spans", "removed", "rank"
    )
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "no id"),
        *rows[1:],
        (5, long_text),
        (6, "more"),
    ]
    assert values(remove_duplicate_spans(docs_df), "doc_id", "text")[-1] == (7, "")
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows():
    assert remove_duplicate_spans(make_documents_df([])).isEmpty()


@pytest.mark.parametrize(
    "text, remainder",
    [
        ("a X\n\nb", "a\n\nb"),
        ("a\nX b", "a\nb"),
        (" X\nX a", "a"),
        ("a\nX\n", "a"),
        ("X", ""),
    ],
)
def test_cut_spans_does_not_merge_lines_or_create_empty_lines(text, remainder):
    assert (
        cut_spans(text, [match.span() for match in re.finditer("X", text)])[0]
        == remainder
    )
