"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_df

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiouä"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of random words, split into ten-word sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 10 == 9) for index, word in enumerate(words))


def make_documents_df(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with columns an operator creates."""
    return df.withColumns(dict.fromkeys(column_names, lit("clash")))


def get_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}
