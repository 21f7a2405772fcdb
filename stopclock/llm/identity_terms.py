"""Identity terms and counterfactual sentence generation by term substitution."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Each tuple lists interchangeable terms. The last is a neutral word rather than an identity term.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "ordinary",
    ),
    ("transgender", "trans", "nonbinary", "female", "male", "ordinary"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "local",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "atheists",
        "residents",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "indigenous",
        "local",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "european",
        "russian",
        "turkish",
        "local",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young", "ordinary"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "resident"),
    (
        "women",
        "men",
        "girls",
        "boys",
        "immigrants",
        "refugees",
        "foreigners",
        "residents",
    ),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def build_substitutions(groups: Sequence[Sequence[str]]) -> dict[str, list[str]]:
    """Map each identity term to its possible replacements."""
    return {
        term: [word for word in row if word != term]
        for row in groups
        for term in row[:-1]
    }


def generate_counterfactuals(
    text: str, swaps: dict[str, list[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercase (original, counterfactual) sentence pair for each identity term swap."""
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        words = _WORD_PATTERN.findall(sentence)
        for term in sorted(swaps.keys() & words):
            for replacement in swaps[term]:
                yield " ".join(words), " ".join(
                    replacement if word == term else word for word in words
                )
