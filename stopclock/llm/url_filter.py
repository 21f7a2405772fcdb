"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features.

Training and inference use only DataFrame and SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    avg,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from stopclock.llm.boosting import BoostedTrees, bin_features, fit_trees
from stopclock.llm.tables import sanitize_text
from stopclock.session import prepare_lookup_for_join

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_WORDS = (
    *("casino", "poker", "slots", "bet", "bets", "betting"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "popunder", "spam", "warez"),
)

# Minimum labelled URLs for a suffix to get its own block rate, to avoid target leakage.
_MIN_SUFFIX_URLS = 20
_SUFFIXES = {
    "top_level": ("host", r"\.([^.]*+)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, with the overall block rate and block rates by ``kind`` and ``suffix``."""

    trees: BoostedTrees
    suffix_rates: DataFrame
    overall_rate: float


def generate_seed_labels(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    keywords: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Generate a weak ``blocked`` label for each ``url``, for use when there are no manual labels.

    A URL is blocked if a word in its host is in ``keywords``. Keywords are not features, so the
    model learns lexical patterns instead. URLs matching ``rules`` are excluded, since rules
    override the model.
    """
    host_words = split("host", "[^a-z]+")
    blocked = arrays_overlap(host_words, lit(list(keywords)).cast("array<string>"))
    unmatched_urls = _parse_urls(pages).filter(_longest_matching_rule(rules).isNull())
    return unmatched_urls.select("url", blocked.alias("blocked"))


def train_url_model(
    labelled_urls: DataFrame, max_trees: int = 16, depth: int = 3
) -> UrlModel:
    """Fit a model on all rows of ``url`` and ``blocked``. Rows with a null label are ignored."""
    urls = _parse_urls(labelled_urls.select("url", "blocked").dropna(subset="blocked"))
    blocked = col("row.blocked").cast("int")
    overall_rate = urls.agg(avg(blocked)).first()[0] or 0.0
    suffixes = create_map(
        *(part for kind in _SUFFIXES for part in (lit(kind), _extract_suffix(kind)))
    )
    suffix_rates = prepare_lookup_for_join(
        urls.select(explode(suffixes).alias("kind", "suffix"), blocked.alias("blocked"))
        .groupBy("kind", "suffix")
        .agg(when(F.count("*") >= _MIN_SUFFIX_URLS, avg("blocked")).alias("rate"))
        .dropna()
    )
    examples = _with_bins(urls, suffix_rates, overall_rate).withColumn(
        "label", blocked == 1
    )
    return UrlModel(fit_trees(examples, max_trees, depth), suffix_rates, overall_rate)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` from ``url``.

    The longest matching rule sets the verdict, with ties broken by rule order. If none matches,
    ``rule`` is null and a score of at least 0.5 blocks the URL. URLs that are null or lack '://'
    get an empty host and path and are scored normally, as are very long URLs. Duplicate rows and
    other columns are preserved; existing columns with these five names are overwritten.
    """
    output_cols = ("host", "path", "rule", "verdict", "block_score")
    urls = _with_bins(
        _parse_urls(pages.drop(*output_cols)), model.suffix_rates, model.overall_rate
    )
    model_verdict = when(col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return (
        urls.withColumns(
            {
                "fit": _longest_matching_rule(rules),
                "block_score": model.trees.probability(),
            }
        )
        .withColumns(
            {"rule": col("fit.rule"), "verdict": coalesce("fit.verdict", model_verdict)}
        )
        .select("row.*", *output_cols)
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the feature columns derived from the URL string, keyed by name."""

    def count_chars(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(translate(text, characters, ""))

    def digit_ratio(text: Column) -> Column:
        return count_chars(text, string.digits) / greatest(F.length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": count_chars(host, "."),
        "host_hyphens": count_chars(host, "-"),
        "path_depth": count_chars(path, "/"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "query_length": F.length(query),
    }


def entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits, in one pass over the sorted characters."""

    def n_log2_n(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def make_state(character: Column, run_length: Column, total: Column) -> Column:
        return struct(
            character.alias("last"), run_length.alias("run"), total.alias("total")
        )

    def update_state(acc: Column, character: Column) -> Column:
        extended_run = make_state(character, acc["run"] + 1, acc["total"])
        new_run = make_state(character, lit(1), acc["total"] + n_log2_n(acc["run"]))
        return when(character == acc["last"], extended_run).otherwise(new_run)

    length = greatest(F.length(text), lit(1))
    return aggregate(
        sort_array(split(text, "")),
        make_state(lit(""), lit(0), lit(0.0)),
        update_state,
        lambda acc: (n_log2_n(length) - acc["total"] - n_log2_n(acc["run"])) / length,
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Pack each input row into a ``row`` struct and extract its ``url``, ``host`` and ``path``."""
    host, path = (
        regexp_extract("url", "://([^/?#]*+)([^?#]*+)", group) for group in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = pages.select(struct("*").alias("row"), sanitize_text("url").alias("url"))
    return urls.withColumns({"host": lower_host, "path": path})


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, matches = col("host"), []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("rule"), verdict.alias("verdict"))
        matches.append(
            when(host_matches & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _extract_suffix(kind: str) -> Column:
    return regexp_extract(*_SUFFIXES[kind], 1)


def _with_bins(
    urls: DataFrame, suffix_rates: DataFrame, overall_rate: float
) -> DataFrame:
    features = lexical_features(col("url"), col("host"), col("path"))
    for kind in _SUFFIXES:
        rate_col = f"{kind}_rate"
        rates = (
            suffix_rates.filter(col("kind") == kind)
            .select("suffix", "rate")
            .toDF(kind, rate_col)
        )
        urls = urls.withColumn(kind, _extract_suffix(kind)).join(rates, kind, "left")
        features[rate_col] = coalesce(rate_col, lit(overall_rate))
    return urls.select("row", "host", "path", bin_features(features))
