"""Registry of predefined queries by name, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime, timezone
from types import UnionType
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from stopclock.queries import (
    analysis,
    dashboard,
    estimates,
    ingestion,
    layers,
    live,
    quality,
    streams,
)

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        ingestion,
        layers,
        quality,
        dashboard,
        live,
        analysis,
        estimates,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def stores_tables(query: Query) -> bool:
    """Return whether the query accepts a ``warehouse`` to write tables to."""
    return "warehouse" in inspect.signature(query).parameters


def get_option_parsers(query: Query) -> dict[str, Callable[[str], Any]]:
    """Return a parser for each optional query parameter that can be passed as a string."""
    parsers_by_type = {str: str, int: int, float: float, bool: _flag}
    parsers_by_type |= {date: date.fromisoformat, datetime: parse_instant}
    return {
        name: parsers_by_type[param_type]
        for name, hint in get_type_hints(query).items()
        for param_type in (get_args(hint) if isinstance(hint, UnionType) else [hint])
        if param_type in parsers_by_type and name != "data_dir"
    }


def parse_options(query: Query, raw_options: Mapping[str, str]) -> dict[str, Any]:
    """Parse string options into keyword arguments for the query."""
    parsers = get_option_parsers(query)
    if unknown := raw_options.keys() - parsers.keys():
        raise ValueError(
            f"unknown options {sorted(unknown)}; there are {list(parsers)}"
        )
    return {name: parsers[name](text) for name, text in raw_options.items()}


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _flag(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text == "true"
