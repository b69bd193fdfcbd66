"""Registry of the predefined queries, used by the CLI and the tests."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Iterable
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from loadcurve.plans import (
    batches,
    demand,
    files,
    gaps,
    loads,
    modelling,
    plants,
    ramps,
    streams,
    temperature,
)

_QUERY_MODULES = (
    plants,
    demand,
    ramps,
    temperature,
    modelling,
    files,
    gaps,
    batches,
    loads,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def _parse_value(text: str, target_type: type) -> object:
    if get_origin(target_type) is UnionType:
        return _parse_value(text, get_args(target_type)[0])
    if get_origin(target_type):
        return [
            _parse_value(item, get_args(target_type)[0])
            for item in text.split(",")
            if item
        ]
    return dt.date.fromisoformat(text) if target_type is dt.date else target_type(text)


def parse_parameters(
    query: Callable[..., DataFrame], settings: Iterable[str]
) -> dict[str, object]:
    """Parse strings such as ``day=2026-04-20`` and ``thresholds_mw=3400,3500`` into kwargs."""
    type_hints, parameters = get_type_hints(query), {}
    valid_names = list(inspect.signature(query).parameters)[2:]
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in valid_names:
            raise ValueError(
                f"{name!r} is not among the parameters of {query.__name__}: {valid_names}"
            )
        parameters[name] = _parse_value(text, type_hints[name])
    return parameters


def sql_statements() -> dict[str, str]:
    """Return the DuckDB statement of every query that has one, keyed by query name."""
    statements = {
        name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        for name, query in all_queries().items()
    }
    return {name: sql for name, sql in statements.items() if sql}
