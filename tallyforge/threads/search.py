"""Search threads by metadata values."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import all_matching_labels, all_of, literal
from tallyforge.operators.ranking import top_k
from tallyforge.plans.sharing import with_columns_once

log = logging.getLogger(__name__)

_READERS = {bool: json.boolean, int: json.integer, float: json.number, str: json.string}


@dataclass(frozen=True)
class ThreadFilter:
    """Search criteria: top-level metadata values that must all match, and an optional status."""

    metadata: Mapping[str, object] = field(default_factory=dict)
    status: str | None = None


def json_equals(document: str, key: str, value: object) -> str | None:
    """Return a type-strict equality predicate for a top-level key, or None if the key or value is unsupported.

    None matches a JSON null but not a missing key, an int matches only integers, and a float matches any equal number.
    """
    if not re.fullmatch(r"[A-Za-z0-9_-]+", key):
        return None
    path = f"$['{key}']"
    if value is None:
        return f"is_variant_null({json.field(document, path)})"
    reader = _READERS.get(type(value))
    return f"{reader(document, path)} = {literal(value)}" if reader else None


def _build_predicate(search: ThreadFilter) -> str:
    predicates = {
        key: json_equals("metadata", key, value)
        for key, value in search.metadata.items()
    }
    if invalid_keys := [
        key for key, predicate in predicates.items() if predicate is None
    ]:
        if len(invalid_keys) == len(predicates):
            raise ValueError(f"none of the metadata filters {invalid_keys} is valid")
        log.warning("skipping the invalid metadata filters %s", invalid_keys)
    status_predicates = (
        [] if search.status is None else [f"status = {literal(search.status)}"]
    )
    return all_of([*filter(None, predicates.values()), *status_predicates])


def search_threads(
    threads: DataFrame,
    searches: Mapping[str, ThreadFilter],
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Run all searches in a single pass and return one page per search and user, most recently updated first."""
    matching_searches = all_matching_labels(
        (_build_predicate(search), name) for name, search in searches.items()
    )
    matches = with_columns_once(
        threads, metadata=json.parse("metadata_json")
    ).selectExpr(
        f"explode({matching_searches}) AS search_name",
        "thread_id",
        "user_id",
        "updated_at",
    )
    ranked = top_k(
        matches,
        ["search_name", "user_id"],
        "updated_at DESC, thread_id DESC",
        offset + limit,
    )
    return ranked.where(f"position > {offset:d}").drop("updated_at")
