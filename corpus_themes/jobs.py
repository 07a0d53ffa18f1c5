"""Catalogue of the jobs of the library, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corpus_themes.plans import (
    approx, breakdowns, curation, discovery, duplicates, pages, reports, scoring,
)
from corpus_themes.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

# Shared building blocks with the same signature that are not jobs themselves.
_HELPERS = frozenset((
    "discovery_for", "load_corpus", "load_pages", "load_pairs", "load_stop_words",
    "plain_tokens", "scores_with", "scoring_for", "token_sets",
))


def catalogue() -> dict[str, Job]:
    """Every public job ``(spark, tables_dir) -> DataFrame`` of the library."""
    found: dict[str, Job] = {}
    modules = (scoring, reports, breakdowns, discovery, pages, curation, duplicates, approx, streams)
    for module in modules:
        for name, fn in vars(module).items():
            if (name.startswith(("_", "start_")) or name in _HELPERS or not callable(fn)
                    or getattr(fn, "__module__", "") != module.__name__):
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "tables_dir"]:
                found[name.removesuffix("_job")] = fn
    return found
