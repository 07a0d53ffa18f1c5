"""Search for thousands of phrases at once.

Trying each phrase on each text costs time in proportion to the phrase list.  Beyond a thousand phrases
an Aho-Corasick automaton reads each text once and names the few phrases that it holds.  It works in
an Arrow-batched pandas UDF; every task builds it from the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INDEXED_FROM = 1_000  # phrases above which the automaton beats trying each one


def _automaton(entries: dict):
    import ahocorasick

    index = ahocorasick.Automaton()
    for phrase, value in entries.items():
        index.add_word(phrase, value)
    index.make_automaton()
    return index


def join_indexed(text: Column, phrases: list[tuple[str, str]]) -> Column:
    """Replace each ``(phrase, joined)`` in list order, as trying them one by one would.

    A replacement only turns spaces into underscores.  With both read as spaces, the text never changes,
    so every phrase that occurs at any point of the work is found in the first place.
    """
    @F.pandas_udf("string")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places: dict[str, list[int]] = {}
        for place, (phrase, _) in enumerate(phrases):
            places.setdefault(phrase.replace("_", " "), []).append(place)
        index = _automaton(places)

        def one(value: str | None) -> str | None:
            if value is None:
                return None
            found = {id(hit): hit for _, hit in index.iter(value.replace("_", " "))}
            for place in sorted(place for hit in found.values() for place in hit):
                value = value.replace(*phrases[place])
            return value

        for texts in batches:
            yield texts.map(one)

    return replace(text)


def found_phrases(text: Column, phrases: list[str]) -> Column:
    """The distinct ``phrases`` that occur in a text as plain substrings."""
    if len(phrases) <= INDEXED_FROM:
        return F.filter(F.array(*map(F.lit, phrases)).cast("array<string>"), lambda phrase: F.contains(text, phrase))

    @F.pandas_udf("array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = _automaton({phrase: phrase for phrase in phrases})
        for texts in batches:
            yield texts.map(lambda value: sorted({hit for _, hit in index.iter(value or "")}))

    return find(text)
