"""Quality rules by distribution: how far a text is from its language.

Two histograms describe a text: the classes of its characters, and the most common
words of its language.  Each is compared with the language's own histogram by
Jensen-Shannon distance (0: equal, 1: nothing in common).  Markup, tables, shouting
and word lists lie far off on one of them.  Short texts are noisy, so a histogram
counts only from a least number of characters or words.

The references are counts over the whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.llm.arrays import TextSlice, Words, mix, runs, text_slices, words_of
from corpus_themes.operators.ranking import top_per_group
from corpus_themes.session import stored

COMMON_WORDS = 60  # most common words of a language that are compared
LEAST_CHARACTERS = 200
LEAST_WORDS = 100
FAR_CHARACTERS = 0.24
FAR_WORDS = 0.38
SYMBOLS = b"#*$%&|<>"

# Character classes by byte; bytes that continue a character count nowhere.
_LOWER, _UPPER, _DIGIT, _SPACE, _MARK, _SYMBOL, _OTHER, _NOTHING = range(8)
_CLASS = np.full(256, _SYMBOL)
_CLASS[:33] = _SPACE
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = _MARK
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123] = _DIGIT, _UPPER, _LOWER
_CLASS[128:192], _CLASS[192:] = _NOTHING, _OTHER
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def character_classes(part: TextSlice) -> np.ndarray:
    """Characters of each class, one row a document."""
    n = part.last - part.first
    doc = np.repeat(np.arange(n), np.diff(part.offsets))
    return np.bincount(doc * 8 + _CLASS[part.data], minlength=n * 8).reshape(n, 8)[:, :_NOTHING]


def repeated_words(words: Words, n_docs: int) -> np.ndarray:
    """Words of each document that lie in a three-word window found twice or more in it."""
    window = runs(words.key, 3)
    inside = words.doc[:len(window)] == words.doc[2:] if len(window) else np.zeros(0, bool)
    key = mix(window + mix(words.doc[:len(window)].astype(np.uint64)))
    at = np.flatnonzero(inside)
    order = at[np.argsort(key[at], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    twice = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words.key), bool)
    for shift in range(3):
        covered[twice + shift] = True
    return np.bincount(words.doc[covered], minlength=n_docs)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of the rows of ``p`` from those of ``q``, each summing to 1."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=-1) / 2, 0, 1))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _counts(docs: DataFrame) -> DataFrame:
    """``(lang, kind, key, n)``: characters of each class and words, summed a task."""
    def count(batches):
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            code = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                keys, times, classes = [], [], np.zeros(_NOTHING, int)
                for part in text_slices(batch.column(1).filter(pa.array(code == number))):
                    classes += character_classes(part).sum(axis=0)
                    key, n = np.unique(words_of(part, lower=False).key, return_counts=True)
                    keys.append(key.view(np.int64))
                    times.append(n)
                keys, times = np.concatenate(keys), np.concatenate(times)
                key, back = np.unique(keys, return_inverse=True)
                key, n = np.append(key, np.arange(_NOTHING)), np.append(np.bincount(back, times, len(key)), classes)
                kind = np.append(np.ones(len(key) - _NOTHING, np.int32), np.zeros(_NOTHING, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(key), pa.string()), pa.array(kind.astype(np.int32)), pa.array(key),
                     pa.array(n.astype(np.int64))], ["lang", "kind", "key", "n"])

    return docs.where("lang is not null").select("lang", "text").mapInArrow(
        count, "lang string, kind int, key long, n long").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))


def language_references(docs: DataFrame, common: int = COMMON_WORDS) -> dict[str, tuple]:
    """For each language: class shares, keys of its most common words, and their shares.

    The last share is that of all other words.  What is gathered is a few numbers a language.
    """
    counts = stored(_counts(docs), "histograms")  # read twice; the texts are counted once
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("n"))
    top = top_per_group(counts, ["lang", "kind"], [F.col("n").desc(), F.col("key")], common)
    found: dict[str, tuple] = {}
    all_words = {r["lang"]: r["n"] for r in totals.where("kind = 1").collect()}
    for row in top.groupBy("lang").agg(F.collect_list(F.struct("kind", "key", "n")).alias("rows")).collect():
        classes, words = np.zeros(_NOTHING), sorted((r["key"], r["n"]) for r in row["rows"] if r["kind"] == 1)
        for r in row["rows"]:
            if r["kind"] == 0:
                classes[r["key"]] = r["n"]
        keys = np.array([w[0] for w in words], np.int64)
        times = np.array([w[1] for w in words], float)
        shares = np.append(times, all_words.get(row["lang"], 0) - times.sum())
        found[row["lang"]] = _shares(classes), keys, _shares(shares)
    return found


def assess(docs: DataFrame, references: dict[str, tuple]) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs`` (doc_id, text, lang).

    A text of an unknown language is held against the nearest one.  Null and empty texts
    have no words and fail; without references, only the base rules judge.  Other
    columns are ignored.
    """
    names = sorted(references)

    def judge(batches):
        for batch in batches:
            langs = batch.column(2).to_pylist()
            for part in text_slices(batch.column(1)):
                n = part.last - part.first
                words = words_of(part, lower=False)
                n_words = np.diff(words.bounds)
                classes = character_classes(part)
                doc = np.repeat(np.arange(n), np.diff(part.offsets))
                symbols = np.bincount(doc[_IS_SYMBOL[part.data]], minlength=n)
                # Characters begin at bytes that don't continue one; white space isn't in words.
                white = np.isin(part.data, [0x20, *range(0x09, 0x0E)])
                in_words = np.bincount(doc[((part.data & 0xC0) != 0x80) & ~white], minlength=n)
                repeats = repeated_words(words, n)
                raw = part.data.tobytes()
                lines = [repeated_lines(raw[a:b]) for a, b in zip(part.offsets[:-1], part.offsets[1:])]
                by_class, by_word = np.full((2, len(names), n), 1.0)
                for i, name in enumerate(names):
                    shares, keys, common = references[name]
                    by_class[i] = js_distance(_shares(classes), shares[None])
                    at = np.minimum(np.searchsorted(keys, words.key.view(np.int64)), max(len(keys) - 1, 0))
                    at = np.where(keys[at] == words.key.view(np.int64), at, len(keys)) if len(keys) else at
                    size = len(keys) + 1
                    found = np.bincount(words.doc * size + at, minlength=n * size).reshape(n, size)
                    by_word[i] = js_distance(_shares(found), common[None])
                own = [names.index(v) if v in references else -1 for v in langs[part.first:part.last]]
                character_distance, word_distance = np.zeros(n), np.zeros(n)
                for i, k in enumerate(own if names else []):
                    k = k if k >= 0 else int(np.argmin(by_class[:, i] + by_word[:, i]))
                    character_distance[i], word_distance[i] = by_class[k, i], by_word[k, i]
                failed = (n_words < 50) | (100 * repeats > 50 * n_words)
                far = ((classes.sum(axis=1) >= LEAST_CHARACTERS) & (character_distance > FAR_CHARACTERS)
                       | (n_words >= LEAST_WORDS) & (word_distance > FAR_WORDS))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n),
                     *(pa.array(np.asarray(x, np.int64)) for x in (n_words, in_words, symbols, lines, repeats)),
                     pa.array(character_distance), pa.array(word_distance), pa.array(failed), pa.array(~failed & ~far)],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     "character_distance", "word_distance", "base_failed", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text", "lang").mapInArrow(
        judge, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, character_distance double, word_distance double, base_failed boolean, kept boolean")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict for the ``documents`` table, against its own languages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return assess(docs, language_references(docs))
