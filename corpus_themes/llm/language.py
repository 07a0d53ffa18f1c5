"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One linear classifier a bit, over the text's
two- and three-byte sequences, predicts whether that bit is set.  Decoding weights
each prediction by its loss against the codeword and takes the language of least
total loss, so that some wrong bits do no harm; a close second marks the text as
ambiguous.

The classifiers are least-squares fits on at most ``PER_LANGUAGE`` documents a
language; prediction reads whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.llm.arrays import text_slices
from corpus_themes.llm.samples import held_out, sample_per_group

PER_LANGUAGE = 500  # training documents a language
BUCKETS = 2048  # features that byte sequences are hashed to
AMBIGUOUS = 0.6  # score under which a prediction is flagged
UNKNOWN = "und"
CLEAN_QUANTILE = 0.999  # of clean texts' losses
SLACK = 1.05  # times that quantile is still a known language
LEAST_CHARACTERS = 40  # shorter texts get their nearest language: their loss says little

# Lower-case ASCII letters, and one sign for all that is neither a letter nor beyond ASCII.
_PLAIN = np.full(256, 32, np.uint32)
_PLAIN[128:] = np.arange(128, 256)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_LETTER = regex.compile(r"\p{L}")


def gram_profile(texts: pa.Array) -> np.ndarray:
    """One row a text: square roots of the shares of its hashed byte sequences."""
    rows = []
    for part in text_slices(texts):
        n = part.last - part.first
        data = _PLAIN[part.data]
        doc = np.repeat(np.arange(n), np.diff(part.offsets))
        counts = np.zeros(n * BUCKETS)
        for size in (2, 3):
            if len(data) < size:
                continue
            last = len(data) - size + 1
            code = np.full(last, size, np.uint32)
            for i in range(size):
                code = code * np.uint32(0x9E3779B1) + data[i:last + i]
            code ^= code >> np.uint32(15)
            code = (code * np.uint32(0x85EBCA6B)) >> np.uint32(21)
            whole = doc[:last] == doc[size - 1:]
            counts += np.bincount(doc[:last][whole] * BUCKETS + code[whole], minlength=n * BUCKETS)
        counts = counts.reshape(n, BUCKETS)
        rows.append(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32))
    return np.concatenate(rows) if rows else np.zeros((0, BUCKETS), np.float32)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """``n`` codewords of +1 and -1, the best separated of some random draws."""
    bits = max(15, int(np.ceil(10 * np.log2(max(n, 2)))))
    draws = np.random.default_rng(seed).choice([-1.0, 1.0], (50, n, bits))
    closest = [np.max(code @ code.T - 2 * bits * np.eye(n)) for code in draws]
    return draws[int(np.argmin(closest))]


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their codewords and the bit classifiers, from ``(doc_id, text, lang)``."""
    known = docs.where("lang is not null and text is not null")
    chosen = sample_per_group(known, "lang", per_language)

    def profile(batches):
        for batch in batches:
            rows = gram_profile(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "profile"])

    rows = known.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "text").mapInArrow(
        profile, "lang string, profile binary").toArrow()
    langs = sorted(set(rows.column("lang").to_pylist()))
    code = codewords(max(len(langs), 1))
    gram, target = np.eye(BUCKETS + 1) * 1e-2, np.zeros((BUCKETS + 1, code.shape[1]))
    for batch in rows.to_batches(max_chunksize=2000):
        x = np.array([np.frombuffer(p.as_buffer(), np.float32) for p in batch.column(1)]).reshape(-1, BUCKETS)
        x = np.hstack([x, np.ones((len(x), 1))])
        label = np.array([langs.index(v) for v in batch.column(0).to_pylist()], int)
        gram += x.T @ x
        target += x.T @ code[label]
    return langs, code, np.linalg.solve(gram, target)


def decode(outputs: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword of each row of bit predictions, how sure it is (0 to 1), and its loss a bit."""
    loss = np.exp(-np.clip(outputs[:, None, :] * code[None], -2, 2)).sum(axis=2)
    weight = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), 1 / weight.sum(axis=1), loss.min(axis=1) / code.shape[1]


def farthest(clean: DataFrame, code: np.ndarray, weights: np.ndarray) -> float:
    """Loss a bit beyond which a text is in no known language, from ``clean`` texts not learnt from."""
    def measure(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                profile = gram_profile(batch.column(0).slice(start, 500))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(decode(profile @ weights[:-1] + weights[-1], code)[2])], ["loss"])

    losses = clean.where(F.length("text") >= LEAST_CHARACTERS).select("text").mapInArrow(measure, "loss double")
    bound = losses.agg(F.percentile_approx("loss", CLEAN_QUANTILE, 10_000)).first()[0]
    return float("inf") if bound is None else bound * SLACK


def identify(docs: DataFrame, training: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` added.

    ``training`` holds ``(doc_id, text, lang)``.  Texts that are null or have no letter, and
    all texts when there is nothing to learn from, are ``und`` with score 0.  So are
    texts further from every language than those of ``clean``, which ``training`` must
    lack; without it, each text gets its nearest language.
    Input columns of these names are replaced; all others are kept.
    """
    langs, code, weights = fit(training)
    limit = farthest(clean, code, weights) if clean is not None and langs else float("inf")
    kept = docs.drop("lang_pred", "score", "ambiguous")
    at = kept.columns.index("text")

    def predict(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                profile = gram_profile(rows.column(at))
                best, score, loss = decode(profile @ weights[:-1] + weights[-1], code)
                texts = [t.as_py() or "" for t in rows.column(at)]
                readable = [bool(langs and _LETTER.search(t) and (far <= limit or len(t) < LEAST_CHARACTERS))
                            for t, far in zip(texts, loss)]
                names = [langs[i] if ok else UNKNOWN for i, ok in zip(best, readable)]
                score = np.where(readable, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)],
                    [*rows.schema.names, "lang_pred", "score", "ambiguous"])

    schema = ", ".join(f"`{c}` {t}" for c, t in kept.dtypes)
    return kept.mapInArrow(predict, f"{schema}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every text of ``documents``, learnt from three quarters of its labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify(rows, docs.where(~held_out()).select("doc_id", "text", "lang")).drop("text")
