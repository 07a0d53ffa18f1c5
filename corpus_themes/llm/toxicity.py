"""Toxicity by multiple-instance learning.

Labels are given for documents, but it is sentences that offend.  Each sentence has
a probability from its words (logistic); a document is toxic unless all of its
sentences are harmless (noisy-or).  Training fits the word weights so that the
documents' probabilities meet their labels, and thereby learns which sentences
offend; scoring returns these too.

The fit uses at most ``PER_LABEL`` documents of each label; scoring reads whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.llm.arrays import TextSlice, distinct, text_slices, words_of
from corpus_themes.llm.samples import held_out, sample_per_group

PER_LABEL = 3000  # training documents a label
BUCKETS = 1 << 18  # weights that words are hashed to
LEAST_DOCUMENTS = 4  # training documents that a word needs for a weight
TELLING = 2.0  # standard errors by which a word must be more frequent in toxic documents
RATE, FLOOR, SHRINK = 0.2, 2e-3, 2e-3  # of the descent: step, damping of weak words, pull to 0
TOXIC = 0.3  # document score from which it counts as toxic

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), 39]] = False
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?\n"]] = True


def sentences(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a slice by sentence.

    Returns each word's bucket, the first word of each sentence, each sentence's
    document, and where it starts and ends in the slice's bytes.
    """
    words = words_of(part, separators=_BETWEEN)
    bucket = (words.key % np.uint64(BUCKETS)).astype(np.int32)
    stops = np.cumsum(_STOP[part.data])[words.start] if len(words.start) else np.zeros(0, int)
    new = np.ones(len(stops), bool)
    new[1:] = (stops[1:] != stops[:-1]) | (words.doc[1:] != words.doc[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(stops)) - 1
    number = np.cumsum(new) - 1
    once = distinct(number * BUCKETS + bucket)
    return ((once % BUCKETS).astype(np.int32), np.searchsorted(once, np.arange(len(first)) * BUCKETS),
            words.doc[first], words.start[first], words.end[last] if len(first) else first)


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _logits(weights: np.ndarray, bias: float, bucket: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[bucket], first) + bias if len(first) else np.zeros(0)


def fit(texts: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Word weights and bias from texts and their labels, by gradient descent (Adam).

    The sample is drawn from ids and labels alone; only its texts leave the scan.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic").distinct().join(
        texts.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    chosen = sample_per_group(known, "toxic", per_label)

    def split(batches):
        for batch in batches:
            labels, buckets, lengths = [], [], []
            for part in text_slices(batch.column(1)):
                bucket, first, doc, *_ = sentences(part)
                length = np.diff(np.append(first, len(bucket))).astype(np.int32)
                for i in range(part.last - part.first):
                    a, b = np.searchsorted(doc, [i, i + 1])
                    if a < b:
                        labels.append(batch.column(0)[part.first + i].as_py())
                        buckets.append(bucket[first[a]:first[b] if b < len(first) else None].tobytes())
                        lengths.append(length[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.int32()), pa.array(buckets, pa.binary()), pa.array(lengths, pa.binary())],
                ["toxic", "buckets", "lengths"])

    rows = texts.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("toxic").cast("int"), "text").mapInArrow(split, "toxic int, buckets binary, lengths binary").toArrow()
    return learn(rows.column("toxic").to_numpy(),
                 [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("buckets")],
                 [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("lengths")], rounds)


def learn(label: np.ndarray, buckets: list[np.ndarray], lengths: list[np.ndarray],
          rounds: int = 150) -> tuple[np.ndarray, float]:
    """Word weights and bias from documents, given as word buckets and words a sentence.

    With labels of one kind only there is nothing to learn, and nothing is toxic.
    """
    weights = np.zeros(BUCKETS)
    if len(set(label.tolist())) < 2:
        return weights, -20.0
    holders = np.zeros((2, BUCKETS))  # documents with each word, by label
    for y, x in zip(label, buckets):
        holders[y, np.unique(x)] += 1
    share = (holders + 0.5) / (np.bincount(label, minlength=2)[:, None] + 1)
    spread = np.sqrt(share[1] / (label == 1).sum() + share[0] / (label == 0).sum())
    usable = (holders.sum(axis=0) >= LEAST_DOCUMENTS) & (share[1] - share[0] > TELLING * spread)
    bucket, length = np.concatenate(buckets), np.concatenate(lengths)
    first = np.cumsum(length) - length
    in_doc = np.array([len(x) for x in lengths])
    doc_first = np.cumsum(in_doc) - in_doc
    balance = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean())) / len(label)
    bias, moment, speed = -5.0, np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, rounds + 1):
        z = _logits(weights, bias, bucket, first)
        p = _chance(z)
        # Minus the log of the chance that no sentence offends.
        total = np.maximum(np.add.reduceat(np.logaddexp(0, z), doc_first), 1e-9)
        slope = np.where(label == 1, -1 / np.expm1(np.minimum(total, 500)), 1.0) * balance
        by_sentence = np.repeat(slope, in_doc) * p
        gradient = np.bincount(bucket, np.repeat(by_sentence, length), BUCKETS)
        gradient = np.append(np.where(usable, gradient, 0), by_sentence.sum())
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        # The floor keeps words of small effect from moving as fast as telling ones.
        change = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + FLOOR)
        weights -= change[:-1]
        weights = np.maximum(weights - SHRINK, 0)  # no word makes another one harmless
        bias -= change[-1]
    return weights, float(bias)


def score_toxicity(docs: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, ``predicted`` and ``offending`` added.

    The fit learns from ``texts`` (doc_id, text) and ``labels`` (doc_id, toxic).  ``offending`` lists the
    sentences that alone would make a document toxic.  Null, empty and wordless texts score 0.
    Repeated rows get the same result each, and an empty table an empty one; without labels of both
    kinds nothing is toxic.  Input columns of these names are replaced; all others are kept.
    """
    weights, bias = fit(texts, labels)
    model = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))
    kept = docs.drop("score", "predicted", "offending")
    at = kept.columns.index("text")

    def score(batches):
        weight, offset = model.value
        for batch in batches:
            for part in text_slices(batch.column(at)):
                n = part.last - part.first
                bucket, first, doc, start, end = sentences(part)
                z = _logits(weight, offset, bucket, first).astype(float)
                total = np.bincount(doc, np.logaddexp(0, z), n)
                found = [[] for _ in range(n)]
                for i in np.flatnonzero(_chance(z) >= TOXIC):
                    found[doc[i]].append(part.data[start[i]:end[i]].tobytes().decode())
                result = -np.expm1(-total)
                rows = batch.slice(part.first, n)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(result), pa.array((result >= TOXIC).astype(np.int32)),
                     pa.array(found, pa.list_(pa.string()))],
                    [*rows.schema.names, "score", "predicted", "offending"])

    schema = ", ".join(f"`{c}` {t}" for c, t in kept.dtypes)
    return kept.mapInArrow(score, f"{schema}, score double, predicted int, offending array<string>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learnt from three quarters of ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), docs, labels).drop("text")
