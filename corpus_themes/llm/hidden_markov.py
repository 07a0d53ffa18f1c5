"""Hidden Markov language model.

A text is a walk through hidden states, each with its own word frequencies.  Words
are lower-cased runs without ASCII white space, and one end sign closes a text.
The ``HEAD`` most frequent words are signs of their own; any other word is emitted
in two steps, first its class (by first and last letter), then the word by its
smoothed count within the class, where all unseen words share one count.

Word counts come from all training texts (see ``blocks``).  The states are trained with
Baum-Welch: tasks sum the expected counts of their texts, and Spark adds these up.
The first passes take growing shares of the texts, to find good states at little cost;
the last ones take all training texts.  Scoring runs the scaled forward recursion over the whole text, which
gives its exact probability under the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_themes.llm.arrays import text_slices, words_of
from corpus_themes.llm.blocks import block_batch, block_number, pack, resolve, term_rows, unpack
from corpus_themes.llm.samples import held_out
from corpus_themes.session import stored

STATES = 8
HEAD = 4096  # words that are signs of their own
CLASSES = 256  # classes of the other words
END = HEAD  # the sign that closes a text
SIGNS = HEAD + 1 + CLASSES
BLOCK_WORDS = 4_000_000
GROUP_CELLS = 300_000  # signs of the texts that are recursed over together
GROWING_PASSES = 6  # of Baum-Welch; the first takes 1/64 of the texts, the last one quarter
FULL_PASSES = 3  # that follow, each over all texts


def _packed(docs: DataFrame) -> DataFrame:
    """Packed table of documents with their words in order, and each block's training counts."""
    kind = dict(docs.dtypes)["doc_id"]

    def read(batches):
        blocks = 0
        for batch in batches:
            keys, shapes, sizes, start = [], [], [], 0
            for part in text_slices(batch.column(1)):
                words = words_of(part)
                keys.append(words.key)
                low = part.data | 0x20
                shapes.append((low[words.start].astype(np.int32) * 37 + low[words.end - 1]) % CLASSES)
                sizes.append(np.diff(words.bounds))
                if sum(map(len, keys)) < BLOCK_WORDS and part.last < batch.num_rows:
                    continue
                size = np.concatenate(sizes)
                terms, first, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
                rows = batch.slice(start, len(size))
                learnt = np.repeat(~rows.column(2).to_numpy(zero_copy_only=False), size)
                refs = [pack(x) for x in np.split(back, np.cumsum(size)[:-1])]
                yield block_batch(
                    block_number(blocks),
                    {"doc_id": rows.column(0), "held_out": rows.column(2), "n_words": pa.array(size.astype(np.int64)),
                     "refs": pa.array(refs, pa.binary())},
                    {"word": pa.array(terms.view(np.int64)), "shape": pa.array(np.concatenate(shapes)[first]),
                     "times": pa.array(np.bincount(back[learnt], minlength=len(terms)).astype(np.int64))})
                blocks += 1
                keys, shapes, sizes, start = [], [], [], part.last

    return docs.mapInArrow(read, f"block long, doc_id {kind}, held_out boolean, n_words long, refs binary, "
                                 "word array<long>, shape array<int>, times array<long>")


def _signs(docs: DataFrame) -> tuple[DataFrame, int]:
    """Texts as signs, with all parts of their scores that do not depend on the states.

    Returns ``(doc_id, held_out, n_tokens, n_known, base_score, word_score, signs)`` and the
    number of training tokens.
    """
    packed = stored(_packed(docs), "word-sequences")
    same = Window.partitionBy("word")
    counted = term_rows(packed, "word", "shape", "times").select(
        "block", "pos", "word", "shape", F.sum("times").over(same).alias("count"),
        (F.min("block").over(same) == F.col("block")).alias("first"))
    counted = stored(counted, "word-counts")
    each = counted.where("first and count > 0")
    head = each.orderBy(F.desc("count"), "word").limit(HEAD).select("word", "count", "shape").collect()
    number = docs.sparkSession.createDataFrame([(r["word"], i) for i, r in enumerate(head)], "word long, sign int")
    totals = {r["shape"]: (r["n"], r["v"]) for r in each.groupBy("shape").agg(
        F.sum("count").alias("n"), F.count("*").alias("v")).collect()}
    ends = docs.where(~F.col("held_out")).count()
    n_train = sum(n for n, _ in totals.values()) + ends
    distinct = sum(v for _, v in totals.values()) + (1 if ends else 0)
    in_class, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for shape, (n, v) in totals.items():
        in_class[shape], kinds[shape] = n, v
    for r in head:
        in_class[r["shape"]] -= r["count"]
        kinds[r["shape"]] -= 1
    values = counted.join(F.broadcast(number), "word", "left").select(
        "block", "pos", F.col("count"), F.coalesce("sign", F.col("shape") + (HEAD + 1)).alias("sign"))

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        count, sign = found.column("count").to_numpy(), found.column("sign").to_numpy()
        base = np.log10((count + 1) / (n_train + distinct + 1))
        shape = np.maximum(sign - HEAD - 1, 0)
        inner = np.where(sign > END, np.log10((count + 1) / (in_class[shape] + kinds[shape] + 1)), 0.0)
        end = math.log10((ends + 1) / (n_train + distinct + 1))
        known, base_scores, word_scores, signs = [], [], [], []
        for refs, n in zip(docs.column("refs"), docs.column("n_words").to_pylist()):
            at = unpack(refs.as_py(), n)
            known.append(int((count[at] > 0).sum()) + (ends > 0))
            base_scores.append(float(base[at].sum()) + end)
            word_scores.append(float(inner[at].sum()))
            signs.append(pack(np.append(sign[at], END)))
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
            "n_tokens": pa.array([n + 1 for n in docs.column("n_words").to_pylist()], pa.int64()),
            "n_known": pa.array(known, pa.int64()), "base_score": pa.array(base_scores, pa.float64()),
            "word_score": pa.array(word_scores, pa.float64()), "signs": pa.array(signs, pa.binary())})

    kind = dict(docs.dtypes)["doc_id"]
    signs = resolve(packed.drop("word", "shape", "times"), values, score,
                    f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, "
                    "word_score double, signs binary")
    return stored(signs, "sign-sequences"), n_train


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length: their rows, lengths and signs, one column a text.

    Rows of the matrix are positions; longer texts come first, so those that go on at
    a position are the first ones.
    """
    sizes = batch.column("n_tokens").to_numpy()
    order, at = np.argsort(-sizes, kind="stable"), 0
    while at < len(order):
        n = max(1, GROUP_CELLS // int(sizes[order[at]]))
        rows = order[at:at + n]
        signs = np.zeros((int(sizes[rows[0]]), len(rows)), np.int32)
        for i, row in enumerate(rows):
            signs[:sizes[row], i] = unpack(batch.column("signs")[int(row)].as_py(), int(sizes[row]))
        yield rows, sizes[rows], signs
        at += n


def forward(model: tuple, sizes: np.ndarray, signs: np.ndarray, keep: bool = False):
    """Natural log-probability of each text; with ``keep``, the scaled forward values too."""
    start, step, emit = model
    by_sign = np.ascontiguousarray(emit.T)
    going = np.searchsorted(-sizes, -np.arange(len(signs)), "left")  # texts longer than each position
    total = np.zeros(len(sizes))
    state = np.tile(start, (len(sizes), 1))
    kept = np.zeros((*signs.shape, len(start))) if keep else None
    scale = np.ones(signs.shape) if keep else None
    for t, n in enumerate(going):
        state = (state[:n] @ step if t else state[:n]) * by_sign[signs[t, :n]]
        weight = state.sum(axis=1)
        state /= weight[:, None]
        total[:n] += np.log(weight)
        if keep:
            kept[t, :n], scale[t, :n] = state, weight
    return (total, kept, scale, going) if keep else total


def expected_counts(model: tuple, sizes: np.ndarray, signs: np.ndarray) -> tuple:
    """Expected starts, steps and emissions of the states over some texts (Baum-Welch)."""
    start, step, emit = model
    by_sign = np.ascontiguousarray(emit.T)
    _, ahead, scale, going = forward(model, sizes, signs, keep=True)
    steps = np.zeros_like(step)
    behind = np.ones((len(sizes), len(start)))
    for t in range(len(signs) - 1, 0, -1):
        n = going[t]
        later = behind[:n] * by_sign[signs[t, :n]] / scale[t, :n, None]
        steps += ahead[t - 1, :n].T @ later
        behind[:n] = later @ step.T
        ahead[t - 1, :n] *= behind[:n]
    inside = np.arange(len(signs))[:, None] < sizes
    flat, where = ahead[inside], signs[inside]
    emitted = np.array([np.bincount(where, flat[:, k], SIGNS) for k in range(len(start))])
    return ahead[0].sum(axis=0), steps * step, emitted


def train(texts: DataFrame, states: int = STATES, growing: int = GROWING_PASSES,
          full: int = FULL_PASSES) -> tuple:
    """Start, step and emission probabilities, from the texts that are not held out."""
    draw = np.random.default_rng(11)
    start = np.full(states, 1 / states)
    step = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(step, 0.9)
    step /= step.sum(axis=1, keepdims=True)
    emit = draw.dirichlet(np.full(SIGNS, 2.0), states)
    width = 1 + states + SIGNS  # of a state's counts: start, steps, emissions
    part = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(1 << growing))
    for i in range(growing + full):
        model = (start, step, emit)

        def gather(batches, model=model):
            total = np.zeros((states, width))
            for batch in batches:
                for _, sizes, signs in _groups(batch):
                    first, steps, emitted = expected_counts(model, sizes, signs)
                    total += np.hstack([first[:, None], steps, emitted])
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "n"])

        taken = (part >= (1 << i - 1 if i else 0)) & (part < (1 << i)) if i < growing else F.lit(True)
        sums = texts.where(~F.col("held_out") & taken).select("n_tokens", "signs").mapInArrow(
            gather, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(states * width)
        counts[sums.column("place").to_numpy()] = sums.column("n").to_numpy()
        counts = counts.reshape(states, width)
        # What was learnt before counts as a little text, which keeps every probability above 0.
        overall = counts[:, 1 + states:].sum(axis=0) + 0.5
        emit = counts[:, 1 + states:] + 20 * emit + 20 * overall / overall.sum()
        emit /= emit.sum(axis=1, keepdims=True)
        step = counts[:, 1:1 + states] + step
        step /= step.sum(axis=1, keepdims=True)
        start = (counts[:, 0] + start) / (counts[:, 0].sum() + 1)
    return start, step, emit


def score_texts(docs: DataFrame, out: Column | None = None) -> DataFrame:
    """Log-probabilities (base 10) of every text of ``docs`` (doc_id, text).

    ``out`` tells which rows are kept from learning.  ``base_score`` is that of single
    words by smoothed count, ``score`` the model's.  Null texts count as empty: they
    consist of the end sign.  Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", (out if out is not None else F.lit(False)).alias("held_out"))
    texts, n_train = _signs(rows)
    model = train(texts)

    def score(batches):
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for at, sizes, signs in _groups(batch):
                total[at] = forward(model, sizes, signs)
            known = batch.select(["doc_id", "held_out", "n_tokens", "n_known"]).columns
            score = total / math.log(10) + batch.column("word_score").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*known, pa.array(np.full(len(total), n_train, np.int64)), batch.column("base_score"), pa.array(score)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return texts.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                   "train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores of the ``documents`` table; one text in seven is kept from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, held_out(folds=7))
