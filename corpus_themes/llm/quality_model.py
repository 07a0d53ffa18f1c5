"""Quality classifier: a Kneser-Ney language model of trusted text.

For each language, an interpolated modified Kneser-Ney model over three-character
sequences is counted on the texts marked as good.  A document's perplexity under the
model of its language tells how unlike trusted text it is.  Every fifth trusted text is kept
from the counts; what lies beyond a high quantile of their perplexities is rejected.

Texts are read once and packed into blocks, which list their distinct sequences.  Trusted ids are
matched with the documents of a block, so no text is shuffled.  Sequences are counted and joined as
rows, spread over the cluster by sequence; a frequent one comes once from each block, so it is no
hot key, and no model has to fit in a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.llm.blocks import block_number, pack, resolve, term_rows, unpack
from corpus_themes.llm.samples import held_out
from corpus_themes.session import stored

POOLED = ""  # model of all trusted text, for documents of a language without its own
QUANTILE = 0.995  # of the trusted documents' log-perplexities
SLACK = 1.05  # times that quantile is still accepted
LEAST_TEXTS = 100  # trusted texts kept from the counts that a language needs for a limit of its own
LEAST_CHARACTERS = 40  # shorter texts are accepted: their perplexity says little
BLOCK_CHARACTERS = 1 << 22
SMALL_IDS = 16_000_000  # trusted documents (4 bytes each) up to which their places are broadcast to the blocks
_BITS = 21  # of a code point


def trigrams(text: str) -> np.ndarray:
    """Each character with the two before it, as one integer; the text starts after two zeros."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.concatenate([[0, 0], points])
    return (points[:-2] << 2 * _BITS) | (points[1:-1] << _BITS) | points[2:]


def _pack_frequencies(places: np.ndarray, times: np.ndarray) -> bytes:
    """Compress sorted places and their frequencies; equal bytes of the numbers lie together, which takes less room."""
    numbers = np.concatenate([np.diff(places, prepend=0), times]).astype(np.int32)
    return pack(numbers.view(np.uint8).reshape(-1, 4).T.copy().ravel().view(np.int32))


def _frequencies(refs: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and frequencies of a document with ``n`` distinct trigrams."""
    numbers = unpack(refs, 2 * n).view(np.uint8).reshape(4, -1).T.copy().ravel().view(np.int32)
    return np.cumsum(numbers[:n]), numbers[n:]


def _packed(docs: DataFrame) -> DataFrame:
    """One row a block: its documents, the frequencies of their trigrams, and its distinct trigrams."""
    kind = dict(docs.dtypes)["doc_id"]

    def block(number: int, ids: pa.Array, langs: list, each: list) -> pa.RecordBatch:
        names = sorted({v or POOLED for v in langs})
        code = np.array([names.index(v or POOLED) for v in langs])
        # Terms are (language, trigram); languages take turns.
        keys, model, refs, at = [], [], [None] * len(each), 0
        for k in range(len(names)):
            own = np.flatnonzero(code == k)
            terms, back = np.unique(np.concatenate([each[j][0] for j in own]), return_inverse=True)
            ends = np.cumsum([len(each[j][0]) for j in own])
            for j, place in zip(own, np.split(back + at, ends[:-1])):
                refs[j] = _pack_frequencies(place, each[j][1])
            keys.append(terms)
            model += [names[k]] * len(terms)
            at += len(terms)
        columns = {"doc_id": ids, "lang": pa.array(langs, pa.string()),
                   "n_chars": pa.array([int(x[1].sum()) for x in each], pa.int64()),
                   "n_distinct": pa.array([len(x[0]) for x in each], pa.int32()), "refs": pa.array(refs, pa.binary()),
                   "gram": pa.array(np.concatenate(keys)), "model": pa.array(model, pa.string())}
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in columns.values())],
            ["block", *columns])

    def count(batches):
        blocks = 0
        for batch in batches:
            langs = batch.column(2).to_pylist()
            size, first, each = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                each.append(np.unique(trigrams(text.as_py() or ""), return_counts=True))
                size += int(each[-1][1].sum())
                if size >= BLOCK_CHARACTERS or i + 1 == batch.num_rows:
                    yield block(block_number(blocks), batch.column(0).slice(first, len(each)), langs[first:i + 1], each)
                    blocks += 1
                    size, first, each = 0, i + 1, []

    return docs.select("doc_id", "text", "lang").mapInArrow(
        count, f"block long, doc_id array<{kind}>, lang array<string>, n_chars array<long>, n_distinct array<int>, "
               "refs array<binary>, gram array<long>, model array<string>")


def trigram_counts(packed: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(model, gram, n)`` over the documents whose id is in ``trusted``, by language and pooled."""
    members = packed.select("block", F.posexplode("doc_id").alias("at", "doc_id"))
    marks = members.join(trusted.select("doc_id"), "doc_id", "left_semi").groupBy("block").agg(
        F.collect_list("at").alias("marked"))
    marks = F.broadcast(marks) if trusted.count() <= SMALL_IDS else marks

    def count(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                gram, model, sizes, refs, marked = (batch.column(c)[row].values for c in range(5))
                total = np.zeros(len(gram), np.int64)
                for i in marked.to_pylist():
                    places, times = _frequencies(refs[i].as_py(), sizes[i].as_py())
                    total[places] += times
                found = pa.array(np.flatnonzero(total))
                yield pa.RecordBatch.from_arrays([model.take(found), gram.take(found), pa.array(total[total > 0])],
                                                 ["model", "gram", "n"])

    own = packed.join(marks, "block").select("gram", "model", "n_distinct", "refs", "marked").mapInArrow(
        count, "model string, gram long, n long").groupBy("model", "gram").agg(F.sum("n").alias("n"))
    own = stored(own, "trigram-counts")
    pooled = own.groupBy("gram").agg(F.sum("n").alias("n")).select(F.lit(POOLED).alias("model"), "gram", "n")
    return own.where(F.col("model") != POOLED).unionByName(pooled)


def _discounted(counts: DataFrame, context: list[str]) -> DataFrame:
    """Add to ``(context, ..., n)`` the discounted share ``p`` and the context's left-over ``rest``.

    The three discounts of each model follow from its numbers of sequences seen
    once to four times.
    """
    seen = [F.sum((F.col("n") == i).cast("double")).alias(f"n{i}") for i in (1, 2, 3, 4)]
    y = F.col("n1") / F.greatest(F.col("n1") + 2 * F.col("n2"), F.lit(1.0))

    def discount(i: int):
        raw = i - (i + 1) * y * F.col(f"n{i + 1}") / F.greatest(F.col(f"n{i}"), F.lit(1.0))
        return F.least(F.greatest(raw, F.lit(0.1)), F.lit(i - 0.05)).alias(f"d{i}")

    discounts = counts.groupBy("model").agg(*seen).select("model", *[discount(i) for i in (1, 2, 3)])
    cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    cut_rows = counts.join(discounts, "model").withColumn("cut", cut)
    totals = cut_rows.groupBy(*context).agg(F.sum("n").alias("total"), F.sum("cut").alias("lost"))
    return cut_rows.join(totals, context).select(
        *counts.columns, ((F.col("n") - F.col("cut")) / F.col("total")).alias("p"),
        (F.col("lost") / F.col("total")).alias("rest"))


def kneser_ney(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three orders of the model, each with shares ``p`` and left-overs ``rest``.

    Lower orders count the distinct characters before a sequence, not its occurrences.
    """
    mask = (1 << _BITS) - 1
    high = counts.withColumn("before", F.shiftright("gram", _BITS)).withColumn("pair", F.col("gram").bitwiseAND(F.lit((1 << 2 * _BITS) - 1)))
    third = _discounted(high, ["model", "before"])
    pairs = high.groupBy("model", "pair").agg(F.count("*").alias("n")).withColumn("middle", F.shiftright("pair", _BITS))
    second = _discounted(pairs, ["model", "middle"])
    singles = pairs.groupBy("model", F.col("pair").bitwiseAND(F.lit(mask)).alias("last")).agg(F.count("*").alias("n"))
    first = _discounted(singles, ["model"])
    return third, second, first


def log_probabilities(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """``(block, pos, logp)``: natural log-probability of each term under its model."""
    third, second, first = (stored(x, "kneser-ney") for x in kneser_ney(counts))
    known = [r[0] for r in first.select("model").distinct().collect()]
    mask = (1 << _BITS) - 1
    # Unseen characters share what the first order leaves over.
    base = first.groupBy("model").agg(F.max("rest").alias("rest1"))
    named = terms.select(
        F.when(F.col("model").isin(known), F.col("model")).otherwise(F.lit(POOLED)).alias("model"),
        "gram", "block", "pos")
    # A sequence of many blocks is looked up once.
    keyed = named.select("model", "gram").distinct().select("*", F.shiftright("gram", _BITS).alias("before"), F.col("gram").bitwiseAND(F.lit((1 << 2 * _BITS) - 1)).alias("pair"))
    keyed = keyed.withColumn("middle", F.shiftright("pair", _BITS)).withColumn("last", F.col("gram").bitwiseAND(F.lit(mask)))
    joined = (keyed.join(third.select("model", "gram", F.col("p").alias("p3")), ["model", "gram"], "left")
              .join(third.groupBy("model", "before").agg(F.max("rest").alias("rest3")), ["model", "before"], "left")
              .join(second.select("model", "pair", F.col("p").alias("p2")), ["model", "pair"], "left")
              .join(second.groupBy("model", "middle").agg(F.max("rest").alias("rest2")), ["model", "middle"], "left")
              .join(first.select("model", "last", F.col("p").alias("p1")), ["model", "last"], "left")
              .join(base, "model", "left"))
    zero, one = F.lit(0.0), F.lit(1.0)
    p1 = F.coalesce("p1", zero) + F.coalesce("rest1", one) / 0x110000
    p2 = F.coalesce("p2", zero) + F.coalesce("rest2", one) * p1
    p3 = F.coalesce("p3", zero) + F.coalesce("rest3", one) * p2
    values = joined.select("model", "gram", F.log(p3).alias("logp"))
    return named.join(values, ["model", "gram"]).select("block", "pos", "logp")


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(doc_id, lang, n_chars, log_perplexity)`` of every row of ``docs``, under models of the trusted ones."""
    packed = stored(_packed(docs), "trigram-frequencies")
    values = log_probabilities(term_rows(packed, "gram", "model"), trigram_counts(packed, trusted))

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        logp, sums = found.column("logp").to_numpy(), []
        columns = {c: block.column(c).combine_chunks().flatten() for c in ("doc_id", "lang", "n_chars", "n_distinct", "refs")}
        for refs, n in zip(columns["refs"], columns["n_distinct"].to_pylist()):
            places, times = _frequencies(refs.as_py(), n)
            sums.append(float(-(logp[places] * times).sum() / times.sum()) if n else 0.0)
        return pa.table({**{c: columns[c] for c in ("doc_id", "lang", "n_chars")}, "log_perplexity": pa.array(sums, pa.float64())})

    return resolve(packed.drop("gram", "model"), values, score,
                   f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, n_chars long, log_perplexity double")


def classify(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``(doc_id, lang, n_chars, log_perplexity, threshold, kept)`` for every row of ``docs``.

    ``docs`` holds (doc_id, text, lang), ``trusted`` the ids of good texts.  Thresholds are
    the quantile of the trusted documents of each language that the counts leave out, and over all of them
    for languages with few.  Without trusted text everything is kept, as are texts
    under ``LEAST_CHARACTERS``; null counts as empty.  Repeated rows get the same result each;
    an empty table gives an empty one.
    """
    trusted = trusted.select("doc_id").distinct()
    apart = held_out(folds=5)
    scored = stored(perplexities(docs, trusted.where(~apart)), "perplexities")
    good = scored.join(trusted.where(apart), "doc_id", "left_semi").where("n_chars >= 200")
    bound = F.percentile_approx("log_perplexity", quantile, 10_000) * SLACK
    by_lang = good.groupBy("lang").agg(F.when(F.count("*") >= LEAST_TEXTS, bound).alias("own"))
    overall = good.agg(bound).first()[0]
    limit = F.coalesce("own", F.lit(overall if overall is not None else float("inf")).cast("double"))
    return scored.join(F.broadcast(by_lang), "lang", "left").select(
        "doc_id", "lang", "n_chars", "log_perplexity", limit.alias("threshold"),
        ((F.col("n_chars") < LEAST_CHARACTERS) | (F.col("log_perplexity") <= limit)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict for ``documents``; trusted are those that ``labels`` calls good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return classify(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels.where("quality = 1"))
