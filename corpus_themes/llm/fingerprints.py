"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint holds the ``k`` smallest distinct hashes of a text's five-word
shingles.  From two of them follow estimates of resemblance (Jaccard
similarity) and containment, from one the number of distinct shingles; the
fingerprints of a document's parts merge into that of the whole.  With k = 128,
the standard error of a resemblance is 0.045 at most.

All of it is DataFrame operations over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 128
SHINGLE_WORDS = 5


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of the word runs of a text, repeats included.

    Words are split at ASCII white space and A-Z count as a-z.  A text of fewer
    words has one run, all of it; an empty or null one has none.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                          "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lowered, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    keys = F.transform(words, lambda w: F.xxhash64(w))

    def runs(key: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(key) - (size - 1), F.lit(1)))
        return F.when(F.size(key) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(key, i, size))))

    # A one-step fold names the word keys once, so they aren't hashed anew for each run.
    return F.flatten(F.transform(F.array(keys), runs))


def bottom_k(hashes: Column, k: int = K) -> Column:
    """The ``k`` smallest distinct values, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Fingerprint of the union of two parts."""
    return bottom_k(F.concat(a, b), k)


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(sketch, k).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity; two fingerprints without hashes are alike (1)."""
    union = merged(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(common / F.size(union))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(shared / distinct_shingles(a, k), F.lit(1.0)))


def as_text(sketch: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = K) -> DataFrame:
    """``(doc_id, sketch, n_shingles)`` for every row; n_shingles is an estimate."""
    sketched = docs.select(F.col(id_col).alias("doc_id"), bottom_k(shingle_hashes(F.col(text_col)), k).alias("sketch"))
    return sketched.withColumn("n_shingles", distinct_shingles(F.col("sketch"), k))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next larger ``key``; the last takes the first's.

    ``key`` holds integers (null sorts first); rows that share it follow each other by
    their hash.  The rows are dealt into ranges of the key, and the first row of each
    range is also sent to the range before, so no task sees the whole table.
    """
    spark = rows.sparkSession
    n = 2 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cuts = sorted(set(rows.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 10 * n)).first()[0] or []))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda c: c < F.col(key)))
    place = F.when(F.col(key).isNull(), F.lit(0)).otherwise(part)
    # One integer pair a range: where it starts, and which range comes before it.
    starts = [tuple(r) for r in rows.groupBy(place.alias("range")).agg(
        F.min(F.coalesce(F.col(key), F.lit(-2**63))).alias("start")).orderBy("range").collect()]
    before = {start: starts[i - 1][0] for i, (_, start) in enumerate(starts)}
    lookup = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]).cast("map<bigint,int>")
    sent = F.element_at(lookup, F.coalesce(F.col(key), F.lit(-2**63)))
    dealt = (rows.withColumn("_place", place).withColumn("_tie", F.xxhash64(*columns))
             .withColumn("_to", F.explode(F.when(sent.isNull(), F.array(F.struct(F.col("_place").alias("r"), F.lit(0).alias("guest"))))
                                          .otherwise(F.array(F.struct(F.col("_place").alias("r"), F.lit(0).alias("guest")),
                                                             F.struct(sent.alias("r"), F.lit(1).alias("guest"))))))
             .select(*rows.columns, "_tie", "_to.r", "_to.guest"))
    by_key = Window.partitionBy("r").orderBy("guest", key, "_tie")
    following = dealt.withColumn("_next", F.lead(F.struct(*columns)).over(by_key)).where("guest = 0")
    return following.select(*rows.columns, *[F.col("_next")[c].alias(f"next_{c}") for c in columns])


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited text has its second half replaced by the start of the next
    document's text.  Null texts count as empty; a text without words has the
    empty fingerprint.  Other columns are ignored, and an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("sketch", bottom_k(shingle_hashes(F.col("text"))))
    both = with_next(rows, "doc_id", ["text", "sketch"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = both.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    sketched = edited.withColumn("edited_sketch", bottom_k(shingle_hashes(F.col("edited"))))
    return sketched.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("n_shingles"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, of its texts and of edited copies."""
    return edited_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
