"""Set similarity at scale: candidates, exact Jaccard checks, components.

Candidate pairs for listing come from locality-sensitive hashing: documents whose MinHash
signatures agree on a whole band share a bucket.  Among many documents, most pairs of a bucket
meet by chance; they are dropped by a few bits of the other hashes before any is written.
Every candidate left is then verified with the exact Jaccard index of the two token sets, so reported
similarities are exact; only recall is probabilistic.  Links for clusters miss
nothing: they come from the rarest tokens, which similar sets must share.  Identical sets are
collapsed to one representative first, so a large group of copies never
fills a bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_themes.operators.ranking import salted_join
from corpus_themes.session import stored

# 16 bands of 4 hashes: a pair at Jaccard 0.8 shares a band with probability
# 1 - (1 - 0.8**4)**16 > 0.9997; at 0.3 with probability about 0.12.
DEFAULT_BANDS = 16
DEFAULT_ROWS = 4
SKETCH_LONGS = 32  # 64-bit integers of a parity sketch; sets of up to FINE_SIZE tokens fill half of them
FINE_SIZE = 800


def minhash_signatures(pairs: DataFrame, n_hashes: int) -> DataFrame:
    """``(doc_id, sig)``: ``n_hashes`` minima of seeded 64-bit hashes per document.

    Works on the long ``(doc_id, term)`` table: one generated projection
    computes every seeded hash and one hash aggregation takes the minima, so
    the hashing stays in compiled code and needs no shuffle when the table is
    already partitioned by document.
    """
    hashed = pairs.select("doc_id", *[F.xxhash64("term", F.lit(i)).alias(f"h{i}")
                                      for i in range(n_hashes)])
    minima = hashed.groupBy("doc_id").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(n_hashes)])
    return minima.select("doc_id", F.array(*[f"h{i}" for i in range(n_hashes)]).alias("sig"))


def set_groups(sets: DataFrame) -> DataFrame:
    """Collapse identical token sets: ``(doc_id, rep, n_members)`` per document.

    ``rep`` is the smallest doc_id holding the same set.  Keyed by a 256-bit
    digest of the sorted set; the partial aggregation keeps hot groups cheap.
    """
    keyed = sets.select("doc_id", F.sha2(F.array_join(F.array_sort("tokens"), " "), 256).alias("h"))
    groups = keyed.groupBy("h").agg(F.min("doc_id").alias("rep"), F.count("*").alias("n_members"))
    # One set may be shared by a large share of all documents: salt the join.  Most sets have one document only.
    return salted_join(keyed, groups.where("n_members > 1").hint("merge"), "h", how="left").select(
        "doc_id", F.coalesce("rep", "doc_id").alias("rep"),
        F.coalesce("n_members", F.lit(1).cast("long")).alias("n_members"), "h")


def _low_bits(n: int) -> Column:
    """The lowest four bits of each of ``n`` MinHashes, 16 hashes to a 64-bit integer."""
    def packed(first: int) -> Column:
        bits = F.lit(0).cast("long")
        for i in range(first, min(first + 16, n)):
            bits = bits.bitwiseOR(F.shiftleft(F.col("sig")[i].bitwiseAND(F.lit(15)), 4 * (i - first)))
        return bits

    return F.array(*[packed(first) for first in range(0, n, 16)])


def _differing(a: str, b: str, first: int, last: int) -> Column:
    """In how many bits two arrays of 64-bit integers differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(first + 1, last)),
               F.bit_count(F.col(a)[first].bitwiseXOR(F.col(b)[first])))


def candidate_pairs(sets: DataFrame, bands: int = DEFAULT_BANDS,
                    rows: int = DEFAULT_ROWS, threshold: float = 0.8) -> DataFrame:
    """``(doc_a, doc_b)`` with ``doc_a < doc_b`` sharing a band bucket, and enough of all hashes.

    Of four bits of two different hashes, two differ on average.  Pairs are dropped if so many
    bits differ that a similarity of ``threshold`` is five standard deviations off.
    """
    n, unlike = bands * rows, 1 - threshold
    most = 2 * n * unlike + 5 * math.sqrt(n * unlike * (5 - 4 * unlike)) + 1
    pairs = (sets.select("doc_id", F.explode_outer("tokens").alias("term"))
             .where(F.col("term").isNotNull()))
    signed = minhash_signatures(pairs, n)
    banded = signed.select(
        "doc_id", _low_bits(n).alias("bits"),
        F.posexplode(F.array(*[F.xxhash64(F.slice("sig", j * rows + 1, rows)) for j in range(bands)]))
        .alias("band", "bucket"))
    a, b = banded.alias("a"), banded.alias("b")
    return (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.doc_id") < F.col("b.doc_id"))
                   & (_differing("a.bits", "b.bits", 0, -(-n // 16)) <= most))
            .select(F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b"))
            .distinct())


def exact_jaccard(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Attach the exact Jaccard index of the two token sets of each pair."""
    sa = sets.select(F.col("doc_id").alias("doc_a"), F.col("tokens").alias("ta"))
    sb = sets.select(F.col("doc_id").alias("doc_b"), F.col("tokens").alias("tb"))
    joined = pairs.join(sa, "doc_a").join(sb, "doc_b")
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    return joined.select("doc_a", "doc_b", (inter / union).alias("similarity"))


def rarest_tokens(sets: DataFrame, threshold: float) -> DataFrame:
    """``(term, doc_id, n)``: so many of each set's rarest tokens that similar sets share one."""
    terms = (sets.select("doc_id", F.size("tokens").alias("n"), F.explode_outer("tokens").alias("term"))
             .where(F.col("term").isNotNull()))
    holders = terms.groupBy("term").agg(F.count("*").alias("holders"))
    rare_first = Window.partitionBy("doc_id").orderBy("holders", "term")
    # The small term keeps rounding from shortening the list.
    enough = F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1
    return (terms.join(holders, "term").withColumn("place", F.row_number().over(rare_first))
            .where((F.col("place") <= enough) & (F.col("holders") > 1)).select("term", "doc_id", "n"))


def parity_sketches(sets: DataFrame) -> DataFrame:
    """``(doc_id, bits)``: for each bit, whether an odd number of the set's tokens falls to it.

    A token that only one of two sets has changes one bit, so sets differ in at least as
    many tokens as their sketches in bits.
    """
    width = F.when(F.size("tokens") > FINE_SIZE, 64 * SKETCH_LONGS).otherwise(32 * SKETCH_LONGS)
    slots = (sets.select("doc_id", width.alias("width"), F.explode("tokens").alias("term"))
             .select("doc_id", F.pmod(F.xxhash64("term"), "width").cast("int").alias("slot"))
             .select("doc_id", F.expr("slot div 64").alias("place"), F.expr("shiftleft(1L, slot % 64)").alias("bit")))
    parts = slots.groupBy("doc_id").agg(*[
        F.bit_xor(F.when(F.col("place") == i, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"b{i}")
        for i in range(SKETCH_LONGS)])
    return parts.select("doc_id", F.array(*[f"b{i}" for i in range(SKETCH_LONGS)]).alias("bits"))


def may_link(a: str, b: str, threshold: float) -> Column:
    """Whether two sets with columns ``n`` and ``bits`` can be as similar as ``threshold``, by sizes and sketches.

    A sketch of twice the bits becomes a smaller one when its halves are combined.
    """
    half = SKETCH_LONGS // 2
    combined = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i]).bitwiseXOR(
        F.col(f"{a}.bits")[i + half]).bitwiseXOR(F.col(f"{b}.bits")[i + half])) for i in range(half)), F.lit(0))
    sizes = F.col(f"{a}.n"), F.col(f"{b}.n")
    differing = F.when(F.least(*sizes) > FINE_SIZE, _differing(f"{a}.bits", f"{b}.bits", 0, SKETCH_LONGS)).otherwise(combined)
    return ((F.least(*sizes) >= F.greatest(*sizes) * threshold - 1e-9)
            & (differing <= (sizes[0] + sizes[1]) * ((1 - threshold) / (1 + threshold)) + 1e-6))


def connecting_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``(src, dst)`` that connect exactly the sets that all similar pairs connect.

    Each group of sets with a rare token in common is first compared with one of
    its sets; only pairs that this leaves in different classes are compared then.
    """
    rows = stored(rarest_tokens(sets, threshold).join(parity_sketches(sets), "doc_id"), "rarest-tokens")

    def linked(pairs):
        found = exact_jaccard(pairs.distinct(), sets).where(F.col("similarity") >= threshold)
        return stored(found.select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst")), "links")

    own = F.struct("doc_id", "n", "bits")
    led = rows.select(own.alias("b"), F.min(own).over(Window.partitionBy("term")).alias("a"))
    links = linked(led.where((F.col("a.doc_id") != F.col("b.doc_id")) & may_link("a", "b", threshold)).select(
        F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b")))
    classes = connected_components(links).withColumnRenamed("node", "doc_id")
    named = rows.join(classes, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    a, b = named.alias("a"), named.alias("b")
    across = a.join(b, (F.col("a.term") == F.col("b.term")) & (F.col("a.doc_id") < F.col("b.doc_id"))
                    & (F.col("a.component") != F.col("b.component"))
                    & may_link("a", "b", threshold))
    return links.unionByName(linked(across.select(
        F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node that an edge ``(src, dst)`` names.

    ``component`` is the smallest node of the connected component.  Alternates
    two steps that rewire each node's neighbours to their smallest one (first
    the larger neighbours, then the smaller ones) until every node hangs off
    its component's minimum, which takes a number of rounds logarithmic in the
    graph, however long its chains are.  Each round is stored, never gathered.
    """
    current = stored(_oriented(edges.select("src", "dst")), "edges")
    while _unsettled(current):
        both = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # Larger neighbours of a node move to the smallest of its neighbourhood.
        lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        moved = (both.where("dst > src").join(lowest, "src")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        moved = _oriented(moved)
        # A node and its smaller neighbours move to the smallest of these.
        lowest = moved.groupBy("src").agg(F.min("dst").alias("low"))
        joined = moved.join(lowest, "src")
        settled = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
            lowest.select("src", F.col("low").alias("dst")))
        current = stored(_oriented(settled), "edges")
    roots = current.select(F.col("dst").alias("node")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node has several smaller neighbours, or smaller and larger ones."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return bool(nodes.agg(F.max(F.col("smaller") + F.col("larger") * F.signum("smaller") > 1)).first()[0])
