"""Exact similarity join of documents on word shingles, with parity sketches.

Two documents link when the Jaccard similarity of their shingle sets is at
least 0.8.  Every link is found; none is guessed.

**Sketch.**  A document's shingles are dealt over the blocks of a sketch by
their hash, and each block is the XOR of the hashes dealt to it.  A shingle
that only one of two documents has changes one block at most, so the number of
blocks in which two sketches differ (their Hamming distance) is a lower bound
of the symmetric difference of the sets.

**Pigeonhole.**  With sizes ``a <= b`` a link allows ``(a + b) / 9`` differing
shingles at most.  A sketch with more blocks than that must agree with the
other one in some block.  Sizes fall into bands, each with its own number of blocks; a link's
documents lie in the same band or in neighbouring ones, so a document is sketched for its own band
and, if small enough to link there, for the one below.  Empty blocks say nothing and are left out;
spare blocks make up for them, and the rare document with more empty blocks than that keeps them all.

**Fewest blocks.**  A document needs one block more than it has differing shingles in any link.  It keeps
those that hold the most shingles, which few other documents match by chance.  Linked documents rank
the blocks that they agree in alike, so one of these remains in both.

**Crowds.**  A few blocks beyond that number are kept at first.  Once it is known how many documents hold
each, every document leaves out as many of its most crowded ones.  Passages that many documents share
fill few blocks of each, and these are the ones to go.

**Verification.**  Documents that share a block are compared exactly, first with
the smallest one of the block.  Groups of copies thereby become one class in a
number of comparisons that grows with the group, not with its square.  Crowded
blocks are then compared with their most central document, the one that shares
most with the others: edited copies may differ too much from each other, but link
with the text they stem from.  Only blocks that still hold several classes are
compared further, between classes.
Where such a block is crowded, by a frequent passage or a much edited template,
its documents are compared only if they share one of their rarest shingles, as
any linked ones do.

Equal sets count as one node from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_themes.llm.arrays import mix, shingles, text_slices, words_of
from corpus_themes.operators.similarity import connected_components
from corpus_themes.session import stored

SHINGLE_WORDS = 5
CROWDED = 32  # documents of a block above which pairs must share a rare shingle too
SKETCH_LONGS = 16  # bit sketch that goes with each set, in 64-bit integers
SKETCH = [f"bits{i}" for i in range(SKETCH_LONGS)]
SMALL_IDS = 2_000_000  # keys (16 MB) up to which a semi-join side is broadcast


BAND_TOPS = 4 << np.arange(39)  # largest set size of each band


def spare_blocks(differing: int) -> int:
    """Blocks beyond the allowed differences, to make up for empty and crowded ones."""
    return 5 + differing // 10


def set_id(hashes: np.ndarray) -> int:
    """64-bit identity of a set of shingles (signed, as Spark's long)."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(hashes)) ^ np.uint64(len(hashes))]))
               .view(np.int64)[0])


def sketch_blocks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the blocks of a set's sketches, each naming band, block and content.

    The second array tells how many blocks of that band the set can do without.  The
    lowest bit of a key tells neighbouring bands apart.  Sets of under four
    shingles link with equal sets only and have no blocks.
    """
    size = len(hashes)
    if size < 4:
        return np.zeros(0, np.uint64), np.zeros(0, np.int8)
    own = int(np.searchsorted(BAND_TOPS, size))
    sketches = [(own, size // 4)]  # band and most differing shingles of a link there
    if own and size * 4 <= int(BAND_TOPS[own - 1]) * 5:
        sketches.append((own - 1, (int(BAND_TOPS[own - 1]) + size) // 9))
    keys, extra = [], []
    for band, differing in sketches:
        spare = spare_blocks(int(BAND_TOPS[band]) // 4)
        n = int(BAND_TOPS[band]) // 4 + 1 + spare
        spread = mix(hashes + np.uint64(band))
        block = (spread % np.uint64(n)).astype(np.int64)
        order = np.argsort(block)
        block = block[order]
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        content, number = np.bitwise_xor.reduceat(spread[order], first), block[first]
        held = np.diff(first, append=size)
        needless = len(first) - differing - 1
        if needless < 0:  # a link may agree in empty blocks only
            full = np.zeros(n, np.uint64)
            full[number] = content
            content, number, needless = full, np.arange(n), 0
        key = mix(content + mix(number.astype(np.uint64) * np.uint64(4096) + np.uint64(band)))
        crowds = min(needless, spare, 127)
        if needless > crowds:
            key = key[np.lexsort((key, held))[needless - crowds:]]
        keys.append(key & ~np.uint64(1) | np.uint64(band & 1))
        extra.append(np.full(len(key), crowds, np.int8))
    return np.concatenate(keys), np.concatenate(extra)


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """``SKETCH_LONGS`` * 64 bits, each the parity of the hashes dealt to it."""
    n = 64 * SKETCH_LONGS
    odd = np.bincount((mix(hashes) % np.uint64(n)).astype(np.int64), minlength=n) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows of a few MB of text at a time, with the shingle hashes of each."""
    for batch in batches:
        for part in text_slices(batch.column(column)):
            yield batch.slice(part.first, part.last - part.first), list(shingles(words_of(part), SHINGLE_WORDS))


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Set ids and hashes of the texts in the first column, each set once for a task."""
    seen = set()  # a large group of copies counts once
    for _, found in _sets(batches, 0):
        new = []
        for hashes in found:
            number = set_id(hashes)
            if number not in seen:
                seen.add(number)
                new.append((number, hashes))
        if new:
            yield new


def document_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, n_shingles, set_id)`` of every row of ``docs``."""
    schema = f"doc_id {dict(docs.dtypes)[id_col]}, text_key long, n_shingles long, set_id long"

    def describe(batches):
        for rows, found in _sets(batches, 2):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([len(x) for x in found], pa.int64()),
                 pa.array(map(set_id, found), pa.int64())],
                ["doc_id", "text_key", "n_shingles", "set_id"])

    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text")).mapInArrow(describe, schema)


def _block_rows(docs: DataFrame, text_col: str) -> DataFrame:
    """``(block, set_id, extra)``: the sketch blocks of every distinct set of a task."""
    def sketch(batches):
        for new in _new_sets(batches):
            blocks, extra = zip(*(sketch_blocks(hashes) for _, hashes in new))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(blocks).view(np.int64)),
                 pa.array(np.repeat(np.array([number for number, _ in new], np.int64), list(map(len, blocks)))),
                 pa.array(np.concatenate(extra))], ["block", "set_id", "extra"])

    return docs.select(text_col).mapInArrow(sketch, "block long, set_id long, extra byte")


def _shared_blocks(rows: DataFrame) -> DataFrame:
    """Block rows ``(block, set_id, lead)`` that several sets share, less those they can do without.

    Copies of a text in several tasks repeat its rows, so a block is shared if
    its smallest and largest set differ, not if it has several rows.  ``lead`` is the smallest set
    of a block.
    """
    block = Window.partitionBy("block")
    marked = rows.select("*", F.lag("set_id").over(block.orderBy("set_id")).alias("last"),
                         F.min("set_id").over(block).alias("low"), F.max("set_id").over(block).alias("top"))
    shared = stored(marked.where("low <> top and not (last <=> set_id)").select(
        "block", "set_id", "extra", F.count("*").over(block).alias("crowd")), "crowded-blocks")
    # Linked sets keep the least crowded block that they agree in.
    of_set = Window.partitionBy("set_id", F.col("block").bitwiseAND(F.lit(1))).orderBy(F.desc("crowd"), "block")
    kept = shared.withColumn("place", F.row_number().over(of_set)).where("place > extra").select("block", "set_id")
    return kept.select("*", F.min("set_id").over(block).alias("lead"), F.max("set_id").over(block).alias("top")).where(
        "lead <> top").drop("top")


def _described(docs: DataFrame, wanted: DataFrame, text_col: str) -> DataFrame:
    """Size, bit sketch and hashes of the wanted sets ``(set_id, text_key)``, read from a text each.

    A text that several tasks hold comes once from each of them.
    """
    def collect(batches):
        for new in _new_sets(batches):
            sketches = np.array([parity_bits(hashes) for _, hashes in new], np.int64).reshape(-1, SKETCH_LONGS)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number for number, _ in new], pa.int64()), pa.array([len(x) for _, x in new], pa.int64()),
                 *(pa.array(sketches[:, i]) for i in range(SKETCH_LONGS)),
                 pa.array([x.tobytes() for _, x in new], pa.binary())],
                ["set_id", "n", *SKETCH, "hashes"])

    side = wanted.select("text_key")
    side = F.broadcast(side) if side.count() <= SMALL_IDS else side
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return (texts.join(side, "text_key", "left_semi").select("text")
            .mapInArrow(collect, f"set_id long, n long, {' long, '.join(SKETCH)} long, hashes binary"))


def _links(pairs: DataFrame, hashes_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough, compared exactly."""
    pairs = stored(pairs, "pairs")
    hashes = hashes_of(pairs.select(F.col("a").alias("set_id")).unionByName(
        pairs.select(F.col("b").alias("set_id"))).distinct())

    def verify(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if min(len(x), len(y)) * 5 < max(len(x), len(y)) * 4:
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= 80 * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = hashes.select(F.col("set_id").alias("a"), F.col("hashes").alias("x"))
    right = hashes.select(F.col("set_id").alias("b"), F.col("hashes").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(
        verify, "a long, b long")


def _near(left: str, right: str):
    """Whether two sketches differ in no more bits than a link allows."""
    differing = sum((F.bit_count(F.col(left + c).bitwiseXOR(F.col(right + c))) for c in SKETCH[1:]),
                    F.bit_count(F.col(left + SKETCH[0]).bitwiseXOR(F.col(right + SKETCH[0]))))
    return differing * 9 <= F.col(left + "n") + F.col(right + "n")


def _prefixed(sketches: DataFrame, prefix: str) -> DataFrame:
    return sketches.select(*[F.col(c).alias(prefix + c) for c in sketches.columns])


def _to_leads(shared: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of each set with the smallest set of its blocks, if their bits allow a link."""
    pairs = shared.where("set_id <> lead").select(F.col("lead").alias("a"), F.col("set_id").alias("b")).distinct()
    left, right = _prefixed(sketches, "a_"), _prefixed(sketches, "b_")
    return (pairs.join(left, F.col("a") == F.col("a_set_id")).join(right, (F.col("b") == F.col("b_set_id")) & _near("a_", "b_"))
            .select("a", "b"))


def _across(members: DataFrame, key: str, sketches: DataFrame) -> DataFrame:
    """Distinct pairs of sets that share ``key``, not their class, and may link by their bits.

    The join itself drops pairs whose sketches differ in more bits than a link allows.
    """
    rows = members.select(key, "set_id", "class").join(sketches, "set_id")
    left = rows.select(key, *[F.col(c).alias(f"a_{c}") for c in ("set_id", "class", "n", *SKETCH)])
    right = rows.select(key, *[F.col(c).alias(f"b_{c}") for c in ("set_id", "class", "n", *SKETCH)])
    near = (F.col("a_set_id") < F.col("b_set_id")) & (F.col("a_class") != F.col("b_class")) & _near("a_", "b_")
    return left.join(right, (left[key] == right[key]) & near).select(
        F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct()


def _rarest_shingles(members: DataFrame, hashes_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(shingle, set_id, class)``: the rarest fifth of each set's shingles, and one more.

    Sets that link share four fifths of their shingles, hence one of these.
    """
    def spread(batches):
        for batch in batches:
            values = [np.frombuffer(v.as_buffer(), np.int64) for v in batch.column(2)]
            if not values:
                continue
            n = np.array([len(v) for v in values])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(i).to_numpy(), n)) for i in (0, 1)]
                + [pa.array(np.repeat(n, n)), pa.array(np.concatenate(values))],
                ["set_id", "class", "n", "shingle"])

    rows = members.join(hashes_of(members.select("set_id")), "set_id").select("set_id", "class", "hashes").mapInArrow(
        spread, "set_id long, class long, n long, shingle long")
    rows = stored(rows, "shingle-rows")
    counts = rows.groupBy("shingle").agg(F.count("*").alias("holders"))
    rare_first = Window.partitionBy("set_id").orderBy("holders", "shingle")
    return (rows.join(counts, "shingle").withColumn("place", F.row_number().over(rare_first))
            .where("place <= n - ceil(n * 4 / 5) + 1 and holders > 1").select("shingle", "set_id", "class"))


def _open_blocks(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``(block, set_id, class, n)``: the rows of blocks that hold several classes."""
    named = shared.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "block", "set_id", F.coalesce("component", "set_id").alias("class"))
    open_blocks = (named.groupBy("block").agg(F.count("*").alias("n"), F.min("class").alias("low"),
                                              F.max("class").alias("high"))
                   .where("low <> high and n > 2").select("block", "n"))
    return stored(named.join(open_blocks, "block"), "open-blocks")


def _to_central(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of each set of a crowded block with the block's most central set, between classes."""
    crowded = rows.where(F.col("n") > CROWDED)
    reach = crowded.groupBy("set_id").agg(F.sum("n").alias("reach"))
    central = crowded.join(reach, "set_id").groupBy("block").agg(
        F.max(F.struct("reach", "set_id", "class")).alias("top"))
    return _to_leads(crowded.join(central, "block").where("class <> top.class").select(
        "set_id", F.col("top.set_id").alias("lead")), sketches)


def _open_pairs(rows: DataFrame, sketches: DataFrame,
                hashes_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs of different classes that may link and share one of the open blocks ``rows``."""
    crowded = stored(rows.where(F.col("n") > CROWDED).select("set_id", "class").distinct(), "crowded-sets")
    return _across(rows.where(F.col("n") <= CROWDED), "block", sketches).unionByName(
        _across(_rarest_shingles(crowded, hashes_of), "shingle", sketches)).distinct()


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to.  Null and empty
    texts, and those without a word, have no shingles, link with nothing and keep
    their own id.  Equal rows get equal results, each its own row.  Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    sets = stored(document_sets(docs, id_col, text_col), "document-sets")
    shared = stored(_shared_blocks(_block_rows(docs, text_col)), "shared-blocks")
    texts = stored(sets.join(shared.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.min("text_key").alias("text_key")), "candidate-sets")
    sketches = stored(_described(docs, texts, text_col).drop("hashes").distinct(), "set-sketches")

    def hashes_of(ids: DataFrame) -> DataFrame:
        return _described(docs, texts.join(ids, "set_id", "left_semi"), text_col).groupBy("set_id").agg(
            F.first("hashes").alias("hashes"))

    links = stored(_links(_to_leads(shared, sketches), hashes_of), "links")
    classes = connected_components(links.toDF("src", "dst"))
    for further in (_to_central, lambda rows, sketches: _open_pairs(rows, sketches, hashes_of)):
        more = stored(_links(further(_open_blocks(shared, classes), sketches), hashes_of), "links")
        if not more.isEmpty():
            # Classes stand for the links that made them, and need fewer rounds.
            classes = connected_components(classes.toDF("src", "dst").unionByName(more.toDF("src", "dst")))

    named = sets.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("class"))
    return _with_smallest(named)


def _with_smallest(named: DataFrame) -> DataFrame:
    """Attach each class's smallest id; classes may hold a third of all rows, so salted.

    Only classes of several rows are repeated for the salts.  They are never broadcast: Spark
    judges their size before they are repeated, and the driver would have to hold them all.
    """
    salts = 32
    smallest = named.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("members")).where("members > 1").drop("members")
    left = named.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
    right = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return left.join(right.hint("merge"), ["class", "salt"], "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table."""
    return similarity_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
