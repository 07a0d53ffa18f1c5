"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes.

Each text is tokenized whole by a byte-level BPE tokenizer (A) and a sentencepiece model
(B).  Where tokens of both end at the same byte, the text is cut into *groups*.  An A and a B
token whose bytes overlap are *linked*, and the corpus tells how many documents link each pair.

**Anchors.**  A shared end before a space is an anchor: both sides start a space-marked token
there.  Anchors cut a document into windows of a word or so.  The alignment within a
window depends on its token ids only, so it is worked out once for each distinct pair of id
sequences and then looked up.

**Counts.**  Documents are packed into blocks (see ``blocks``), which list their distinct pairs once.
The lists meet by pair, and the counts come back to the blocks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_themes.llm.arrays import mix
from corpus_themes.llm.blocks import block_batch, block_number, pack, resolve, term_rows, unpack
from corpus_themes.llm.bpe import byte_characters
from corpus_themes.llm.pretokens import read_tokenizer
from corpus_themes.session import stored

GROUP_CHARS = 1 << 20  # of texts tokenized together
CACHED = 600_000  # words whose tokens a Python worker keeps
BLOCK_LINKS = 2_000_000  # links in the distinct windows of a block at which it is closed
WORD = re.compile(r"(?<=\S)(?= [\s\S])")  # between words; a last space stays with its word
NO_TOKENS = (0, 0, 0, 0, "", 0, b"")
_PAIR_BITS = 32


class Ragged:
    """Lists of numbers of different lengths, end to end in one array."""

    def __init__(self):
        self.values, self.first, self.length = (np.zeros(0, np.int64) for _ in range(3))

    def extend(self, values: np.ndarray, length: np.ndarray) -> None:
        self.first = np.concatenate([self.first, len(self.values) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.values = np.concatenate([self.values, values])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of some lists, one after the other, and their lengths."""
        length = self.length[rows]
        skipped = self.first[rows] - (np.cumsum(length) - length)
        return self.values[np.arange(int(length.sum())) + np.repeat(skipped, length)], length


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and the ids of words met before.

    Words start at a space after another character.  No token of either side crosses such a
    place, so the tokens of a text are those of its words.
    """

    def __init__(self, spec: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(spec)
        self.first.no_padding()
        self.first.no_truncation()
        self.first.encode_special_tokens = True  # their strings are ordinary text
        self.second = SentencePieceProcessor(model_proto=model)
        back = {c: b for b, c in byte_characters().items()}
        vocabulary = self.first.get_vocab(with_added_tokens=True)
        bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            bytes_a[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the sentencepiece model has pieces of several words")
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                   for p in pieces]
        self.bytes = bytes_a, bytes_b
        self.lengths = tuple(np.array([len(x) for x in side], np.int64) for side in self.bytes)
        self._forget()

    def _forget(self) -> None:
        self.word: dict[str, int] = defaultdict()
        self.word.default_factory = self.word.__len__
        self.ids = Ragged(), Ragged()  # of each word
        self.faithful = np.zeros(0, bool)  # whether the tokens give the word's bytes

    def encode(self, texts: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """For A and for B, the token ids of all texts and their number in each; and whether both keep the text.

        Texts start with a space.  ``WORD`` finds their words.
        """
        if len(self.word) > CACHED:
            self._forget()
        known, word, size = len(self.word), [], []
        for text in texts:
            numbers = list(map(self.word.__getitem__, WORD.split(text)))
            word += numbers
            size.append(len(numbers))
        if len(self.word) > known:
            self._learn(list(islice(reversed(self.word), len(self.word) - known))[::-1])
        word, last = np.array(word, np.int64), np.cumsum(size)
        sides = []
        for ids in self.ids:
            values, length = ids.take(word)
            sides.append((values, np.add.reduceat(length, last - size)))
        return sides, np.logical_and.reduceat(self.faithful[word], last - size)

    def _learn(self, words: list[str]) -> None:
        a = [x.ids for x in self.first.encode_batch_fast(words, add_special_tokens=False)]
        b = self.second.encode([w[1:] for w in words], num_threads=1)  # it adds the space itself
        for ids, new in zip(self.ids, (a, b)):
            ids.extend(np.fromiter(chain.from_iterable(new), np.int64), np.fromiter(map(len, new), np.int64, len(new)))
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        good = np.ones(len(raw), bool)
        for tokens, length, ids, side in zip(self.bytes, self.lengths, self.ids, (a, b)):
            values, count = ids.take(np.arange(len(self.faithful), len(self.faithful) + len(raw)))
            good &= np.diff(np.append(0, np.cumsum(length[values]))[np.cumsum(count)], prepend=0) == sizes
            if b"".join(map(tokens.__getitem__, values.tolist())) != b"".join(raw):
                good &= [b"".join(map(tokens.__getitem__, x)) == w for x, w in zip(side, raw)]
        self.faithful = np.append(self.faithful, good)


@lru_cache(maxsize=1)
def _loaded(spec: str, model: bytes) -> Tokenizers:
    return Tokenizers(spec, model)


class Alignment(NamedTuple):
    """Where the tokens of two sides meet over the same bytes."""

    common: np.ndarray  # bytes at which tokens of both end
    ends: np.ndarray  # bytes at which one ends: each closes the overlap of one A and one B token
    tokens: tuple[np.ndarray, np.ndarray]  # places of these two tokens


def align(end_a: np.ndarray, end_b: np.ndarray) -> Alignment:
    """Align two sequences of tokens, given the bytes at which each token ends."""
    ends = np.union1d(end_a, end_b)
    return Alignment(np.intersect1d(end_a, end_b, assume_unique=True), ends,
                     (np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)))


class Block:
    """Documents with the alignments of their distinct windows."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.window: dict[tuple[bytes, bytes], int] = defaultdict()
        self.window.default_factory = self.window.__len__
        self.groups: list[str] = []  # of each window, as text
        self.links = Ragged()  # of each window, as places in ``pair``
        self.pair: dict[int, int] = defaultdict()
        self.pair.default_factory = self.pair.__len__
        self.holders = np.zeros(0, np.int64)  # documents with each pair
        self.rows: list[tuple] = []

    def _learn(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Align new windows, all in one go."""
        ids = [np.frombuffer(b"".join(side), np.int32) for side in zip(*windows)]
        sizes = [np.fromiter(map(len, side), np.int64) // 4 for side in zip(*windows)]
        ends = [np.cumsum(length[x]) for length, x in zip(self.tokenizers.lengths, ids)]
        found = align(*ends)
        pairs = ids[0][found.tokens[0]].astype(np.int64) << _PAIR_BITS | ids[1][found.tokens[1]]
        distinct, back = np.unique(pairs, return_inverse=True)
        places = np.fromiter(map(self.pair.__getitem__, distinct.tolist()), np.int64, len(distinct))
        last = ends[0][np.cumsum(sizes[0]) - 1]  # where each window ends
        self.links.extend(places[back], np.diff(np.searchsorted(found.ends, last, "right"), prepend=0))

        # A group lists its A tokens, then its B tokens; commas lie within a side.
        group = [np.searchsorted(found.common, end) for end in ends]
        text, order = [], []
        for side, (x, of) in enumerate(zip(ids, group)):
            closing = np.append(of[1:] != of[:-1], True)
            text += [f"{i}{'|;'[side] if c else ','}" for i, c in zip(x.tolist(), closing.tolist())]
            order.append(2 * of + side)
        order = np.argsort(np.concatenate(order), kind="stable").tolist()
        text = list(map(text.__getitem__, order))
        cut = np.cumsum(sizes[0] + sizes[1]).tolist()
        self.groups += ["".join(text[i:j]) for i, j in zip([0, *cut], cut)]

    def _numbered(self, ids: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
        """The number of each window, given where it ends in the ids of either side.

        Windows with the same hash of their ids are looked up once.
        """
        starts = [np.append(0, cut[:-1]) for cut in cuts]
        hashed = np.zeros(len(cuts[0]), np.uint64)
        for x, start, cut in zip(ids, starts, cuts):
            place = np.arange(len(x)) - np.repeat(start, cut - start)
            hashed = mix(hashed + np.add.reduceat(mix(x.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))), start))
        _, first, same = np.unique(hashed, return_index=True, return_inverse=True)
        keys = zip(*([x[i:j].tobytes() for i, j in zip(start[first].tolist(), cut[first].tolist())]
                     for x, start, cut in zip(ids, starts, cuts)))
        known = len(self.window)
        numbers = np.fromiter(map(self.window.__getitem__, keys), np.int64, len(first))
        if len(self.window) > known:
            self._learn(list(islice(reversed(self.window), len(self.window) - known))[::-1])
        return numbers[same]

    def add(self, texts: list[str]) -> None:
        """Align some texts; those without tokens give empty rows."""
        spaced = [" " + t for t in texts if t]
        rows = iter(self._aligned(spaced) if spaced else [])
        self.rows += [next(rows) if t else NO_TOKENS for t in texts]

    def _aligned(self, texts: list[str]) -> list[tuple]:
        """A row for each text: tokens, groups and links, digest, and its distinct pairs."""
        sides, faithful = self.tokenizers.encode(texts)
        whole = [t.encode() for t, ok in zip(texts, faithful) if ok]
        if not whole:
            return [NO_TOKENS] * len(texts)
        n = len(whole)
        ids = [x[np.repeat(faithful, size)].astype(np.int32) for x, size in sides]
        sizes = [size[faithful] for _, size in sides]
        last = np.cumsum([len(x) for x in whole])  # where each text ends in the joined bytes
        data = np.frombuffer(b"".join([*whole, b"."]), np.uint8)
        ends = [np.cumsum(length[x]) for length, x in zip(self.tokenizers.lengths, ids)]
        shared = np.zeros(len(data), np.int8)
        for end in ends:
            shared[end] += 1
        common = np.flatnonzero(shared == 2)
        shared[last] = 3
        anchor = common[(data[common] == 0x20) | (shared[common] == 3)]

        window = self._numbered(ids, [np.searchsorted(end, anchor, "right") for end in ends])
        windows_to = np.searchsorted(anchor, last, "right")
        doc = np.repeat(np.arange(n), np.diff(windows_to, prepend=0))
        place, size = self.links.take(window)
        each, times = np.unique(np.repeat(doc, size) * len(self.pair) + place, return_counts=True)
        of_doc, pair = np.divmod(each, len(self.pair))
        held = np.bincount(pair, minlength=len(self.pair))
        held[:len(self.holders)] += self.holders
        self.holders = held
        pairs_to = np.searchsorted(of_doc, np.arange(n), "right")
        links = np.bincount(doc, size, n).astype(int)
        groups = np.diff(np.searchsorted(common, last, "right"), prepend=0)
        names = list(map(self.groups.__getitem__, window.tolist()))
        rows = iter([
            (int(sizes[0][i]), int(sizes[1][i]), int(groups[i]), int(links[i]),
             hashlib.sha256("".join(names[w:v])[:-1].encode()).hexdigest(), int(q - p),
             pack(np.concatenate([np.diff(pair[p:q], prepend=0), times[p:q]])))
            for i, (w, v, p, q) in enumerate(zip([0, *windows_to[:-1]], windows_to, [0, *pairs_to[:-1]], pairs_to))])
        return [next(rows) if ok else NO_TOKENS for ok in faithful]

    def batch(self, number: int, ids: list[pa.Array]) -> pa.RecordBatch:
        columns = list(zip(*self.rows))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.int32(), pa.binary()]
        names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_distinct", "refs"]
        return block_batch(number, {"doc_id": pa.concat_arrays(ids)} | {
            name: pa.array(values, kind) for name, values, kind in zip(names, columns, kinds)},
            {"pair": pa.array(self.pair, pa.int64()), "holders": pa.array(self.holders[:len(self.pair)], pa.int64())})


def _packed(docs: DataFrame, shared) -> DataFrame:
    """Packed table of documents with their alignments and the frequencies of their pairs."""
    def read(batches):
        tokenizers = _loaded(*shared.value)
        block, ids, blocks = Block(tokenizers), [], 0
        for batch in batches:
            texts, size, start = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size < GROUP_CHARS and i + 1 < batch.num_rows:
                    continue
                block.add(texts)
                ids.append(batch.column(0).slice(start, len(texts)))
                texts, size, start = [], 0, i + 1
                if len(block.links.values) >= BLOCK_LINKS:
                    yield block.batch(block_number(blocks), ids)
                    block, ids, blocks = Block(tokenizers), [], blocks + 1
        if ids:
            yield block.batch(block_number(blocks), ids)

    return docs.mapInArrow(read, f"block long, doc_id {dict(docs.dtypes)['doc_id']}, n_a long, n_b long, n_groups long, n_links long, "
                                 "groups_sha256 string, n_distinct int, refs binary, pair array<long>, holders array<long>")


def align_tokens(docs: DataFrame, byte_bpe_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How the tokens of both tokenizers meet in every row of ``docs``.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups`` and ``n_links``; ``n_best``, the links
    whose pair is the most widespread one of its A token (ties included); ``count_sum``, the documents
    that link the same pair, summed over links; ``groups_sha256``, a digest of the groups.

    Null and empty texts, and those that either tokenizer changes, have no tokens: all is 0 and the
    digest is ''.  Repeated rows count and appear each.  Other columns are ignored; an empty
    table gives an empty result.
    """
    with open(piece_path, "rb") as source:
        model = source.read()
    shared = docs.sparkSession.sparkContext.broadcast((read_tokenizer(byte_bpe_path), model))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    packed = stored(_packed(rows, shared), "aligned-windows")
    # A pair comes once from each block, so the most frequent ones are no hot keys.
    counts = stored(term_rows(packed, "pair", "holders").withColumn(
        "holders", F.sum("holders").over(Window.partitionBy("pair"))), "pair-documents")
    first = F.shiftright("pair", _PAIR_BITS)
    highest = counts.groupBy(first.alias("a")).agg(F.max("holders").alias("highest"))  # a row for each A token
    values = counts.join(F.broadcast(highest), first == F.col("a")).select(
        "block", "pos", "holders", (F.col("holders") == F.col("highest")).alias("best"))

    def total(docs: pa.Table, found: pa.Table) -> pa.Table:
        holders = found.column("holders").to_numpy()
        best = found.column("best").to_numpy().astype(bool)
        sums, bests = [], []
        for refs, n in zip(docs.column("refs"), docs.column("n_distinct").to_pylist()):
            both = unpack(refs.as_py(), 2 * n).astype(np.int64)
            at, times = np.cumsum(both[:n]), both[n:]
            sums.append(int((holders[at] * times).sum()))
            bests.append(int(times[best[at]].sum()))
        return pa.table({**{c: docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
                         "n_best": pa.array(bests, pa.int64()), "count_sum": pa.array(sums, pa.int64()),
                         "groups_sha256": docs.column("groups_sha256")})

    return resolve(packed.drop("pair", "holders"), values, total,
                   f"doc_id {dict(rows.dtypes)['doc_id']}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                   "count_sum long, groups_sha256 string")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of the ``documents`` table; TOKENIZER_DIR names the tokenizers' folder."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
