"""Byte-pair encoding with segment trees, and decoding.

Encoding a pre-token merges the adjacent pair of lowest rank, the leftmost of
equals, until no pair can be merged.  The ranks of the pairs are the leaves of a
segment tree of minima: its root names the next merge, and a merge changes three
leaves and their ancestors only, so a pre-token of n bytes takes n log n steps.

A task builds the trees of all its new pre-tokens together, as numpy arrays with
one row a pre-token, and merges in every tree at the same time.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.llm.pretokens import pretokens, read_tokenizer, special_tokens

CACHED = 600_000  # encoded pre-tokens that a Python worker keeps
TREE_CELLS = 1 << 16  # tree nodes that are built together, so that they stay in the CPU's cache
GROUP_CHARS = 1 << 21  # characters whose new pre-tokens are encoded together
_NONE = np.iinfo(np.int64).max


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteBpe:
    """The merges and vocabulary of a byte-level BPE tokenizer file."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        vocab = model["vocab"]
        characters = byte_characters()
        self.specials, self.finder = special_tokens(spec)
        self.of_byte = np.array([vocab[characters[b]] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max([*vocab.values(), *self.specials.values()]) + 1
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        back = {c: b for b, c in characters.items()}
        self.bytes_of = [b""] * self.width
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(back[c] for c in token)
        for token, i in self.specials.items():
            self.bytes_of[i] = token.encode()
        self.cache: dict[str, bytes] = {}

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair; _NONE where it can't be merged."""
        pair = a * self.width + b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (a >= 0) & (b >= 0), self.ranks[at], _NONE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the rows of a matrix of symbols (padded with -1) as far as they go."""
        rows, n = symbols.shape
        leaves = 1 << max(n - 1, 1).bit_length()
        following = np.tile(np.arange(1, n + 1), (rows, 1))
        before = np.tile(np.arange(-1, n - 1), (rows, 1))
        rank = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree = np.full((rows, 2 * leaves), _NONE)
        # A node holds rank * leaves + place, so the least one is the leftmost of lowest rank.
        tree[:, leaves:leaves + n - 1] = np.where(rank == _NONE, _NONE, rank * leaves + np.arange(n - 1))
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(row, place, value):
            node = place + leaves
            tree[row, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        def pair_at(row, place):
            other = following[row, place]
            value = self._rank(symbols[row, place], np.where(other < n, symbols[row, np.minimum(other, n - 1)], -1))
            put(row, place, np.where(value == _NONE, _NONE, value * leaves + place))

        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            root = tree[row, 1]
            place = root % leaves
            gone = following[row, place]
            symbols[row, place] = self.merged[root // leaves]
            symbols[row, gone] = -1
            after = following[row, gone]
            following[row, place] = after
            inner = after < n
            before[row[inner], after[inner]] = place[inner]
            put(row, gone, _NONE)
            pair_at(row, place)
            left = before[row, place]
            has = left >= 0
            if has.any():
                pair_at(row[has], left[has])
            row = row[tree[row, 1] != _NONE]
        return symbols

    def learn(self, words: list[str]) -> None:
        """Encode pre-tokens into the cache, as little-endian 32-bit ids."""
        if len(self.cache) > CACHED:
            self.cache.clear()
        raw = [(w, w.encode()) for w in words]
        raw.sort(key=lambda x: len(x[1]))
        at = 0
        while at < len(raw):
            if raw[at][0] in self.specials:
                self.cache[raw[at][0]] = np.uint32(self.specials[raw[at][0]]).tobytes()
                at += 1
                continue
            # Rows of one matrix are at most twice as long as its shortest pre-token.
            end, longest = at, 2 * len(raw[at][1]) + 2
            while end < len(raw) and len(raw[end][1]) <= longest and raw[end][0] not in self.specials \
                    and (end - at + 1) * len(raw[end][1]) * 4 <= max(TREE_CELLS, 4 * len(raw[at][1])):
                end += 1
            group = raw[at:end]
            lengths = np.array([len(b) for _, b in group])
            symbols = np.full((len(group), max(int(lengths.max()), 2)), -1, np.int64)
            filled = np.arange(symbols.shape[1]) < lengths[:, None]
            symbols[filled] = self.of_byte[np.frombuffer(b"".join(b for _, b in group), np.uint8)]
            merged = self.merge(symbols)
            kept = merged >= 0
            ids = merged[kept].astype("<u4").tobytes()
            ends = np.cumsum(kept.sum(axis=1)) * 4
            starts = np.concatenate([[0], ends[:-1]])
            for (word, _), a, b in zip(group, starts.tolist(), ends.tolist()):
                self.cache[word] = ids[a:b]
            at = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        split = [pretokens(t, self.specials, self.finder) for t in texts]
        new = set().union(*split)
        if len(self.cache) + len(new) > CACHED:
            self.cache.clear()
        self.learn([w for w in new if w not in self.cache])
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def loaded(spec: str) -> ByteBpe:
    """One encoder a Python worker, with its cache."""
    return ByteBpe(spec)


def _groups(texts: pa.Array):
    """Consecutive texts of GROUP_CHARS characters together, or one longer text."""
    group, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode_documents(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian 32-bit integers) and ``decoded`` added.

    Null texts count as empty.  An input column of either name is replaced; all
    others are kept.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    kept = docs.drop("token_ids", "decoded")
    at = kept.columns.index(text_col)

    def encode(batches):
        coder = loaded(spec.value)
        for batch in batches:
            done = 0
            for group in _groups(batch.column(at)):
                ids = coder.encode(group)
                rows = batch.slice(done, len(group))
                done += len(group)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                    [*rows.schema.names, "token_ids", "decoded"])

    schema = ", ".join(f"`{c}` {t}" for c, t in kept.dtypes)
    return kept.mapInArrow(encode, f"{schema}, token_ids binary, decoded string")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of ids and decoded text for the ``documents`` table.

    TOKENIZER_DIR names the tokenizers' folder.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, path).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
