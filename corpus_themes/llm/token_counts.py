"""Token counts of whole documents without their token ids.

The pieces of a pre-token do not depend on the text around it.  So the tokenizer
runs once for each distinct pre-token of the corpus; a document's count is the sum
over its pre-token frequencies.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.llm.blocks import BLOCK_TERMS, block_batch, block_number, pack, resolve, term_rows, unpack
from corpus_themes.llm.pretokens import pretokens, read_tokenizer, special_tokens
from corpus_themes.session import stored


def _pretoken_frequencies(docs: DataFrame, spec) -> DataFrame:
    """Packed table of documents with their pre-token frequencies."""
    kind = dict(docs.dtypes)["doc_id"]

    def count(batches):
        specials, finder = special_tokens(spec.value)
        blocks = 0
        number: dict[str, int] = defaultdict()
        number.default_factory = number.__len__
        ids, sizes, kinds, refs = [], [], [], []

        def closed():
            return block_batch(
                block_number(blocks),
                {"doc_id": pa.concat_arrays(ids), "n_bytes": pa.array(sizes, pa.int64()),
                 "n_distinct": pa.array(kinds, pa.int32()), "refs": pa.array(refs, pa.binary())},
                {"terms": pa.array(number, pa.string())})

        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                at = np.fromiter(map(number.__getitem__, pretokens(text, specials, finder)), np.int32)
                at.sort()
                first = np.flatnonzero(np.diff(at, prepend=-1))
                times = np.diff(first, append=len(at))
                ids.append(batch.column(0).slice(i, 1))
                sizes.append(len(text.encode()))
                kinds.append(len(first))
                refs.append(pack(np.concatenate([np.diff(at[first], prepend=0), times])))
                if len(number) >= BLOCK_TERMS:
                    yield closed()
                    blocks += 1
                    number.clear()
                    ids, sizes, kinds, refs = [], [], [], []
        if ids:
            yield closed()

    return docs.mapInArrow(count, f"block long, doc_id {kind}, n_bytes long, n_distinct int, refs binary, "
                                  "terms array<string>")


def _pieces(terms: DataFrame, spec) -> DataFrame:
    """``(block, pos, pieces)``: rows meet by term, so each is tokenized once."""
    def tokenize(batches):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        known: dict[str, int] = {}
        for batch in batches:
            coded = pc.dictionary_encode(batch.column(2))
            names = coded.dictionary.to_pylist()
            new = [name for name in names if name not in known]
            known.update(zip(new, map(len, tokenizer.encode_batch(new, add_special_tokens=False))))
            pieces = np.array([known[name] for name in names], np.int32)[coded.indices.to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(pieces)],
                                             ["block", "pos", "pieces"])

    return terms.repartition("terms").mapInArrow(tokenize, "block long, pos int, pieces int")


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Counts equal those of the ``tokenizers`` library without begin, end or padding;
    special strings in a text count as one token, as it does by default.  Null
    texts count as empty; repeated rows give repeated results; other columns are
    ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    packed = stored(_pretoken_frequencies(rows, spec), "pretoken-frequencies")
    pieces = _pieces(term_rows(packed, "terms"), spec)

    def total(docs: pa.Table, found: pa.Table) -> pa.Table:
        value = found.column("pieces").to_numpy().astype(np.int64)
        counts = []
        for refs, n in zip(docs.column("refs"), docs.column("n_distinct").to_pylist()):
            both = unpack(refs.as_py(), 2 * n)
            counts.append(int((value[np.cumsum(both[:n])] * both[n:]).sum()) if n else 0)
        counts = pa.array(counts, pa.int64())
        return pa.table({"doc_id": docs.column("doc_id"), "n_bytes": docs.column("n_bytes"),
                         "n_tokens": counts, "over_limit": pc.greater(counts, limit)})

    kind = dict(rows.dtypes)["doc_id"]
    return resolve(packed.drop("terms"), pieces, total,
                   f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table; TOKENIZER_DIR names the tokenizers' folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
