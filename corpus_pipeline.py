"""Corpus pipeline: from raw documents to encoded training data.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its result is
written as Parquet and read again as the next one's ``docs``.  All stages but the last
keep the columns of ``documents``, whatever further columns it has.

Null and empty texts hold no letter, so the first stage drops them.  Rows that share an id are one
document: they stay or go together.  An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.llm import bpe, language, quality_model, replication, similarity_join
from corpus_themes.llm.samples import held_out
from corpus_themes.session import stored


def _private(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with names for further columns that no operator uses, and the way back."""
    own = {c: f"_further{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "lang", "source")}
    return docs.withColumnsRenamed(own), {new: old for old, new in own.items()}


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language, and name the language of those that lack it.

    How far a text may be from the known languages follows from good texts kept from learning.
    """
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")
    apart = held_out()
    docs, names = _private(docs)
    named = language.identify(docs, docs.where(~apart).select("doc_id", "text", "lang"),
                              docs.where(apart & F.col("lang").isNotNull()).join(good, "doc_id", "left_semi"))
    return named.where(F.col("lang_pred") != language.UNKNOWN).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*docs.columns).withColumnsRenamed(names)


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted text of their language."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = quality_model.classify(docs, labels.where("quality = 1"))
    return docs.join(judged.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate class."""
    classes = similarity_join.similarity_classes(docs)
    copies = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every source the same weight by repeating its documents, in random order."""
    renamed, names = _private(docs)
    return replication.mix_sources(renamed).select(*renamed.columns).withColumnsRenamed(names)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document; TOKENIZER_DIR names the tokenizers' folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, path).select(
        "doc_id", "lang", "source", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language ID", identify_language),
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
