"""Explicit schemas of the input tables (never inferred at read time)."""

from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REPORT_TEXTS = _schema(
    ("doc_id", StringType()), ("issuer_id", LongType()), ("report_year", IntegerType()),
    ("kind", StringType()), ("lang", StringType()), ("text", StringType()),
    ("loaded_at", TimestampType()),
)

REPORT_PAGES = _schema(
    ("page_id", LongType()), ("issuer_id", LongType()), ("file_path", StringType()),
    ("html", StringType()), ("fetched_at", TimestampType()),
)

REPORT_CHANGES = _schema(
    ("change_id", LongType()), ("doc_id", StringType()), ("issuer_id", LongType()),
    ("op", StringType()), ("changed_at", TimestampType()), ("arrived_at", TimestampType()),
)

ONTOLOGY_TERMS = _schema(("id", LongType()), ("topic_cd", StringType()), ("term", StringType()))

ONTOLOGY_FILES = _schema(
    ("file_id", LongType()), ("file_name", StringType()), ("body", StringType()),
    ("uploaded_at", TimestampType()),
)

STOP_WORDS = _schema(("list_name", StringType()), ("word", StringType()))

ISSUERS = _schema(
    ("issuer_id", LongType()), ("issuer_code", StringType()), ("name", StringType()),
    ("country", StringType()), ("sector", StringType()),
)

TABLE_SCHEMAS = {
    "report_texts": REPORT_TEXTS,
    "report_pages": REPORT_PAGES,
    "report_changes": REPORT_CHANGES,
    "ontology_terms": ONTOLOGY_TERMS,
    "ontology_files": ONTOLOGY_FILES,
    "stop_words": STOP_WORDS,
    "issuers": ISSUERS,
}
