"""Ontology and stop-list readers.

An ontology maps topic codes to terms.  Terms may be multi-word phrases; for
matching they are lower-cased and their spaces become '_', so that a phrase
merged in the text survives tokenisation as one token.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Allowed characters of a topic code or term: ASCII letters, digits, '_',
# ASCII white space, '-' and '&'.
ONTOLOGY_VALUE_PATTERN = "^[A-Za-z0-9_ \\t\\n\\r\\f\\x0B&\\-]*\\z"

# Upper bound on side data gathered to the driver (stop lists, phrase lists).
MAX_SIDE_LIST = 100_000
MAX_PHRASES = 2_000_000  # tens of MB as a list; executors index it

# A JSON object; braces inside quoted values belong to the value, and a quoted value ends on its line.
_QUOTED = r'"(?:[^"\\\n]|\\.)*+"'
NESTING = 12  # levels of objects inside a record


def _object_pattern(levels: int) -> str:
    inside = f"|{_object_pattern(levels - 1)}" if levels else ""
    return r'\{(?:[^{}"]++|' + _QUOTED + inside + r')*+\}'


_RECORD = StructType([StructField("topic_cd", StringType()), StructField("term", StringType())])


def valid_value(c: str) -> F.Column:
    return F.col(c).isNotNull() & F.col(c).rlike(ONTOLOGY_VALUE_PATTERN)


def normalize_pairs(records: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Turn ``(topic_cd, term)`` records into distinct ``(topic, term, phrase)``.

    Records with a null or badly formed value are dropped.  ``topic`` and
    ``phrase`` are lower-cased; ``term`` is the phrase with spaces turned
    into '_'.  No trimming: a term with outer or doubled spaces is kept as is
    and simply never matches a token.
    """
    phrase = F.lower(F.col("term"))
    return (
        records.where(valid_value("topic_cd") & valid_value("term"))
        .select(*keys,
                F.lower(F.col("topic_cd")).alias("topic"),
                F.replace(phrase, F.lit(" "), F.lit("_")).alias("term"),
                phrase.alias("phrase"))
        .distinct()
    )


def normalize_ontology_terms(ontology_terms: DataFrame, cache: bool = False) -> DataFrame:
    """The ontology pairs used for matching: distinct ``(topic, term, phrase)``.

    The curated ontology is small and read by several steps of one job
    (phrase list, size check, joins); ``cache`` keeps it in memory.
    """
    pairs = normalize_pairs(ontology_terms)
    return pairs.persist(StorageLevel.MEMORY_AND_DISK) if cache else pairs


def ontology_file_records(ontology_files: DataFrame) -> DataFrame:
    """Every complete JSON object of each uploaded file, with its fields.

    Bodies may be JSON lines, a JSON array or concatenated pretty-printed
    objects; each complete ``{...}`` is one record, and objects inside it belong to it.  A
    truncated trailing object or an empty body yields nothing.  Returns
    ``(file_id, file_name, uploaded_at, record_no, topic_cd, term)``.
    """
    # What follows a colon lies inside an object, even if that one is truncated.
    objects = F.regexp_extract_all(F.col("body"), F.lit(r"(?<!:\s{0,20})" + _object_pattern(NESTING)), 0)
    own_fields = F.regexp_replace(F.substring("json", 2, 2**31 - 1), _object_pattern(NESTING), "null")

    def string_field(name: str) -> F.Column:
        # JSON parsing would turn a number into text; only quoted values count.
        quoted = own_fields.rlike(f'"{name}"\\s*:\\s*"')
        return F.when(quoted, F.col(f"r.{name}")).alias(name)

    return (
        ontology_files.select("file_id", "file_name", "uploaded_at",
                              F.posexplode(objects).alias("record_no", "json"))
        .select("file_id", "file_name", "uploaded_at", "record_no", "json",
                F.from_json("json", _RECORD).alias("r"))
        .select("file_id", "file_name", "uploaded_at", "record_no",
                string_field("topic_cd"), string_field("term"))
    )


def read_ontology_files(ontology_files: DataFrame) -> DataFrame:
    """Normalised ``(file_name, topic, term, phrase)`` pairs per uploaded file."""
    return normalize_pairs(ontology_file_records(ontology_files), keys=("file_name",))


def ontology_file_drop_counts(ontology_files: DataFrame) -> DataFrame:
    """Per uploaded file: complete records found and records dropped as unusable."""
    records = ontology_file_records(ontology_files)
    usable = valid_value("topic_cd") & valid_value("term")
    counted = records.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.count(F.when(~usable | F.col("topic_cd").isNull() | F.col("term").isNull(), 1))
        .alias("n_dropped"))
    return (ontology_files.select("file_id", "file_name").join(counted, "file_id", "left")
            .fillna(0, ["n_records", "n_dropped"]))


def _bounded_collect(df: DataFrame, what: str, limit: int = MAX_SIDE_LIST) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} entries; refusing to gather it")
    return rows


def stop_word_list(stop_words: DataFrame, list_name: str = "english") -> list[str]:
    """Distinct words of one named stop list (bounded side data)."""
    # A plain bounded scan: deduplicating here avoids a shuffle for a tiny list.
    rows = _bounded_collect(
        stop_words.where(F.col("list_name") == list_name).select("word"),
        f"stop list {list_name!r}")
    return sorted({r["word"] for r in rows if r["word"] is not None})


def phrase_list(pairs: DataFrame) -> list[tuple[str, str]]:
    """Multi-word phrases to merge, longest first, then in binary order.

    Returns ``(phrase, joined)`` with ``joined`` the underscore form.
    """
    rows = _bounded_collect(
        pairs.where(F.col("phrase").contains(" ")).select("phrase").distinct(),
        "phrase list", MAX_PHRASES)
    phrases = sorted((r["phrase"] for r in rows), key=lambda p: (-len(p), p.encode("utf-8")))
    return [(p, p.replace(" ", "_")) for p in phrases]


def all_phrases(pairs: DataFrame) -> list[str]:
    """The distinct phrases of an ontology, of one word or several (bounded side data)."""
    rows = _bounded_collect(pairs.select("phrase").distinct(), "ontology", MAX_PHRASES)
    return sorted(r["phrase"] for r in rows)


def term_topics(pairs: DataFrame) -> dict[str, list[str]]:
    """Map each ontology term to its sorted topics (bounded side data)."""
    rows = _bounded_collect(pairs.select("term", "topic").distinct(), "ontology")
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["term"], []).append(r["topic"])
    return {t: sorted(ts) for t, ts in out.items()}
