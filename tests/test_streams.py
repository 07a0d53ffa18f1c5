"""Streaming jobs end where their batch counterparts are, and resume cleanly."""

import datetime as dt

import pytest

from corpus_themes.plans import scoring
from corpus_themes.streaming import jobs as ST
from tests.helpers import canon_rows, data_dir, diff


def _split_copy(src: str, dst_first: str, dst_full: str, table: str, order_col: str):
    """Copy the small tables, and ``table`` split in two files by ``order_col``."""
    import shutil
    from pathlib import Path

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    for d in (dst_first, dst_full):
        Path(d).mkdir(parents=True, exist_ok=True)
        for name in ("stop_words", "ontology_terms", "issuers"):
            shutil.copy(f"{src}/{name}.parquet", f"{d}/{name}.parquet")
    data = pq.read_table(f"{src}/{table}.parquet")
    pq.write_table(data, f"{dst_full}/{table}.parquet")
    ordered = data.take(pc.sort_indices(data, sort_keys=[(order_col, "ascending")]))
    half = ordered.num_rows // 2
    Path(f"{dst_first}/{table}.parquet").mkdir()
    pq.write_table(ordered.slice(0, half), f"{dst_first}/{table}.parquet/part-1.parquet")
    return ordered.slice(half)


def test_streams_resume_after_new_files(spark, tmp_path):
    import shutil

    import pyarrow.parquet as pq

    src = data_dir("odd")
    first, full = str(tmp_path / "first"), str(tmp_path / "full")
    rest = _split_copy(src, first, full, "report_texts", "loaded_at")
    part = ST.stream_term_counts(spark, first).collect()
    assert canon_rows(part) == canon_rows(scoring.term_counts(spark, first).collect())
    pq.write_table(rest, f"{first}/report_texts.parquet/part-2.parquet")
    shutil.copytree(f"{first}/report_texts.parquet", f"{first}/report_texts_backup.parquet")  # another table
    got = ST.stream_term_counts(spark, first).collect()
    want = scoring.term_counts(spark, full).collect()
    assert canon_rows(got) == canon_rows(want), diff(got, want)


def test_late_older_change_does_not_override(spark, tmp_path):
    import datetime as dt
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    src = data_dir("odd")
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("report_texts", "stop_words", "ontology_terms"):
        shutil.copy(f"{src}/{name}.parquet", folder / f"{name}.parquet")
    doc = scoring.read_text_corpus_job(spark, str(folder)).orderBy("doc_id").first().doc_id
    t0 = dt.datetime(2024, 3, 1)

    def changes(rows):
        return pa.table({
            "change_id": pa.array([r[0] for r in rows], pa.int64()),
            "doc_id": [doc] * len(rows), "issuer_id": pa.array([None] * len(rows), pa.int64()),
            "op": [r[1] for r in rows],
            "changed_at": pa.array([r[2] for r in rows], pa.timestamp("us")),
            "arrived_at": pa.array([r[3] for r in rows], pa.timestamp("us"))})

    # Made-up change notices: a newer delete arrives first, an older upsert later.
    (folder / "report_changes.parquet").mkdir()
    pq.write_table(changes([(2, "DELETE ", t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2))]),
                   folder / "report_changes.parquet" / "part-1.parquet")
    first = {r.doc_id for r in ST.stream_corpus_merge(spark, str(folder)).collect()}
    assert doc not in first
    pq.write_table(changes([(1, "upsert", t0, t0 + dt.timedelta(days=30)),
                            (2, "DELETE ", t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2))]),
                   folder / "report_changes.parquet" / "part-2.parquet")
    second = {r.doc_id for r in ST.stream_corpus_merge(spark, str(folder)).collect()}
    assert second == first


def test_merged_corpus_holds_reports_loaded_later(spark, tmp_path):
    """Made-up rows: the table grows while no new change notice arrives."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))

    def load(doc):
        write("report_texts", [(doc, 1, 2020, "annual", "en", "text", dt.datetime(2024, 1, 1))],
              "doc_id string, issuer_id long, report_year int, kind string, lang string, text string, loaded_at timestamp")

    load("a.txt")
    load("gone.txt")
    write("report_changes", [(1, "gone.txt", 1, "delete", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2))],
          "change_id long, doc_id string, issuer_id long, op string, changed_at timestamp, arrived_at timestamp")
    assert [r.doc_id for r in ST.stream_corpus_merge(spark, str(tmp_path)).collect()] == ["a.txt"]
    load("b.txt")
    assert sorted(r.doc_id for r in ST.stream_corpus_merge(spark, str(tmp_path)).collect()) == ["a.txt", "b.txt"]


def test_small_batch_leaves_other_parts_alone(spark, tmp_path):
    """Made-up reports: one corrected file arrives after the rest."""
    def load(rows):
        spark.createDataFrame(
            [(doc, 1, 2020, "annual", "en", text, dt.datetime(2024, 1, day)) for doc, text, day in rows],
            "doc_id string, issuer_id long, report_year int, kind string, lang string, text string, loaded_at timestamp",
        ).write.mode("append").parquet(str(tmp_path / "report_texts.parquet"))

    spark.createDataFrame([("english", "the")], "list_name string, word string").write.parquet(
        str(tmp_path / "stop_words.parquet"))
    load([(f"{i}.txt", f"solar wind word{'abc'[i % 3]}x", 2) for i in range(200)])
    ST.stream_term_counts(spark, str(tmp_path)).collect()
    load([("7.txt", "", 3), ("8.txt", "older text", 1), ("7.txt", "", 3)])
    counts = {r.term: (r.cf, r.df) for r in ST.stream_term_counts(spark, str(tmp_path)).collect()}
    assert counts["solar"] == (199, 199) and "older" not in counts
    query, files = ST.start_term_counts(spark, str(tmp_path))
    query.awaitTermination()
    versions = list(files.newest().values())
    assert 1 <= versions.count(max(versions)) <= 2 < versions.count(min(versions))
    assert files.read().count() == 200
