"""Folders of files feed the same scoring as tables do.  All contents are made up."""

import math

import pytest
from pyspark.sql import functions as F
from corpus_themes.sources.ontology import ontology_file_drop_counts, read_ontology_files


def test_objects_inside_records_belong_to_them(spark):
    files = spark.createDataFrame(
        [(1, "same.json", '{"topic_cd":"a","term":"b","meta":{"x":{"term":"no"}}}{"topic_cd":"a","term":2,"m":{"term":"c"}}'),
         (2, "same.json", '[{"topic_cd":"a","term":"d"}, {"topic_cd":"a","term":"d"}]\n{"topic_cd":"a","m":{"term":"e"}')],
        "file_id long, file_name string, body string").withColumn("uploaded_at", F.current_timestamp())
    assert {r["term"] for r in read_ontology_files(files).collect()} == {"b", "d"}
    assert sorted(map(tuple, ontology_file_drop_counts(files).collect())) == [(1, "same.json", 2, 1), (2, "same.json", 2, 0)]
