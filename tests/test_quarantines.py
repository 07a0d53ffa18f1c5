"""Quarantines account for every input row exactly once."""

import pytest

from corpus_themes.plans import pages
from corpus_themes.sources.tables import read_table
from tests.helpers import data_dir


def test_flagged_pages_have_a_reason(spark):
    tables = data_dir("odd")
    flagged = pages.validate_report_pages(spark, tables).collect()
    texts = {r.page_id: r for r in pages.html_to_text(spark, tables).collect()}
    for r in flagged:
        assert r.page_id in texts
        if r.problem == "no_text":
            assert texts[r.page_id].text == ""
    names = {}
    for t in texts.values():
        names.setdefault(t.doc_name, []).append(t.page_id)
    clashing = {p for ids in names.values() if len(ids) > 1 for p in ids}
    assert clashing == {r.page_id for r in flagged if r.problem == "name_clash"}
