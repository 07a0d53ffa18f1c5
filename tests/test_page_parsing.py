import tracemalloc

import pyarrow as pa

from corpus_themes.functions import html


def test_nodes_of_a_large_batch_are_not_all_held_as_objects(monkeypatch):
    monkeypatch.setattr(html, "PARSED_CHARS", 20_000)
    page = "<html><body>" + "<p>net zero</p><br>" * 100 + "</body></html>"
    pages = pa.array([page] * 250 + [None, "", "<p>last"])
    tracemalloc.start()
    found = html.text_nodes.func(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # A node and its text take over 100 bytes as objects, and the batch has 25,000 of them.
    assert peak < 1_500_000
    assert len(found) == len(pages)
    assert [(n["parent"], n["hidden"], n["text"]) for n in found[0].as_py()] == html.parse_text_nodes(page)
    assert found[-3:].to_pylist() == [[], [], [{"parent": "p", "hidden": False, "text": "last"}]]
