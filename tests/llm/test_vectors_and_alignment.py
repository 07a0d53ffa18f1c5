"""Neighbour search, whitening and token alignment against brute force.

All vectors and texts are made up for the tests.
"""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_themes.llm import neighbours, token_alignment, whitening

SCHEMA = "vec_id long, embedding array<float>, score string"
NAN, INF = float("nan"), float("inf")
ODD = [(9001, None, "x"), (9002, [], "x"), (9003, [1.0, None, 0.0, 0.0], "x"), (9004, [NAN, 0.0, 0.0, 1.0], "x"),
       (9005, [INF, 0.0, 0.0, 1.0], "x"), (9006, [1.0, 2.0], "x")]


def cosine(a, b):
    a, b = np.array(a, float), np.array(b, float)
    return float((a * b).sum() / math.sqrt((a * a).sum()) / math.sqrt((b * b).sum()))


def brute_nearest(rows, k=5):
    vectors = {i: v for i, v in rows if any(v)}
    return {q: sorted(((-round(cosine(vectors[q], v), 12), i) for i, v in vectors.items() if i != q))[:k]
            for q in vectors if q % 5 == 0}


def test_nearest_vectors_equal_brute_force_with_copies_and_odd_rows(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(size=4)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(500, [0.0] * 4)]
    docs = spark.createDataFrame([(*r, "x") for r in rows] + ODD, SCHEMA).repartition(5)
    got = {}
    for r in neighbours.nearest(docs, F.col("vec_id") % 5 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    want = brute_nearest(rows)
    assert got.keys() == want.keys()
    hits = sum(i in {v for v, _ in got[q].values()} for q, near in want.items() for _, i in near)
    assert hits >= 0.95 * 5 * len(want)
    assert [v for _, (v, _) in sorted(got[300].items())] == [7, 301, 302, 303, 304]  # ties: smaller ids
    vectors = dict(rows)
    assert all(s == pytest.approx(cosine(vectors[q], vectors[v]), abs=1e-14) and q != v
               for q, near in got.items() for v, s in near.values())


def test_few_rows_have_all_others_as_neighbours(spark):
    docs = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 1.0], ""), (2, [1.0, 1.0], ""), (2, [1.0, 1.0], "")], SCHEMA)
    got = sorted(tuple(r)[:3] for r in neighbours.nearest(docs, F.col("vec_id") == 0).collect())
    assert got == [(0, 1, 2), (0, 2, 1)]
    assert neighbours.nearest(docs, F.lit(False)).count() == 0
    assert neighbours.nearest(docs.limit(0), F.lit(True)).count() == 0


def test_search_ends_early_among_clusters():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 32))
    points = np.repeat(centres, 250, axis=0) + 0.05 * draw.normal(size=(10_000, 32))
    units = neighbours.units(points)
    order = neighbours.leaves(units @ neighbours.directions(32))
    starts = np.cumsum([0, *map(len, order)])[:-1]
    points = points[np.concatenate(order)]
    queries = points[::100]
    search = neighbours.Search(queries, np.full(len(queries), -1.0), 6)
    query, row = search.visit(points, starts)
    exact = neighbours.units(queries) @ neighbours.units(points).T
    hits = sum(len(set(row[query == i]) & set(np.argsort(-exact[i])[:6])) for i in range(len(queries)))
    assert hits >= 0.95 * 6 * len(queries) and search.compared < 0.3 * exact.size


def test_chi_square_quantiles():
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert neighbours.chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


@pytest.mark.parametrize("by_rows", [False, True])
def test_whitening_equals_numpy(spark, by_rows):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(200, 6)) * [5, 3, 2, 1, 0.5, 0.2]).astype(np.float32)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 90, axis=0)])
    rows = [(i, [float(x) for x in v], "") for i, v in enumerate(vectors)]
    result = whitening.whiten(spark.createDataFrame(rows + ODD, SCHEMA).repartition(4), by_rows=by_rows)
    got = {(r["vec_id"], r["component"]): r for r in result.collect()}
    x = np.floor(256 * vectors.astype(float)).astype(int)
    fitted = x if by_rows else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * len(vectors)
    want = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    sign = [np.sign(got[0, c + 1]["whitened"] * want[0, c]) for c in range(4)]
    for (i, c), r in got.items():
        assert r["n"] == n and r["deviation"] == ((n * x[i] - sums)**2).sum()
        assert r["whitened"] == pytest.approx(sign[c - 1] * want[i, c - 1], abs=1e-9)
        assert r["explained"] == pytest.approx(values[c - 1] / values.sum()) and r["identity_error"] < 1e-9


def test_whitening_of_degenerate_tables(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], ""), (1, [0.5, 0.25], ""), (None, [0.5, 0.25], "")], SCHEMA)
    assert [tuple(r)[1:6] for r in whitening.whiten(one).orderBy("component").collect()] == [
        (c, 1, 0, 0.0, 0.0) for c in (1, 1, 1, 2, 2, 2)]
    assert whitening.whiten(one.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [3e38, 1.0], ""), (2, [-3e38, 2.0], ""), (3, [0.0, 3.0], "")], SCHEMA)
    found = whitening.whiten(huge).collect()
    assert len(found) == 6 and all(math.isfinite(r["whitened"]) for r in found)


def brute_alignments(texts, tokenizers):
    """Overlaps found by comparing every pair of tokens' byte ranges."""
    aligned, holders = {}, Counter()
    for i, text in texts.items():
        whole = (" " + (text or "")).encode()
        sides = [tokenizers.first.encode(" " + text, add_special_tokens=False).ids, tokenizers.second.encode(text)] if text else [[], []]
        if not text or any(b"".join(t[x] for x in s) != whole for t, s in zip(tokenizers.bytes, sides)):
            aligned[i] = None
            continue
        spans = [[(end - len(t[x]), end, x) for x, end in zip(s, np.cumsum([len(t[x]) for x in s]).tolist())]
                 for t, s in zip(tokenizers.bytes, sides)]
        links = [(a, b) for p, q, a in spans[0] for r, s, b in spans[1] if p < s and r < q]
        common, groups, start = sorted({x[1] for x in spans[0]} & {x[1] for x in spans[1]}), [], 0
        for end in common:
            groups.append("|".join(",".join(str(x) for p, q, x in side if start <= p and q <= end) for side in spans))
            start = end
        aligned[i] = (*map(len, sides), len(common), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        holders.update(set(links))
    best = {}
    for (a, _), n in holders.items():
        best[a] = max(best.get(a, 0), n)
    return {i: (*x[:3], len(x[3]), sum(holders[p] == best[p[0]] for p in x[3]), sum(holders[p] for p in x[3]), x[4])
            if x else (0, 0, 0, 0, 0, 0, "") for i, x in aligned.items()}


def test_token_alignment_equals_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizers = token_alignment.Tokenizers(token_alignment.read_tokenizer(paths[0]), open(paths[1], "rb").read())
    draw = np.random.default_rng(4)
    signs = [*"ab  e\n\t'sdrelm\x85\xa0\x1c éß中😀²½.,!-", "tion", " the", " und", "<|endoftext|>", "<s>", "▁", "\0", "é"]
    texts = {i: "".join(draw.choice(signs, draw.integers(0, 60))) for i in range(300)}
    texts |= {900: None, 901: "", 902: " ", 903: "x" * 3000, 904: " ".join(f"word{i % 50}" for i in range(3000))[:9000]}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, pair int").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in token_alignment.align_tokens(docs, *paths).collect()}
    want = brute_alignments(texts, tokenizers)
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {}
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0
