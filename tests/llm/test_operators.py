"""The training-data operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_themes.llm import (
    bpe, divergence, fingerprints, hidden_markov, language, quality_model, replication,
    similarity_join, token_counts, toxicity,
)
from corpus_themes.llm.samples import sample_per_group

SCHEMA = "doc_id long, text string, lang string, source string"
LONG = " ".join(f"w{i % 700}" for i in range(30_000))
ODD = [  # null, empty, wordless and long texts, a repeated row, null keys
    (1, None, "en", "a"), (2, "", None, None), (3, " \n\t ", "en", "a"), (4, "12 !?", "en", "b"), (5, LONG, "en", "a"),
    (6, "one", None, "b"), (6, "one", None, "b"), (None, "no id here", "xx", "c"), (7, "é<|endoftext|>中文 x\x1c", "en", None),
]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def made_up_text(rng, words, n, end="."):
    """A made-up text of sentences of about ten words."""
    picked = [rng.choice(words) for _ in range(n)]
    return " ".join(w + end if i % 10 == 9 else w for i, w in enumerate(picked))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).selectExpr("*", "1 as score", "2 as copy", "'x' as rank", "3 as block")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_classes(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low = min(label[a], label[b])
                    changed |= label[a] != low or label[b] != low
                    label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("crowded", [32, 1])
def test_similarity_classes_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(similarity_join, "CROWDED", crowded)
    rng = random.Random(3)
    texts = {}
    for size in (3, 5, 8, 9, 12, 14, 20, 40, 60, 200):
        base = [f"{size}x{i}" for i in range(size)]
        for k in range(9):
            words = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                words[rng.randrange(size)] = f"new{rng.random()}"
            if k % 3 == 0:
                words = words[:rng.randint(size * 8 // 10, size)]
            texts[len(texts)] = " ".join(words).upper() if k == 5 else "  ".join(words)
    texts |= {500: "", 501: None, 502: " ", 503: "one", 504: "ONE"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in similarity_join.similarity_classes(docs).collect()}
    assert got == brute_classes(texts)


def test_linked_sets_keep_a_common_sketch_block():
    """Whichever blocks crowds make two linked sets leave out, one that they agree in remains."""
    rng = np.random.default_rng(5)
    links = 0
    for i in range(6000):
        size = int(rng.integers(4, (60, 300, 3000)[i % 3]))
        left = rng.integers(1, 2**63, size).astype(np.uint64)
        lost, new = int(rng.integers(0, size // 5 + 2)), int(rng.integers(0, size // 4 + 2))
        right = np.concatenate([left[lost:], rng.integers(1, 2**63, new).astype(np.uint64)])
        if 100 * (size - lost) < 80 * (size + new) or len(right) < 4:
            continue
        links += 1
        (a, a_spare), (b, b_spare) = map(similarity_join.sketch_blocks, (left, right))
        common, at, bt = np.intersect1d(a, b, return_indices=True)
        bands = [common & np.uint64(1) == bit for bit in (0, 1)]
        assert any(of.sum() > max(a_spare[at[of]].max(), b_spare[bt[of]].max()) for of in bands if of.any())
    assert links > 2000


def test_copies_that_link_only_through_their_original(spark, monkeypatch):
    """Edited copies of one text, further from each other than the limit, form one class."""
    monkeypatch.setattr(similarity_join, "CROWDED", 4)
    words = [f"word{i}" for i in range(200)]
    texts = {0: " ".join(words)}
    for i in range(1, 25):
        edited = list(words)
        for place in range(i, 200, 50):
            edited[place] = f"edit{i}at{place}"
        texts[i] = " ".join(edited)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in similarity_join.similarity_classes(docs).collect()}
    assert got == brute_classes(texts) and {c for _, c in got.values()} == {0}


def test_exact_copies_in_several_tasks_link_with_an_edited_copy(spark):
    rows = []
    for group in range(8):
        text = " ".join(f"g{group}w{i}" for i in range(100))
        rows += [(100 * group + i, text) for i in range(20)] + [(100 * group + 20, text.replace("w50 ", "edited "))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4, "doc_id")
    got = similarity_join.similarity_classes(docs).collect()
    assert len(got) == len(rows) and all(r["component_id"] == r["doc_id"] // 100 * 100 for r in got)


def test_smallest_ids_are_not_gathered_on_the_driver(spark):
    named = spark.range(40).selectExpr("id as doc_id", "id % 30 as n_shingles", "id % 25 as class")
    found = similarity_join._with_smallest(named)
    got = {r.doc_id: r.component_id for r in found.collect()}
    assert got == {i: i if i % 30 == 0 or i in (5, 30) else i % 25 or 25 for i in range(40)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_similarity_classes_of_odd_rows(odd, empty):
    got = Counter(tuple(r) for r in similarity_join.similarity_classes(odd).collect())
    assert got[(6, 1, 6)] == 2 and got[(1, 0, 1)] == 1 and got[(3, 0, 3)] == 1
    assert sum(got.values()) == len(ODD)
    assert similarity_join.similarity_classes(empty).count() == 0


def random_texts(n=300):
    rng = random.Random(5)
    signs = "ab  \n\t'sdrelm \x85\xa0\x1c\xaa²½é123!.-\rβ中ß😀"
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(n)] + [
        "<|endoftext|>", "a<|endoftext|> b", "a" * 3000, " " * 300]


def test_tokens_equal_the_tokenizers_library(spark, odd, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = dict(enumerate(random_texts()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    for row in bpe.encode_documents(docs, tokenizer_path()).collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == want[row["doc_id"]], repr(row["text"])
        assert row["decoded"] == tokenizer.decode(want[row["doc_id"]], skip_special_tokens=False)
    counted = {r[0]: r[1:] for r in token_counts.count_tokens(docs, tokenizer_path(), limit=20).collect()}
    assert counted == {i: (len(t.encode()), len(want[i]), len(want[i]) > 20) for i, t in texts.items()}
    assert bpe.encode_documents(odd, tokenizer_path()).where("decoded <> coalesce(text, '')").count() == 0
    assert token_counts.count_tokens(odd, tokenizer_path()).count() == len(ODD)
    assert bpe.encode_documents(empty, tokenizer_path()).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_path()).count() == 0


def test_languages_are_told_apart_on_unseen_texts(spark, odd, empty):
    rng = random.Random(1)
    words = {"en": "the of and that with thing there".split(), "de": "und der nicht schön über einen".split(),
             "fr": "les dans être où une déjà".split()}
    rows = [(i, made_up_text(rng, words[lang], 30), lang) for i in range(300) for lang in [("en", "de", "fr")[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs.where("doc_id >= 200"), docs.where("doc_id < 200"))
    assert found.where("lang <> lang_pred").count() <= 2
    strange = {(r["doc_id"], r["lang_pred"]) for r in language.identify(odd, docs).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (4, "und")} <= strange and (6, "und") not in strange
    assert {r["lang_pred"] for r in language.identify(odd, empty).collect()} == {"und"}


def test_pipeline_drops_unknown_languages_and_names_missing_ones(spark, tmp_path):
    rng = random.Random(2)
    words = {"en": "the of and that with thing there".split(), "de": "und der nicht schön über einen".split()}
    rows = [(i, made_up_text(rng, words[lang], 40), None if i % 10 == 0 else lang, "a")
            for i in range(600) for lang in [("en", "de")[i % 4 // 2]]]
    rows += [(i, made_up_text(rng, "жук кпщ вйцг zxqj qqxv".split(), 40), None, "a") for i in range(600, 603)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.range(600).selectExpr("id as doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()}
    assert not {600, 601, 602} & set(kept) and len(kept) >= 595
    assert all(lang == ("en", "de")[i % 4 // 2] for i, lang in kept.items())


def test_toxic_sentences_are_found_from_document_labels(spark, odd, empty):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(600):
        text = made_up_text(rng, words, 60)
        rows.append((i, text + " You utter blockhead go away." if i % 4 == 0 else text, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.where("doc_id >= 400"), docs, docs.where("doc_id < 400")).collect()
    assert sum(r["predicted"] != r["toxic"] for r in scored) <= 4
    offending = [s for r in scored for s in r["offending"]]
    assert sum("blockhead" in s for s in offending) >= 0.9 * len(offending) > 0
    strange = toxicity.score_toxicity(odd, docs, docs)
    assert strange.count() == len(ODD) and strange.where("score is null or score > 1").count() == 0
    assert toxicity.score_toxicity(odd, odd, empty.selectExpr("doc_id", "1 as toxic")).where("predicted = 1").count() == 0
    assert toxicity.score_toxicity(empty, docs, docs).count() == 0


def brute_rules(text):
    raw = (text or "").encode()
    words = raw.split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
    lines = [x for x in raw.split(b"\n") if x.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(raw.count(bytes([c])) for c in b"#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_rules_count_as_brute_force_does(spark, odd, empty):
    rng = random.Random(4)
    texts = {i: "".join(rng.choice(["a ", "b ", "é", "c\n", "#", " x y z ", "|", "Long "]) for _ in range(rng.randint(0, 200)))
             for i in range(150)}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    references = divergence.language_references(docs)
    got = {r["doc_id"]: (*r[1:6], r["base_failed"]) for r in divergence.assess(docs, references).collect()}
    assert got == {i: brute_rules(t) for i, t in texts.items()}
    assert divergence.assess(odd, divergence.language_references(odd)).count() == len(ODD)
    assert divergence.assess(odd, {}).where("kept and base_failed").count() == 0
    assert divergence.assess(empty, divergence.language_references(empty)).count() == 0


def test_quality_model_rejects_what_reads_unlike_trusted_text(spark, odd, empty):
    rng = random.Random(6)
    words = [a + b for a in ("ba", "re", "mo", "ti") for b in ("nal", "ser", "kin", "lo")]
    rows = [(i, made_up_text(rng, words, 80), "en") for i in range(200)]
    rows += [(i, made_up_text(rng, ["###", "QXZ!!", "|||", "%$%"], 80), "en") for i in range(200, 230)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality_model.classify(docs, docs.where("doc_id < 100"))
    assert judged.where("doc_id >= 200 and kept").count() == 0
    assert judged.where("doc_id < 200 and not kept").count() <= 4
    assert quality_model.classify(odd, docs).count() == len(ODD) and quality_model.classify(empty, docs).count() == 0
    assert quality_model.classify(docs, empty).where("not kept").count() == 0


def test_kneser_ney_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "abab abba baab aab", "en"), (2, "zzz", "en")], "doc_id long, text string, lang string")
    counts = quality_model.trigram_counts(quality_model._packed(docs), docs.where("doc_id = 1"))
    context = quality_model.trigrams("ab")[-1] & ((1 << 42) - 1)
    every = [(0, i, int(context) << 21 | ord(c), "en") for i, c in enumerate("ab ")]
    terms = spark.createDataFrame(every + [(0, 9, int(context) << 21 | ord("z"), "en")], "block long, pos int, gram long, model string")
    p = {r["pos"]: math.exp(r["logp"]) for r in quality_model.log_probabilities(terms, counts).collect()}
    assert sum(p[i] for i in range(3)) + p[9] * (0x110000 - 3) == pytest.approx(1, abs=1e-4)


def test_sources_meet_their_weights(spark, odd, empty):
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id % 10 = 0, 'small', 'large') as source", "'t' as text")
    targets = spark.createDataFrame([("small", 1.0), ("large", 3.0), ("absent", 5.0)], "source string, weight double")
    mixed = replication.mix_sources(docs, targets)
    n = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert n["large"] / n["small"] == pytest.approx(3, rel=0.06) and sum(n.values()) == pytest.approx(30_000, rel=0.03)
    copies = Counter(r[0] for r in mixed.where("source = 'small'").select("doc_id").collect())
    mean = n["small"] / 3000
    share = sum(v == 2 for v in copies.values()) / 3000
    assert share == pytest.approx(math.exp(-mean) * mean**2 / 2, abs=0.03)
    assert rows_of(mixed) == rows_of(replication.mix_sources(docs, targets))
    assert mixed.select("doc_id").limit(50).collect() != mixed.orderBy("doc_id").select("doc_id").limit(50).collect()
    assert set(replication.mix_sources(odd).columns) == set(odd.columns)
    assert replication.mix_sources(empty).count() == 0


def test_a_tiny_source_meets_its_weight(spark):
    docs = spark.range(20_004).selectExpr("id as doc_id", "if(id < 4, 'tiny', 'large') as source")
    n = {r[0]: r[1] for r in replication.mix_sources(docs).groupBy("source").count().collect()}
    assert n["tiny"] == pytest.approx(10_002, rel=0.05) and n["large"] == pytest.approx(10_002, rel=0.05)


def test_model_counts_and_probabilities(spark, odd, empty):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, [f"{'xy'[i % 2]}{j}" for j in range(40)], 50, "")) for i in range(280)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = hidden_markov.score_texts(docs, docs["doc_id"] % 7 == 2).collect()
    counts = Counter(w for i, t in rows if i % 7 != 2 for w in [*t.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in scored:
        words = [*dict(rows)[row["doc_id"]].split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base) and row["train_tokens"] == total
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
    held = [r for r in scored if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert hidden_markov.score_texts(odd).where("score is null or score > 0").count() == 0
    assert hidden_markov.score_texts(empty).count() == 0


def test_states_rest_on_all_training_texts(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), 50) as text", "false as held_out")
    texts, n = hidden_markov._signs(docs)
    emit = hidden_markov.train(texts, states=1)[2]
    assert emit[0, :200] == pytest.approx(np.full(200, 50 / n), rel=0.02)


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(1)
    start, step = draw.dirichlet([1, 1]), draw.dirichlet([1, 1], 2)
    emit = draw.dirichlet(np.ones(hidden_markov.SIGNS), 2)
    signs = np.array([[3, 5], [7, 1], [4, 0]], np.int32)
    got = hidden_markov.forward((start, step, emit), np.array([3, 2]), signs)
    for column, size in enumerate((3, 2)):
        total = 0.0
        for path in np.ndindex(*[2] * size):
            p = start[path[0]] * emit[path[0], signs[0, column]]
            for t in range(1, size):
                p *= step[path[t - 1], path[t]] * emit[path[t], signs[t, column]]
            total += p
        assert got[column] == pytest.approx(math.log(total))


def test_fingerprints(spark, odd, empty):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(2000)]
    texts = {i * 3: made_up_text(rng, words, rng.choice([0, 1, 4, 30, 900]), "") for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    ids = sorted(texts)

    def sets(text):
        w = text.lower().split()
        return {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()

    for i, row in got.items():
        text, after = texts[i], texts[ids[(ids.index(i) + 1) % len(ids)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and row["n_chars"] == len(text)
        a, b = sets(text), sets(edited)
        assert row["near_edited"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.2)
        assert row["n_shingles"] == pytest.approx(len(a), rel=0.4)
    parts = spark.createDataFrame([("a b c d e f", "x y z u v w")], "a string, b string").select(
        *[fingerprints.bottom_k(fingerprints.shingle_hashes(c)).alias(c) for c in ("a", "b")])
    row = parts.selectExpr("a", "b").select(
        fingerprints.merged(parts["a"], parts["b"]), fingerprints.containment(parts["a"], parts["b"]),
        fingerprints.containment(parts["a"], fingerprints.merged(parts["a"], parts["b"]))).first()
    assert len(row[0]) == 4 and row[1] == 0 and row[2] == 1
    assert fingerprints.edited_fingerprints(odd).count() == len(ODD)
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_samples_take_the_rows_of_smallest_hash(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 100 == 1, None).otherwise("hot").alias("lang"))
    rows = rows.unionByName(rows.where("doc_id < 50"))
    got = {(r["lang"], r["doc_id"]) for r in sample_per_group(rows, "lang", 300).collect()}
    hashed = sorted(tuple(r) for r in rows.distinct().where("lang is not null").select(
        "lang", F.xxhash64("doc_id"), "doc_id").collect())
    hot = [(g, i) for g, _, i in hashed if g == "hot"][:300]
    assert got == set(hot) | {(g, i) for g, _, i in hashed if g == "rare"}
    assert sample_per_group(rows.limit(0), "lang", 300).isEmpty()
