"""Operators that estimate: planted cases, held-out accuracy and odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinemetric.llm import minhash_dedup, queries
from cinemetric.llm.components import least_work
from cinemetric.llm.decontamination import benchmark_matches
from cinemetric.llm.language_id import identify_languages, train_languages
from cinemetric.llm.minhash_dedup import near_duplicates
from cinemetric.llm.quality import score_quality
from cinemetric.llm.staging import Scratch
from cinemetric.llm.toxicity import maximal_segments


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def test_near_duplicates(spark):
    rnd = random.Random(2)
    words = lambda n: [f"w{rnd.randrange(5000)}" for _ in range(n)]
    rows, edited = [None, "", "!?", "Short text", "short TEXT."], []
    for _ in range(20):
        text = words(400)
        copy = text[:]
        copy[rnd.randrange(400)] = "changed"
        copy[rnd.randrange(400)] = "again"
        rows += [" ".join(text), " ".join(text), " ".join(copy), " ".join(text[:200] + words(200))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("component", F.lit(1))
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert len(got) == len(rows)
    assert [got[i]["component_id"] for i in range(5)] == [0, 1, 2, 3, 3]
    for i in range(5, len(rows), 4):
        assert [got[i + k]["component_id"] for k in range(4)] == [i, i, i, i + 3]
        assert [got[i + k]["kept"] for k in range(4)] == [True, False, False, True]


def test_near_duplicates_equal_all_pairs_however_they_are_grouped(spark, monkeypatch):
    rnd = random.Random(4)
    words = lambda n: [f"w{rnd.randrange(9000)}" for _ in range(n)]
    shared, rows = words(120), []
    for _ in range(60):
        # Every text opens with the same passage, which ties them into one chain.
        text = shared + words(100)
        rows += [" ".join(text), " ".join(text[:-2] + words(2)), " ".join(text[:-60] + words(60))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")

    weights = minhash_dedup.feature_weights(docs, "text", 5)
    grams, tf, row = minhash_dedup.shingles(pa.array(rows), 5)
    bags = [dict() for _ in rows]
    for g, n, r in zip(grams, tf * weights[minhash_dedup._features(grams)], row):
        bags[r][g] = n
    group = list(range(len(rows)))
    for i, a in enumerate(bags):
        for j in range(i):
            common = sum(min(n, bags[j].get(g, 0)) for g, n in a.items())
            if common >= 0.8 * (sum(a.values()) + sum(bags[j].values()) - common):
                group = [min(group[i], group[j]) if x in (group[i], group[j]) else x for x in group]
    assert 60 <= len(set(group)) < len(rows)
    for block in (8_000_000, 20_000, 3_000):
        monkeypatch.setattr(minhash_dedup, "BLOCK_BYTES", block)
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
        assert [got[i] for i in range(len(rows))] == group


def test_chains_are_compared_by_bucket_and_copies_as_one_group(spark):
    chain = [(i + d, 0, i) for i in range(100) for d in (0, 1)]
    copies = [(1000 + i, band, 7) for i in range(50) for band in range(3)]
    members = spark.createDataFrame(chain + copies, "id long, band int, key long")
    near = members.select("id", F.when(F.col("id") < 1000, 0).otherwise(1000).cast("long").alias("component")).distinct()
    groups = least_work(near.withColumn("size", F.lit(1)), members, ["band", "key"], 10, Scratch(spark))
    sizes = sorted(r["count"] for r in groups.groupBy("component").count().collect())
    assert sizes == [2] * 100 + [50]
    assert groups.count() == least_work(near.withColumn("size", F.lit(1)), members, ["band", "key"], 10, Scratch(spark)).distinct().count()


def test_benchmark_matches(spark):
    question = "If Anna buys 12 apples and 3 pears at 4 dollars each then how much does Anna pay in total"
    changed = "so if Peter buys 7 apples and 5 pears at 2.50 euros each then how much does Peter pay in total ?"
    mixed = "if Peter buys 7 apples and 5 pears at 2 euros each then how much does Maria pay in total"
    rows = [question + " right", "Intro. " + changed, mixed, "apples and pears are fruit " * 9, None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in benchmark_matches(docs, items).collect()}
    assert got == {(0, 1): True, (1, 1): False}
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def matched(spark, texts, *questions):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): (r["share"], r["verbatim"]) for r in benchmark_matches(docs, items).collect()}


def test_benchmark_matches_with_words_put_in_or_left_out(spark):
    words = [f"w{i}x" for i in range(39)]
    longer = [" ".join(words[:i] + ["more"] * n + words[i:]) for i, n in ((17, 1), (20, 1), (22, 3))]
    shorter = " ".join(words[:19] + words[20:])
    apart = " ".join(words[:19] + ["far"] * 100 + words[19:])
    got = matched(spark, [*longer, shorter, apart], " ".join(words))
    assert set(got) == {(i, 0) for i in range(4)}
    question = "If Anna buys 12 apples and 3 pears at 4 dollars each then how much does Anna pay in total"
    got = matched(spark, [question.replace("Anna", "Mary Lee"), question.replace("Anna", "Mary Ann Lee")], question)
    assert got == {(0, 0): (1.0, False), (1, 0): (1.0, False)}


def test_benchmark_matches_in_other_case(spark):
    question = "When Anna and Peter met Maria in Rome, did Anna tell Maria that Peter knew Laura from Paris?"
    russian = "Когда Анна и Пётр встретили Марию в Риме, сказала ли Анна Марии, что Пётр знал Лауру из Парижа?"
    got = matched(spark, [question.lower(), question.upper(), russian.lower(), russian.upper()], question, russian)
    assert got == {(0, 0): (1.0, True), (1, 0): (1.0, True), (2, 1): (1.0, True), (3, 1): (1.0, True)}


def test_benchmark_matches_with_a_contradicting_slot(spark):
    words = [f"w{i}x" for i in range(40)]
    item = words[:3] + ["12"] + words[3:36] + ["12"] + words[36:]
    one = item[:37] + ["15"] + item[38:]
    both = item[:3] + ["14"] + one[4:]
    names = words[:2] + ["Anna"] + words[2:20] + ["Anna"] + words[20:36] + ["Anna"] + words[36:]
    people = [{2: "Peter", 21: "Peter", 38: "Maria"}.get(i, w) for i, w in enumerate(names)]
    got = matched(spark, [" ".join(x) for x in (one, both, people)], " ".join(item), " ".join(names))
    leaks = {(0, 0), (1, 0), (2, 1)}
    assert leaks <= set(got) and not any(got[k][1] for k in leaks)


def test_items_with_a_common_prompt_match_by_their_own_words(spark):
    rnd = random.Random(6)
    words = lambda n: [f"{a}{b}{c}" for a, b, c in (rnd.choices("bdfgklmnprst", k=3) for _ in range(n))]
    prompt = words(14)
    items = [prompt + words(rnd.randrange(12, 30)) for _ in range(30)]
    texts = [words(rnd.randrange(9)) + item[rnd.randrange(12) : len(item) - rnd.randrange(12)] + words(9) for item in items]
    texts += [prompt + words(20) for _ in range(30)]

    def share(text, item):
        windows = {tuple(text[i : i + 8]) for i in range(len(text) - 7)}
        return sum(tuple(item[i : i + 8]) in windows for i in range(len(item) - 7)) / (len(item) - 7)

    plain = {(d, i): share(text, item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    got = matched(spark, map(" ".join, texts), *map(" ".join, items))
    assert {pair: s for pair, (s, _) in got.items()} == {pair: pytest.approx(s) for pair, s in plain.items() if s >= 0.5}


def test_short_benchmark_items_match_whole(spark):
    texts = ["so, who wrote the odyssey? Homer", "who wrote the iliad", "who wrote", "Name 3 primes", "name 4 primes"]
    got = matched(spark, texts, "Who wrote the Odyssey?", "Name 3 primes.", "?")
    assert got == {(0, 0): (1.0, True), (3, 1): (1.0, True)}


def test_maximal_segments():
    rnd = random.Random(4)
    for _ in range(200):
        scores = [rnd.choice([-1, -1, -1, 2, 3]) for _ in range(rnd.randint(1, 30))]
        at = [i for i, s in enumerate(scores) if s > 0]
        found = maximal_segments(*map(__import__("numpy").array, (at, [float(scores[i]) for i in at])), 1.0) if at else []
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
        assert max((t for _, _, t in found), default=0) == max(best, 0)
        assert all(t == sum(scores[a : b + 1]) for a, b, t in found)
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))


def test_all_maximal_segments_equal_a_plain_search():
    def search(scores, begin):
        # The best part, then the same to its left and right.
        spans = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        total, a, b = max(spans, default=(0, 0, 0))
        if total <= 0:
            return []
        return search(scores[:a], begin) + [(begin + a, begin + b - 1, total)] + search(scores[b:], begin + b)

    rnd = random.Random(5)
    for _ in range(150):
        scores = [rnd.uniform(0.1, 4) if rnd.random() < 0.4 else -1.0 for _ in range(rnd.randint(1, 25))]
        at = np.array([i for i, s in enumerate(scores) if s > 0], int)
        found = maximal_segments(at, np.array(scores)[at], 1.0)
        expected = search(scores, 0)
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert np.allclose([x[2] for x in found], [x[2] for x in expected])


def test_languages_held_out(spark, data):
    got = queries.document_languages(spark, data).join(queries.read(spark, data, "documents").select("doc_id", "lang"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up languages: the documents of one open with a long header in the other.
    rnd = random.Random(5)
    vocabulary = {x: ["".join(rnd.choices(x, k=rnd.randint(2, 8))) for _ in range(300)] for x in ("abcdeimn", "aeiorstu")}
    first, second = (lambda n, v=v: " ".join(rnd.choices(v, k=n)) for v in vocabulary.values())
    header = first(400)
    rows = [("x", first(1000)) for _ in range(30)] + [("y", header + " " + second(1000)) for _ in range(30)]
    model = train_languages(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([(1, first(100)), (2, second(100))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in identify_languages(asked, model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2)] == ["x", "y"]
    sample = spark.createDataFrame([("y", header[:1000])] * 50 + [("y", second(100))], "lang string, text string")
    assert len(train_languages(sample).tables[0]) < 2 * (1000 + 1000)


def test_toxicity_held_out(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    got = queries.toxic_documents(spark, data).join(queries.read(spark, data, "labels"), "doc_id").where("held_out")
    r = got.agg(F.avg("toxic").alias("base"), F.sum("predicted").alias("n"), F.sum(F.col("predicted") * F.col("toxic")).alias("hits"), F.sum("toxic").alias("all")).first()
    assert r["hits"] / r["n"] > 0.8 and r["hits"] / r["all"] > 0.8


def test_quality(spark, data):
    got = queries.document_quality(spark, data).join(queries.read(spark, data, "labels"), "doc_id")
    assert got.agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_quality_held_out(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    labels = queries.read(spark, data, "labels")
    known = F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0
    got = score_quality(queries.read(spark, data, "documents"), labels.where(known)).join(labels.where(~known), "doc_id")
    assert got.agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_own_evidence_counts_once(spark):
    rows = [(1, "alone", "x", "Some plain words."), (2, "pair", "x", "Some plain words."), (3, "pair", "x", "# @ % 12 $$ !!")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in score_quality(docs, labels).collect()}
    # Nobody else is on the first one's site, so the site adds nothing to its text.
    assert got[1]["score"] == pytest.approx(got[1]["text_score"])
    assert got[2]["score"] < got[2]["text_score"] and got[3]["score"] > got[3]["text_score"]


def test_stages_on_odd_and_empty_documents(spark, data):
    docs = queries.read(spark, data, "documents").limit(60)
    odd = docs.select(F.col("doc_id") + 10_000_000, F.lit(None), F.lit(None), F.lit(None), F.lit(None))
    docs = docs.union(odd).withColumn("keep", F.lit("no")).withColumn("row", F.lit(1)).withColumn("id", F.lit(2.5))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data).count() == 0
        after = stage(spark, docs, data)
        if stage is not corpus_pipeline.pack:
            assert after.columns == docs.columns
        docs, last = after, docs
    assert docs.select("doc_id").distinct().count() == last.select("doc_id").distinct().count()
