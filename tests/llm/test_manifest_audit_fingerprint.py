"""Manifest proofs, source comparison and fingerprints against plain versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinemetric.llm import arrays
from cinemetric.llm.fingerprint import fingerprint, likeness, winnow
from cinemetric.llm.manifest import folded_root, prove_rows, row_digest
from cinemetric.llm.source_divergence import audit_sources


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture(scope="module")
def proven(spark):
    """Rows of groups with 1, 16, 17, 256, 257 and 4400 rows, and one without a name."""
    sizes = {"é": 1, "b": 16, "c": 17, "d": 256, "e": 257, "f": 4400, None: 3, "": 2}
    rows = [(i, g, None if i % 7 == 0 else "ä" * (i % 5)) for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    # Columns with the names that the result uses must not get in the way.
    df = spark.createDataFrame(rows, "id long, name string, root string").withColumn("size", F.map_from_arrays(F.array("id"), F.array("id")))
    leaves = df.withColumn("leaf", row_digest(F.col("id"), F.col("name"), F.col("root")))
    return rows, prove_rows(leaves, group="name", order="id").withColumn("folded", folded_root(F.col("row.leaf"), F.col("path"))).collect()


def test_manifest_equals_a_plain_tree(proven):
    rows, got = proven
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append(sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)))
    roots = {g: tree_root(leaves) for g, leaves in groups.items()}
    root = tree_root([roots[g] for g in sorted(roots, key=lambda g: (g is not None, (g or "").encode()))])
    assert len(got) == len(rows)
    assert {(r.root, r.folded) for r in got} == {(root, root)}
    assert all(r.subroot == roots[r.row.name] for r in got)
    assert {r.row.name: len(r.path) for r in got} == {"é": 1, "b": 2, "c": 3, "d": 3, "e": 4, "f": 5, None: 2, "": 2}


def test_manifest_shows_any_change(proven):
    got = next(r for r in proven[1] if r.row.name == "f")
    node = sha("changed")
    for side in got.path:
        node = sha(side.left + node + side.right)
    assert node != got.root


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(5, "a", "digest")], "doc_id long, source string, leaf string")
    assert [(r.root, r.subroot, r.path) for r in prove_rows(one).collect()] == [("digest", "digest", [])]
    assert prove_rows(one.where("doc_id < 0")).collect() == []


def test_equal_rows_keep_a_place_each(spark):
    twice = spark.createDataFrame([(5, "a", "x"), (5, "a", "x"), (None, "a", "y")], "doc_id long, source string, leaf string")
    assert {r.root for r in prove_rows(twice).collect()} == {sha("yxx")}


def plain_audit(rows, least, top):
    uses, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"[A-Za-z\x80-\U0010ffff]+", text or "")]
        uses[lang, source].update(words)
        docs[lang].update(set(words))
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least]
        groups = {s: c for (code, s), c in uses.items() if code == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 5) // total for w in kept}

        whole = shares(sum(groups.values(), Counter()))
        share = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(abs(share[s][w] - share[o][w]) for w in kept), o.encode()) for o in groups if o != s]
            terms = [(whole[w] - share[s][w], w.encode()) for w in kept if groups[s][w] and share[s][w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


def test_sources_equal_a_plain_comparison(spark, monkeypatch):
    from cinemetric.llm import source_divergence

    rnd = random.Random(4)
    word = lambda lang: rnd.choice(["the", "The", "É", "é", "straße", "x1y", "~a~"] + [f"w{chr(97 + i)}{lang}" for i in range(25)])
    rows = [(" ".join(word(lang) for _ in range(rnd.randint(0, 30))), lang, f"s{min(rnd.randrange(9), 4)}") for lang in ("en", "de") for _ in range(60)]
    rows += [(None, "en", "silent"), ("", None, None), ("rare", "fr", "a"), ("words", "fr", "b"), ("..\n12", "fr", "c")] + rows[:3]
    df = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3).withColumn("term", F.lit(1))
    # Small pieces and blocks, so that several of each occur.
    monkeypatch.setattr(source_divergence, "PIECE", 20)
    monkeypatch.setattr(source_divergence, "BLOCK_BITS", 2)
    got = sorted(tuple(r) for r in audit_sources(df, least_docs=8, top_terms=6).collect())
    assert got == plain_audit(rows, 8, 6)
    assert ("fr", "a", "pair", "b", 0, 1) in got
    assert audit_sources(df.where("lang = 'none'")).collect() == []


def plain_winnow(text: bytes, gram: int, window: int, hashes: dict) -> list[int]:
    kept = []
    for start in range(1 - window, len(text)) if text else ():
        places = range(max(0, start), min(len(text), start + window))
        best = min(places, key=lambda i: (hashes[text[i : i + gram]], -i))
        if not kept or kept[-1] != best:
            kept.append(best)
    return kept


def test_winnowing_equals_a_plain_version():
    rnd = random.Random(5)
    texts = [b"", b"a", b"a", b"ab" * 40, bytes(rnd.choice(b"abc") for _ in range(300)), bytes(rnd.randrange(256) for _ in range(90)), b""]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    row, position, value = winnow(data, offsets, gram=4, window=7)
    # Windows of one run keep the hash of every run.
    hashes = {texts[r][p : p + 4]: int(v) for r, p, v in zip(*winnow(data, offsets, gram=4, window=1))}
    assert all(hashes[texts[r][p : p + 4]] == v for r, p, v in zip(row, position, value))
    for i, text in enumerate(texts):
        assert position[row == i].tolist() == plain_winnow(text, 4, 7, hashes)


def test_texts_that_share_100_bytes_share_a_value(spark):
    rnd = random.Random(6)
    noise = lambda n: "".join(rnd.choice("abcdefghij ") for _ in range(n))
    rows = []
    for i in range(40):
        shared = noise(100)
        rows.append((noise(rnd.randrange(300)) + shared + noise(rnd.randrange(300)), noise(rnd.randrange(300)) + shared))
    rows += [("same text", "same text"), (None, ""), ("", "words"), ("é" * 30_000, "é" * 30_000)]
    df = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = [r[0] for r in df.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert all(0 < x < 1 for x in got[:40])
    assert got[40:] == [1.0, 1.0, 0.0, 1.0]


def test_fingerprint_holds_distances_and_values():
    text = pa.array([None, "some words " * 20, "x"])
    from cinemetric.llm.fingerprint import _written

    data, offsets = arrays.utf8(text)
    row, position, value = winnow(data, offsets)
    written = _written(text).to_pylist()
    items = [written[1][i : i + 10] for i in range(0, len(written[1]), 10)]
    assert np.cumsum([int(i[:2], 16) for i in items]).tolist() == position[row == 1].tolist()
    assert [int(i[2:], 16) for i in items] == value[row == 1].tolist()
    assert written[0] == "" and len(written[2]) == 10
