"""Operators with an exact answer, against plain versions of the same rule."""

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinemetric.llm import suffix_dedup, url_filter
from cinemetric.llm.components import connected_components
from cinemetric.llm.embedding_dedup import near_duplicate_vectors
from cinemetric.llm.packing import pack_documents, pack_histogram
from cinemetric.llm.staging import Scratch
from cinemetric.llm.substring_dedup import remove_repeated_passages
from cinemetric.llm.suffix_dedup import remove_repeated_strings

WORD = r"[^\x20\x09-\x0D]+"


def texts():
    """Made-up texts with copies, shared passages, edits, repetition and odd rows."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 9)))
    passage = [word() for _ in range(60)]
    out = [None, "", " \n\t ", "one", "é" * 400, "ab " * 300, "x" * 900]
    for i in range(40):
        own = [word() for _ in range(rnd.randint(0, 80))]
        edited = passage[:]
        for _ in range(i % 4):
            edited[rnd.randrange(60)] = word()
        cut = rnd.randrange(50)
        out.append("\n".join([" ".join(own), " ".join(edited[cut:] if i % 3 else edited)]))
    return out + out[8:12] + [out[9] * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(texts()))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("size", F.lit("extra"))


def test_repeated_passages(docs, monkeypatch):
    from cinemetric.llm import substring_dedup

    for most in (4_000, 2):  # the second sends most anchors down the way for very common ones
        monkeypatch.setattr(substring_dedup, "ANCHOR_SEGMENTS", most)
        first, expected = {}, {}
        for i, t in enumerate(texts()):
            w = re.findall(WORD, t or "")
            for j in range(len(w) - 12):
                first.setdefault(tuple(w[j : j + 13]), i)
        for i, t in enumerate(texts()):
            w = re.findall(WORD, t or "")
            gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
            expected[i] = ([x for k, x in enumerate(w) if k not in gone], len(w), len(gone))
        got = remove_repeated_passages(docs).select("row.*", "text", "n_words", "n_removed").collect()
        assert {r["doc_id"]: (re.findall(WORD, r["text"] or ""), r["n_words"], r["n_removed"]) for r in got} == expected
        assert {r["doc_id"] for r in got if r["text"] is None} == {0}


def test_repeated_strings(docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "RANGE_SUFFIXES", 500)
    length, seen, expected = 50, {}, {}
    data = [(t or "").encode() for t in texts()]
    for b in data:
        for j in range(len(b) - length + 1):
            seen[b[j : j + length]] = seen.get(b[j : j + length], 0) + 1
    for i, b in enumerate(data):
        gone = np.zeros(len(b) + 1, bool)
        for j in range(len(b) - length + 1):
            if seen[b[j : j + length]] > 1:
                gone[j : j + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        expected[i] = (bytes(x for x, g in zip(b, gone) if not g), len(b), int(gone.sum()), runs)
    got = remove_repeated_strings(docs, length=length, core=20, second_core=44)
    got = got.select("row.doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert {r[0]: (bytes(r[1]), *r[2:]) for r in got} == expected


def test_merge_of_front_coded_runs():
    rnd = random.Random(5)
    runs = []
    for n in (0, 1, 7, 40, 300):
        rows = np.array([[rnd.choice(b"ab") for _ in range(8)] for _ in range(n)], np.uint8).reshape(n, 8)
        if n:
            order, shared = suffix_dedup.sorted_run(rows)
            rest = b"".join(rows[o, s:].tobytes() for o, s in zip(order, shared))
            runs.append((list(suffix_dedup.decoded(shared, rest, 8)), sorted(r.tobytes() for r in rows)))
    assert all([s for _, s in r] == plain for r, plain in runs)
    places = [iter(plain) for _, plain in runs]
    merged = [(next(places[i]), shared) for i, shared in suffix_dedup.merged([iter(r) for r, _ in runs], 8)]
    assert [s for s, _ in merged] == sorted(x for _, plain in runs for x in plain)
    for (a, _), (b, shared) in zip(merged, merged[1:]):
        assert shared == len(os.path.commonprefix([a, b]))


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 50), (50, 70), (70, 70), (None, 3), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark)).collect()
    expected = {**dict.fromkeys(range(31), 0), 50: 50, 70: 50, 100: 50, 200: 200, 201: 200}
    assert {r["id"]: r["component"] for r in found} == expected


def test_near_duplicate_vectors(spark):
    rnd = np.random.default_rng(1)
    base = rnd.standard_normal((30, 16))
    rows = [base[i % 30] * (1 + i % 5) + 0.05 * (i % 7) * rnd.standard_normal(16) for i in range(240)]
    data = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(rows)]
    data += [(900 + i, data[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None, *[1.0] * 15], [1.0, 2.0]]
    data += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, data[0][1], None), (2001, [1.0, 2.0], 0)]
    got = near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int"))
    got = {r["vec_id"]: r for r in got.collect()}
    assert len(got) == len(data)
    usable = [(i, np.float32(v).astype(float), y) for i, v, y in data if i < 1000 or i in (1005, 2001)]
    links = {i: set() for i, _, _ in data}
    for i, v, y in usable:
        for j, w, z in usable:
            if i != j and y == z and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i].add(j)
    found, true = sum(r["n_links"] for r in got.values()), sum(map(len, links.values()))
    assert 0.9 * true <= found <= true and all(r["n_links"] <= len(links[i]) for i, r in got.items())
    assert got[2000]["n_links"] == 0 and got[2001]["component_id"] == 1005 and not got[904]["kept"]


def test_url_filter(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("w.a.com", "/en/", "allow"), ("net", "", "block"), (None, "/", "block")]
    rules += [(f"h{i}.org", "/x" * (i % 3), "block" if i % 2 else "allow") for i in range(300)]
    urls = [None, "", "a.com/en/", "http://A.com/en/1?q", "https://w.a.com/en/", "x://xa.com/en/", "http://net", "http://b.net?x=/", "ftp://c.com#/"]
    urls += [f"http://s.h{i}.org/x/x" for i in range(0, 600, 7)]

    def expected(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r[0]: tuple(r)[1:] for r in got.select("page_id", "judged.*").collect()} == {i: expected(u) for i, u in enumerate(urls)}


def test_packing(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = [(500, "a <|endoftext|> b\x01c \x01 d"), (501, "It's 12,5 km's <|x"), (501, "It's 12,5 km's <|x")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    got = [r.asDict() for r in pack_documents(rows, path, size=64).collect()]
    tokenizer = Tokenizer.from_file(path)
    for i, t in [*enumerate(texts()), extra[0]]:
        ids = np.append(tokenizer.encode(t or "", add_special_tokens=False).ids, 1).astype("<u4")
        pieces = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 64))
        for r in pieces:
            own = ids[r["start"] : r["start"] + r["length"]]
            assert (r["ids_crc32"], r["doc_tokens"]) == (zlib.crc32(own.tobytes()), len(ids))
    ends = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert ends.get(r["sequence_id"], 0) == r["offset"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    assert len([r for r in got if r["doc_id"] == 501 and r["start"] == 0]) == 2


def test_pack_histogram():
    counts = {n: (n * 7919) % 13 for n in range(1, 65)}
    counts = {n: c for n, c in counts.items() if c}
    patterns = pack_histogram(counts, 64)
    placed = {}
    for pattern, n in patterns:
        assert sum(pattern) <= 64
        for length in pattern:
            placed[length] = placed.get(length, 0) + n
    assert placed == counts
