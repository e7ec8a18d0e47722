"""Ranked search, spelling variants and web archives against brute force, on small made-up texts."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from actiscope.llm import ranked_search, warc
from actiscope.llm.spelling_variants import spelling_variants

TEXTS = {
    1: "One two, TWO three; É élan 42", 2: None, 3: "", 4: " ,;- ", 5: "two " * 3000, 6: "one two two three élan 42", 7: "É", 8: "four five",
    9: "one two two three élan 42",
}
ITEMS = [(1, "two two ÉLAN 42"), (2, None), (3, "..."), (4, "é É"), (4, "five"), (5, "unknown"), (1, "two two ÉLAN 42"), (None, "two")]


def ranking(texts: dict[int, str | None], items: dict[int, str], k: int) -> set[tuple]:
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    docs = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    size, total, holding = len(docs), sum(sum(c.values()) for c in docs.values()), Counter(t for c in docs.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, counts in docs.items():
            length = 75 + 25 * sum(counts.values()) * size // total
            weight = lambda t: math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 12 * length)) for t in terms(text) if t in counts), i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)}
    return out


@pytest.mark.parametrize("k, sent", [(20, 1 << 20), (2, 10)])
def test_ranking_equals_that_of_all_pairs(spark, monkeypatch, k, sent):
    monkeypatch.setattr(ranked_search, "SENT_BYTES", sent)  # 10: several parts
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], "doc_id long, text string, terms string").repartition(3)
    found = ranked_search.rank_documents(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), k)
    want = ranking(TEXTS, {1: "two two ÉLAN 42", 4: "é É five"}, k)
    assert {tuple(r) for r in found.collect()} == want and want
    assert ranked_search.rank_documents(docs.limit(0), spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0
    assert ranked_search.rank_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("together", [1 << 14, 1])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr("actiscope.llm.spelling_variants.TOGETHER", together)  # 1: the finest stretches
    rng = random.Random(4)
    words = {"".join(rng.choice("aaabé") for _ in range(rng.randrange(5, 9))) for _ in range(150)} | {"long" * 200, "long" * 199 + "lon"}
    counts = {w: rng.choice([1, 2, 3, 10, 60, 400]) for w in sorted(words)}
    rows = [(f"{w.upper() if w.isascii() else w}, " * n,) for w, n in counts.items()] + [(None,), ("",), ("1 2",)]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "text string").repartition(4), least_count=2).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}
    near = {w: sorted((-known[x], x) for x in known if one_edit(w, x)) for w in known}
    form = {w: some[0][1] for w, some in near.items() if some and -some[0][0] >= 5 * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert found == {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert any(root(w) != form[w] for w in form)
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


PAGES = [
    (1, "http://a/", "<p>é</p>"), (2, "http://b/ \r\nX: y", "<p>é</p>"), (3, None, None), (4, "http://c/", ""), (5, "http://d/", "x" * 200_000),
    (None, "http://e/", "<p>é</p>"), (6, "http://f/", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (1, "http://a/", "<p>é</p>"),
]


@pytest.fixture(scope="module")
def archive(spark):
    warc.register(spark)
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    folder = tempfile.mkdtemp(prefix="archive-") + "/pages"
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    return folder


def test_archives_give_back_what_was_written(spark, archive):
    records = spark.read.format("warc").load(archive).collect()
    digest = lambda html: "sha1:" + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    revisits = {2: 1, 4: 3}
    want = Counter()
    for page, _, html in PAGES:
        urn = page and f"<urn:page:{page}>"
        first = revisits.get(page)
        payload = None if first else (html or "").encode()
        want[urn, "revisit" if first else "response", first and f"<urn:page:{first}>", len((html or "").encode()), digest(html), payload] += 1
    id_of = lambda r: r.record_id if r.record_id.startswith("<urn:page:") else None
    got = Counter((id_of(r), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in records)
    assert got == want
    assert {r.target_uri for r in records if r.record_id == "<urn:page:2>"} == {"http://b/%20%0D%0AX:%20y"}
    small = warc.page_records(spark.createDataFrame(PAGES, "page_id long, url string, html string"), least_bytes=1)
    assert small.where("record_type = 'revisit'").count() == 1


def test_filters_reach_the_archive(spark, archive):
    read = spark.read.format("warc").schema("record_id string, record_type string, payload_bytes long").load(archive)
    found = read.where((F.col("record_type") == "revisit") & F.col("record_id").startswith("<urn:page:2"))
    assert [tuple(r) for r in found.collect()] == [("<urn:page:2>", "revisit", 9)]
    assert "Filter" not in found._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert read.where("payload_bytes > 100000").count() == 1  # not in the head: left to Spark


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_tools_are_read(spark, packed):
    warc.register(spark)
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:{}>\r\nContent-Type: {}\r\nContent-Length: {}\r\n\r\n"
    block = "HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody"
    parts = [head.format("warcinfo", 1, "text/plain", 4) + "info", head.format("response", 2, "application/http", len(block)) + block]
    data = b"".join((gzip.compress if packed else bytes)((part + "\r\n\r\n").encode()) for part in parts)
    folder = tempfile.mkdtemp(prefix="archive-")
    with open(os.path.join(folder, "a.warc.gz" if packed else "a.warc"), "wb") as file:
        file.write(data)
    rows = spark.read.format("warc").load("file:" + folder).collect()
    assert [(r.record_type, bytes(r.payload), r.payload_bytes) for r in rows] == [("warcinfo", b"info", 4), ("response", b"body", 4)]
    assert rows[1].headers["warc-record-id"] == "<urn:uuid:2>"
