"""Filters and classifiers against brute-force versions, and the pipeline's stages, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from actiscope.llm import html_text, quality, top_k, toxicity, url_filter
from actiscope.llm.decontamination import LEAK, benchmark_leaks
from tests.conftest import tables_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts: dict[int, str | None]):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], DOCUMENTS)


def test_pair_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    model = quality.FactorisationMachine(0.2, rng.normal(0, 0.3, 50), rng.normal(0, 0.3, (50, 4)))
    texts = [rng.choice(50, n, replace=False) for n in (1, 2, 7, 20)]
    values = [rng.random(len(t)) for t in texts]
    expected = [
        model.base + model.weights[t] @ x + sum(model.vectors[t[a]] @ model.vectors[t[b]] * x[a] * x[b] for a, b in combinations(range(len(t)), 2))
        for t, x in zip(texts, values, strict=True)
    ]
    sizes = np.array([len(t) for t in texts])
    found = model.probabilities(np.concatenate(texts), np.concatenate(values), np.cumsum(sizes) - sizes)
    assert np.allclose(found, 1 / (1 + np.exp(-np.array(expected))))


def alignment_score(item: list[str], text: list[str]) -> int:
    """The best local alignment, cell by cell."""
    cells = {}
    for i, j in product(range(len(item)), range(len(text))):
        step = 1 if item[i] == text[j] else -1
        cells[i, j] = max(0, cells.get((i - 1, j - 1), 0) + step, cells.get((i - 1, j), 0) - 1, cells.get((i, j - 1), 0) - 1)
    return max(cells.values(), default=0)


def test_leaks_equal_those_of_aligning_every_text_with_every_item(spark):
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda: "".join(rng.choice(letters) for _ in range(5))
    items = {i: [word() for _ in range(20)] for i in range(6)}
    texts = {}
    for n in range(60):
        copy = list(items[n % 6])
        for _ in range(n // 6):  # up to nine edits, all in the copy's second half
            at = rng.randrange(10, len(copy))
            copy[at : at + rng.randrange(2)] = [word()]
        texts[n] = [word() for _ in range(15)] + copy + [word() for _ in range(15)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    docs = table(spark, {n: " ".join(w) for n, w in texts.items()} | {100: None, 101: ""})
    found = {(r.doc_id, r.item_id): r.score for r in docs.select("doc_id", F.inline(benchmark_leaks(docs, benchmark))).collect()}
    scores = {(n, i): alignment_score(items[i], texts[n]) / 20 for n in texts for i in items}
    assert found == {pair: score for pair, score in scores.items() if score >= LEAK} and len(found) < 60


@pytest.mark.parametrize("as_table", [False, True])
def test_verdicts_equal_those_of_trying_every_rule(spark, as_table):
    rng = random.Random(2)
    hosts = ["a.com", "b.a.com", "xa.com", "a.com.org", "org", "c.org", "A.b.COM", ""]
    paths = ["/", "/x/", "/x/y/", "/x", "/(x)/", "/X/"]
    rules = [url_filter.UrlRule(rng.choice(["block", "allow"]), h, p) for h, p in product(["a.com", "b.a.com", "org"], ["/", "/x/", "/x/y/", "/(x)/"])]
    urls = [f"http://{h}{p}{end}" for h in hosts for p in paths for end in ("", "z", "?q=/x/", "#/x/")] + [None, "", "a.com/x/", "http://a.com"]

    def verdict(url):
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "://").groups() if "://" in (url or "") else ("", "")
        host = host.lower()
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
        return (best.host + best.path, best.verdict) if best else (None, "allow")

    pages = spark.createDataFrame([(u,) for u in urls * 2], "url string")
    given = spark.createDataFrame([(r.verdict, r.host, r.path) for r in rules] + [("block", None, "/")], "verdict string, host string, path string")
    rows = url_filter.filter_urls(pages, rules=given if as_table else tuple(rules)).collect()
    assert len(rows) == 2 * len(urls)
    assert {r.url: (r.rule, r.verdict) for r in rows} == {u: verdict(u) for u in urls}


def test_scores_of_odd_texts(spark):
    texts = {i: ("good words of some length here " if i % 2 else "bad bad !!! ") * 5 + str(i) for i in range(60)}
    docs = table(spark, texts | {100: None, 101: "", 102: texts[1], 103: "word " * 300_000})
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    for model in (quality.train_quality_model(docs, labels), toxicity.train_toxicity_model(docs, labels)):
        scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
        assert len(scores) == 64 and all(0 <= s <= 1 for s in scores.values())
        assert scores[100] == scores[101] and scores[102] == scores[1]


def test_empty_tables_and_deep_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.filter_urls(none).collect() == []
    assert none.select(html_text.extracted_text(F.col("html"))).collect() == []
    deep = "<div>" * 3000 + "<p>" + "long text " * 50_000 + "</p><p>more</p>" + "</div>" * 3000
    assert html_text.main_text(deep) == ("long text " * 50_000).strip() + "\nmore"


def passage(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(size))


def test_stages_keep_clean_documents_and_take_effect(spark):
    copy, shared = passage(1, 100), passage(2, 60)
    texts = {1: copy, 2: copy, 3: copy + " end", 4: f"{passage(3, 80)} {shared}", 5: f"{shared} {passage(4, 80)}", 6: None, 7: ""}
    kept = corpus_pipeline.keep_one_of_each_group(spark, table(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7]
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()}
    assert {i: r.text for i, r in cut.items()} == {i: texts[i] for i in (1, 4, 6, 7)} | {5: passage(4, 80)}
    assert cut[5].n_chars == len(passage(4, 80))


def test_stages_on_stored_tables(spark):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    item = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).orderBy(F.length("text").desc()).first()
    made = table(spark, {-1: f"{passage(5, 30)} {item.text} {passage(6, 30)}", -2: passage(7, 90)})
    clean = corpus_pipeline.drop_benchmark_leaks(spark, made, folder)
    assert [r.doc_id for r in clean.collect()] == [-2] and clean.columns == docs.columns

    folder = tables_dir("sf0.1")  # the smaller tables label 50 toxic documents at most, in four languages: too few to learn from
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    polite = corpus_pipeline.drop_toxic(spark, docs, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).join(docs, "doc_id").select("doc_id", "toxic")
    left = {r.toxic: r["count"] for r in labels.join(polite, "doc_id", "left_semi").groupBy("toxic").count().collect()}
    total = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    assert left[0] >= 0.95 * total[0] and left.get(1, 0) <= 0.2 * total[1]

    packed = corpus_pipeline.pack(spark, clean, folder).collect()
    assert {r.doc_id for r in packed} == {-2} and sum(r.length for r in packed) == packed[0].doc_tokens
