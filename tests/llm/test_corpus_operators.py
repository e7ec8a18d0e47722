"""The corpus operators against brute-force versions, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from actiscope.llm import html_text, ngram_join, packing, phrase_dedup, quality, recurrence, suffix_dedup, top_k, toxicity, url_filter
from actiscope.llm.decontamination import benchmark_leaks

WORDS = ["alpha", "beta", "Gamma", "delta,", "épsilon", "zeta", "eta", "theta", "iota", "kappa", "la", "mu"]


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, edited copies, a passage that many share, and odd rows; all invented."""
    rng = random.Random(5)
    base, passage = sentence(rng, 150), sentence(rng, 60)
    out: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "one", 6: "ONE two", 7: "a " * 300, 8: sentence(rng, 9000)}
    for i in range(10, 16):
        words = base.split()
        for _ in range(i - 10):
            words[rng.randrange(len(words))] = "changed"
        out[i] = " ".join(words)
    for i in range(20, 26):
        out[i] = f"{sentence(rng, 30)}\n{passage} {sentence(rng, 20)}"
    return out | {30: out[10], 31: out[8]}


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns whose names could clash with those the operators use."""
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, component_id int").repartition(3)


def test_many_short_texts_in_one_partition(spark):
    texts = spark.range(80000, numPartitions=1).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(0, 6), x -> hex(id % 40000 * 7 + x))) AS text")
    linked = ngram_join.link_texts(texts.union(spark.createDataFrame([(-1, "a b")], texts.schema)).coalesce(1), 3, 90)
    assert linked.where("component_id = if(doc_id < 0, doc_id, doc_id % 40000)").count() == 80001
    with pytest.raises(ValueError):
        ngram_join.link_texts(texts, percent=100)


def test_links_equal_those_of_all_pairs(documents, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().encode().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_texts(documents, 3, 90).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_linked_sets_always_share_a_signature():
    rng, signatures = np.random.default_rng(0), ngram_join.Signatures(80)
    for _ in range(500):
        one = np.unique(rng.integers(0, 2**48, rng.integers(5, 120), dtype=np.uint64))
        other = np.unique(np.append(one[rng.random(len(one)) > 0.1], rng.integers(0, 2**48, 3, dtype=np.uint64)))
        both = len(np.intersect1d(one, other))
        if 100 * both >= 80 * (len(one) + len(other) - both) and both < len(one) + len(other) - both:
            keys, owner = signatures.of(np.concatenate([one, other]), np.cumsum([0, len(one), len(other)]))
            assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_repeated_passages_go_and_the_first_stays(documents, texts):
    words, first, want = {i: (t or "").encode().split() for i, t in texts.items()}, {}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for i, own in words.items():
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(own), len(gone), b" ".join(w for j, w in enumerate(own) if j not in gone).decode())
    rows = phrase_dedup.remove_repeated_passages(documents).select("doc_id", "passages.*", "spans").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == want
    assert want[30][1] == 150 and {r.spans for r in rows} == {"x"}


def test_repeated_strings_go_and_the_first_stays(documents, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = (sum(gone), hashlib.sha256(bytes(x for x, g in zip(data, gone, strict=True) if not g)).hexdigest())
    rows = suffix_dedup.remove_repeated_strings(documents).select("doc_id", "strings.n_removed", F.sha2("strings.kept", 256).alias("kept"))
    assert {r.doc_id: (r.n_removed, r.kept) for r in rows.collect()} == want


def test_windows_are_compared_in_small_groups(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), 1 << 20).alias("text"))
    anchors, windows = recurrence.shares_of(docs)
    assert anchors == int(spark.conf.get("spark.sql.shuffle.partitions")) and windows == 40


def test_a_passage_held_twice_by_one_document_stays(spark):
    rng = random.Random(6)
    passage = sentence(rng, 200)
    rows = [(1, f"{passage} {sentence(rng, 30)} {passage}"), (2, sentence(rng, 90)), (3, f"{passage} {passage} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 3):
        found = phrase_dedup.remove_repeated_passages(docs.repartition(parts)).select("doc_id", "passages.n_removed").collect()
        assert {r.doc_id: r.n_removed for r in found} == {1: 0, 2: 0, 3: 400}


def test_repeated_rows_keep_their_text(spark):
    rng = random.Random(7)
    text, other = sentence(rng, 120), sentence(rng, 120)
    rows = [(1, text), (1, text), (2, text), (2, other), (2, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted((i, "" if (i, t) == (2, text) else t) for i, t in rows)
    for parts in (1, 5):
        dealt = docs.repartition(parts)
        passages = phrase_dedup.remove_repeated_passages(dealt).select("doc_id", "passages.kept")
        strings = suffix_dedup.remove_repeated_strings(dealt).select("doc_id", F.col("strings.kept").cast("string"))
        assert sorted(map(tuple, passages.collect())) == sorted(map(tuple, strings.collect())) == want
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.where(F.col("text") == text), "")
    assert [tuple(r) for r in kept.collect()] == [(1, text)]


def test_packing_loses_no_token(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, found, filled = Tokenizer.from_file(path), {}, {}
    for r in packing.pack_texts(documents, path, length=256).orderBy("doc_id", "start").collect():
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    encoded = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    assert found == {i: struct.pack(f"<{len(ids)}I", *ids) for i, ids in encoded.items()}
    for parts in filled.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256


def test_words_are_encoded_once_with_and_without_punctuation():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordTokenizer(path)
    texts = [
        "Word, word. (word) word's don't. x'.s 1.5 a1.b2 word", ". word", None, "", " \t", "Été. «été». e\u0301. a\u0338. x\u2026. x^y ^ a^",
        "word<|endoftext|>word <|startoftext|>. \x1c. \x85",
    ]
    ids, sizes = words.encode(pa.array(texts, pa.string()))
    want = [words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == [i for found in want for i in found] and sizes.tolist() == [len(found) for found in want]
    known = len(words.number)
    words.encode(pa.array(["word; word! word?"]))
    assert b"word" in words.number and len(words.number) <= known + 3 and b"word;" not in words.number


def test_neighbours_on_the_curve_are_neighbours_in_the_cube():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(1)
    item, other = sentence(rng, 40), sentence(rng, 40)
    edited = item.split()
    edited[7], edited[21] = "something", "else"
    rows = [(1, f"{sentence(rng, 80)} {' '.join(edited)} end"), (2, sentence(rng, 200)), (3, None), (4, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (None, item)], "item_id long, text string")
    found = docs.select("doc_id", F.inline(benchmark_leaks(docs, items))).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (4, 7)}
    assert docs.select(F.size(benchmark_leaks(docs, items.limit(0))).alias("n")).distinct().first().n == 0


def test_benchmark_items_with_added_words_are_found(spark):
    rng = random.Random(2)
    item = [f"{word}{'xyz'[i % 3]}" for i, word in enumerate("one two three four five six seven eight nine ten".split() * 2)][:18]
    spread, block = list(item), [*item[:9], *"these seven words are put in here".split(), *item[9:]]
    for place in (15, 12, 9, 6, 3):
        spread.insert(place, "added")
    texts = [" ".join([sentence(rng, 60), *words, sentence(rng, 60)]) for words in (spread, block, item[:9])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = docs.select("doc_id", F.inline(benchmark_leaks(docs, items))).collect()
    assert {(r.doc_id, round(18 * r.score), r.end - r.start) for r in found} == {(0, 13, 23), (1, 11, 25)}


def test_url_rules(spark):
    urls = {
        "http://a.NET/": ("a.net", "/", "net/", "block"),
        "http://x.example.net/en/1?q#f": ("x.example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://example.com/de/a": ("example.com", "/de/a", "example.com/de/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*urls, "http://a.NET/"]], "url string, rule string")
    rows = url_filter.filter_urls(pages).collect()
    assert len(rows) == 7 and all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in rows)


def test_main_text_of_pages():
    page = (
        "<title>t</title><nav><a>Home</a></nav><div class='ad'>Buy <b>now</b></div><article><h1>A &amp; B</h1><p>First\n <b>long</b>"
        " paragraph of an article, with several words.<p>Short.</article><section id=comments><p>Nice!</section><footer>(c)</footer>"
    )
    assert html_text.main_text(page) == "A & B\nFirst long paragraph of an article, with several words.\nShort."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<nav>x</nav>")] == [""] * 4


def test_items_after_an_unclosed_one_are_kept():
    long = "Several words of a long paragraph of this article, which goes on. " * 3
    page = (
        f"<article><p>{long}</p><ul><li class=share>Share<li>One<li>Two</ul><table><tr><td class=ad>Buy<td>Three<tr><td>Four</table>"
        f"<dl><dt>Five<dd class=promo>Buy<dd>Six</dl><div class='price-alert'>Seven</div><div class='share-buttons'>Share</div></article>"
    )
    assert html_text.main_text(page).split("\n") == [long.strip(), *"One Two Three Four Five Six Seven".split()]


def test_main_text_of_pages_without_an_article():
    long, short = "Several words of a long paragraph. " * 6, "Fewer words of another paragraph. " * 4
    lines = ["Title", long.strip(), short.strip()]
    menu = "<ul class=menu><li><a>Home</a></ul>"
    for page in (
        f"{menu}<div><h1>Title</h1><p>{long}</p><p>{short}</p></div>",
        f"<div>{menu}<div><div>Title</div><div>{long}</div><div>{short}</div></div></div>",
        f"{menu}<section><h2>Title</h2><p>{long}</p></section><section><p>{short}</p></section>",
        f"<div><div>Title</div><div><div>{long}</div></div></div><div>{short}</div>",
    ):
        assert html_text.main_text(page).split("\n") == lines


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.normal(size=40)] for i in range(120)} | {200: None, 201: [None] * 40, 202: [float("nan")] * 40}
    vectors[60] = vectors[61]  # a tie
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").repartition(4)
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in vectors.items() if i < 200}
    want = set()
    for q in range(0, 120, 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in top_k.exact_top_k(table, F.col("vec_id") % 50 == 0).collect()} == want


def test_large_components_are_multiplied_exactly(spark):
    table = spark.createDataFrame([(i, [500000.00390625, x]) for i, x in ((50, 1 / 256), (51, 1 / 256), (52, 2 / 256))], "vec_id long, embedding array<double>")
    found = [tuple(r) for r in top_k.exact_top_k(table, F.col("vec_id") % 50 == 0).collect()]
    assert found == [(50, 1, 52, 128000001**2 + 2), (50, 2, 51, 128000001**2 + 1)]


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(3)
    good, bad = ([maker(sentence(rng, rng.randrange(5, 90))) for _ in range(150)] for maker in (str, lambda t: t.replace(" ", " | ")))
    both, labels = pa.array(good + bad), np.repeat([1, 0], 150)
    model = quality.FactorisationMachine.fit(*quality.features(both.take(pa.array(range(0, 300, 2)))), labels[::2])
    assert ((model.probabilities(*quality.features(both.take(pa.array(range(1, 300, 2))))) > 0.5) == labels[1::2]).mean() > 0.95

    insult = lambda text: text + " you pathetic idiot " + text  # made up for the test
    both = pa.array([insult(t) for t in good] + [t + " " + t for t in good])
    votes = toxicity._Voters().votes(toxicity._letters(both)).astype(float)
    voters = toxicity.LabelModel.fit(votes, np.ones(300))
    sample = spark.createDataFrame([(t, int(v)) for t, v in zip(both.to_pylist()[::2], labels[::2])], "text string, label int")
    trained = toxicity.fit_classifier(sample, voters)
    present = toxicity._present(toxicity._letters(both), toxicity.Lookup(trained.keys), trained.stems)
    assert ((trained.probabilities(present) > 0.5) == labels).mean() > 0.98


def test_word_length_tells_texts_apart():
    short, long = (
        {int(x) for x in quality.features(pa.array([" ".join(c * n for c in "abcdefghij")]))[0] if x >= 1 << quality.WORD_BITS} for n in (9, 10)
    )
    assert len(short - long) == len(long - short) == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.link_texts(empty).count() == phrase_dedup.remove_repeated_passages(empty).count() == 0
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert empty.select(quality.train_quality_model(empty, labels).score(F.col("text"))).count() == 0
    assert empty.select(toxicity.train_toxicity_model(empty, labels).score(F.col("text"))).count() == 0
    assert packing.pack_texts(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_sketches_never_part_small_linked_sets():
    rng = np.random.default_rng(5)
    for size in range(5, 40):
        for _ in range(40):
            lost = size // 5  # four fifths in common: at the threshold
            whole = np.unique(rng.integers(0, 1 << 48, size, dtype=np.uint64))
            part = np.sort(rng.permutation(whole)[lost:])
            first, second = (np.frombuffer(ngram_join.sketches(x, np.array([0, len(x)]))[0], np.uint8) for x in (whole, part))
            assert ngram_join._alike(first, second[None], np.array([len(whole) + len(part)]), 80).all()
