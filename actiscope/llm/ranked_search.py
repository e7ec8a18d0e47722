"""Ranked lexical search with the parts exchanged: the documents stream past an index of the queries.

A benchmark has few items and a corpus many documents, so the inverted index is built
over the items' terms and sent to the tasks. Each document's term counts run through it
once and add to the scores of the items that hold the terms. A task keeps a bounded heap
of the best documents for each item, and the heaps are merged at the end. What is sent
and what is merged depends on the items alone, never on the corpus.

The score is a BM25 in whole numbers, so that it is the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiscope.llm.tables import stored
from actiscope.llm.text import Lookup, Texts, Words, column_pieces

#: Bytes of items whose index is sent to the tasks at a time; more items take another pass over the counts.
SENT_BYTES = 8 << 20
#: Scores (items times documents) that a task works out at a time.
SCORES = 1 << 21


def _terms(texts: pa.Array) -> Words:
    return Words(Texts(texts), lower=True, terms=True)


class ItemIndex:
    """For each term, the items that hold it and how often: ``item, repeats`` from ``first[t]`` to ``first[t + 1]``."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        words = _terms(texts)
        self.ids, item = np.unique(ids, return_inverse=True)
        self.terms, term = np.unique(words.hashes, return_inverse=True)
        held, self.repeats = np.unique(term * len(self.ids) + item[words.owner()], return_counts=True)
        self.item = held % max(1, len(self.ids))
        self.first = np.searchsorted(held, np.arange(len(self.terms) + 1) * len(self.ids))

    def scores(self, document: np.ndarray, term: np.ndarray, value: np.ndarray, documents: int) -> np.ndarray:
        """What each item (row) scores in each document (column), if ``term`` in ``document`` is worth ``value``."""
        total = np.zeros((len(self.ids), documents), np.int64)
        order = np.argsort(term, kind="stable")
        document, term, value = document[order], term[order], value[order]
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(term)), strict=True):
            held = slice(self.first[term[a]], self.first[term[a] + 1])
            total[self.item[held, None], document[a:b]] += self.repeats[held, None] * value[a:b]
        return total


class Heaps:
    """The ``k`` best documents of each item so far, equal scores by ascending id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item = self.document = self.score = np.zeros(0, np.int64)

    def push(self, ids: np.ndarray, scores: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        item, document = np.append(self.item, item), np.append(self.document, ids[at])
        score = np.append(self.score, scores[item[len(self.item) :], at])
        order = np.lexsort((document, -score, item))
        item, document, score = item[order], document[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        full = place == self.k - 1
        self.least[item[full]] = score[full]
        self.item, self.document, self.score = (x[place < self.k] for x in (item, document, score))


def _term_counts(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, n`` (all its terms) and, for the given terms that it holds, ``terms`` (numbers) and ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lookup(terms)
        for batch in batches:
            done = 0
            for part in column_pieces(batch["text"]):
                words = _terms(part)
                at, term = known.find(words.hashes)
                size = max(1, len(known.keys))
                held, counts = np.unique(words.owner()[at] * size + term, return_counts=True)
                ends = np.searchsorted(held, np.arange(len(part) + 1) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (held % size, counts)]
                ids = batch["doc_id"].slice(done, len(part))
                done += len(part)
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.counts), *lists], ["doc_id", "n", "terms", "counts"])

    return documents.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _search(counts: DataFrame, index: ItemIndex, weights: np.ndarray, n_documents: int, n_terms: int, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(index.ids), k)
        step = max(1, SCORES // len(index.ids))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                # Whole numbers of any size, as the product may not fit into 64 bits.
                length = np.array([75 + 25 * n * n_documents // n_terms for n in part["n"].to_pylist()], np.int64)
                term, count = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                document = np.repeat(np.arange(part.num_rows), np.diff(part["terms"].offsets.to_numpy()))
                value = weights[term] * (10**9 * count // (1000 * count + 12 * length[document]))
                some = value > 0
                heaps.push(part["doc_id"].to_numpy(), index.scores(document[some], term[some], value[some], part.num_rows))
        cells = [index.ids[heaps.item], heaps.document, heaps.score]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in cells], ["item_id", "doc_id", "score"])

    return counts.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``k`` documents that match its terms best.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower
    case. Rarer terms, and documents that are short or repeat a term, score higher; an item's
    repeated terms count again. Only scores above 0 are ranked, equal ones by ascending id.

    ``items`` has ``item_id`` and ``text``. Texts under one id are one item, equal rows count
    once, and an item without terms finds nothing. Documents without terms or text match
    nothing and don't count in the corpus statistics, and rows with a null id take no part.
    A repeated document row is ranked each time. Terms are told apart by 64-bit hashes.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().distinct()
    parts = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SENT_BYTES)
    read = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    read = read.where("doc_id IS NOT NULL")
    found = read.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(parts):
        share = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        if not share.num_rows:
            continue
        index = ItemIndex(share["item_id"].to_numpy(), share["text"].combine_chunks())
        counts = stored(_term_counts(read, index.terms), "term-counts")
        size = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        holding = np.zeros(len(index.terms), np.int64)
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms at most
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        if size[0]:
            found = found.union(_search(counts, index, weights, size[0], size[1], k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return rank_documents(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
