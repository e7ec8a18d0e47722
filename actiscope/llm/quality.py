"""Text quality with a factorisation machine.

A text's features are its hashed words, bins of structure statistics (case, symbols,
repetition, word and line lengths) and of its size. Besides a weight, each feature has
a short vector, and the product of two vectors says what the two features mean
together, such as many symbols in a short text. The sum over all pairs of features is
half of (the squared sum of the vectors minus the sum of their squares), so scoring
takes time in proportion to the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.llm.text import Texts, Words, column_pieces

WORD_BITS, BINS, RANK = 16, 16, 4
#: Most labelled texts that a model is trained on, chosen by a hash of their id.
SAMPLE = 6000
_STATISTICS = 13
N_FEATURES = (1 << WORD_BITS) + _STATISTICS * BINS


def _share(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of the set flags within each span between two offsets; 0 for empty spans."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, np.diff(offsets))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a column of texts: feature numbers, their values, and where each text's features begin."""
    texts = Texts(column)
    words = Words(texts)
    data, offsets, first, owner = texts.data, texts.offsets, words.first, words.owner()
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    symbol = (data > 32) & (data < 127) & ~upper & ~digit & ~((data >= 97) & (data <= 122))
    sizes = words.ends - words.starts

    key = (owner.astype(np.int64) << WORD_BITS) | (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    distinct, counts = np.unique(key, return_counts=True)
    text_of = distinct >> WORD_BITS
    kinds = np.bincount(text_of, minlength=len(texts))
    most = np.zeros(len(texts))
    np.maximum.at(most, text_of, counts)
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])

    n_words = np.maximum(1, words.counts)
    mean_size = np.bincount(owner, sizes, len(texts)) / n_words
    lone = (sizes == 1) & symbol[words.starts] if len(sizes) else np.zeros(0, bool)
    tail = symbol[words.ends - 1] & (sizes > 1) if len(sizes) else np.zeros(0, bool)
    statistics = np.stack(
        [
            np.log2(1 + np.diff(offsets)) / 20,
            np.log2(1 + words.counts) / 16,
            _share(upper, offsets) * 2,
            _share(digit, offsets) * 5,
            _share(symbol, offsets) * 3,
            _share(data >= 128, offsets) * 2,
            _share(data == 10, offsets) * 20,
            kinds / n_words,
            most / n_words * 2,
            _share(again, first) * 2,
            _share(lone, first) * 2,
            _share(tail, first),
            mean_size / 16,
        ],
        axis=1,
    )
    bins = np.clip((statistics * BINS).astype(np.int64), 0, BINS - 1)
    numbers = (1 << WORD_BITS) + np.arange(_STATISTICS) * BINS + bins

    # Each text's words share a length of one; each statistic counts one.
    value = 1 / np.sqrt(np.maximum(1, kinds))[text_of]
    all_texts = np.concatenate([text_of, np.repeat(np.arange(len(texts)), _STATISTICS)])
    order = np.argsort(all_texts, kind="stable")
    ids = np.concatenate([distinct & ((1 << WORD_BITS) - 1), numbers.ravel()])[order]
    values = np.concatenate([value, np.ones(numbers.size)])[order]
    return ids, values, np.searchsorted(all_texts[order], np.arange(len(texts)))


@dataclass
class FactorisationMachine:
    """Weights of single features (``weights``), vectors for their pairs (``vectors``) and the base rate."""

    base: float
    weights: np.ndarray
    vectors: np.ndarray

    def _sums(self, ids: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.vectors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, first)
        linear = np.add.reduceat(self.weights[ids] * values, first)
        return sums, self.base + linear + 0.5 * ((sums**2).sum(1) - np.add.reduceat((scaled**2).sum(1), first))

    def probabilities(self, ids: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(first):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._sums(ids, values, first)[1], -30, 30)))

    @classmethod
    def fit(
        cls, ids: np.ndarray, values: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 12, step: float = 0.1
    ) -> FactorisationMachine:
        """Fit by AdaGrad on small batches of texts. Without texts, every score is one half."""
        rng = np.random.default_rng(0)
        model = cls(0.0, np.zeros(N_FEATURES), rng.normal(0, 0.05, (N_FEATURES, RANK)))
        if not len(labels):
            return model
        rate = (labels.sum() + 1) / (len(labels) + 2)
        model.base = float(np.log(rate / (1 - rate)))
        seen_w, seen_v = np.full(N_FEATURES, 1e-2), np.full((N_FEATURES, RANK), 1e-2)
        last = np.append(first[1:], len(ids))
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), 64):
                part = order[at : at + 64]
                sizes = last[part] - first[part]
                begins = np.cumsum(sizes) - sizes
                rows = np.arange(sizes.sum()) + np.repeat(first[part] - begins, sizes)
                i, x = ids[rows], values[rows]
                sums, score = model._sums(i, x, begins)
                error = np.repeat(1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[part], sizes)
                used, where = np.unique(i, return_inverse=True)
                slope_w = np.bincount(where, error * x) + 1e-4 * model.weights[used]
                pull = (error * x)[:, None] * (np.repeat(sums, sizes, axis=0) - model.vectors[i] * x[:, None])
                slope_v = np.stack([np.bincount(where, pull[:, f]) for f in range(RANK)], 1) + 1e-3 * model.vectors[used]
                seen_w[used] += slope_w**2
                seen_v[used] += slope_v**2
                model.weights[used] -= step * slope_w / np.sqrt(seen_w[used])
                model.vectors[used] -= step * slope_v / np.sqrt(seen_v[used])
        return model

    def score(self, text: Column) -> Column:
        """Probability that a text is good, from its words and structure alone; null counts as empty."""
        base, weights, vectors = self.base, self.weights.astype(np.float32), self.vectors.astype(np.float32)

        @F.arrow_udf("double")
        def probability(column: pa.Array) -> pa.Array:
            model = FactorisationMachine(base, weights, vectors)
            parts = [model.probabilities(*features(part)) for part in column_pieces(column)]
            return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

        return probability(text)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, bound: int = SAMPLE) -> DataFrame:
    """``text, label`` of at most ``bound`` labelled documents, the same ones in every run.

    Rows with a null id or label are left out; of several labels for one id the largest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
    # At most ``bound`` short rows, so this side can go to every task.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def train_quality_model(
    documents: DataFrame, labels: DataFrame, label: str = "quality", bound: int = SAMPLE
) -> FactorisationMachine:
    """A model of ``label`` (1: good) from at most ``bound`` labelled documents. Features are made in Spark tasks."""

    def extract(batches):
        for batch in batches:
            parts = [features(part) for part in column_pieces(batch["text"])]
            rows = [(i[a:b], v[a:b]) for i, v, f in parts for a, b in zip(f, np.append(f[1:], len(i)), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.astype(np.int32).tobytes() for i, _ in rows], pa.binary()),
                 pa.array([v.astype(np.float32).tobytes() for _, v in rows], pa.binary()), batch["label"]],
                ["ids", "values", "label"],
            )

    sample = labelled_sample(documents, labels, label, bound)
    rows = sorted(sample.mapInArrow(extract, "ids binary, values binary, label int").collect())
    ids = [np.frombuffer(r["ids"], np.int32) for r in rows]
    values = [np.frombuffer(r["values"], np.float32) for r in rows]
    if not rows:
        return FactorisationMachine.fit(np.zeros(0, int), np.zeros(0), np.zeros(0, int), np.zeros(0))
    sizes = np.array([len(i) for i in ids])
    return FactorisationMachine.fit(
        np.concatenate(ids), np.concatenate(values).astype(float), np.cumsum(sizes) - sizes, np.array([r["label"] for r in rows])
    )


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the documents that are kept from training: those in one of ``parts`` parts by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is kept from training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 3, 1))
    model = train_quality_model(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
