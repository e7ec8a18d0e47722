"""Exact nearest vectors by inner product, with columnar branch and bound.

Vectors are held in blocks in vertical layout: one array for each dimension. For a
block of queries and a block of candidates, scores are accumulated over one group of
dimensions after another. What the dimensions not yet seen can add is at most the
product of the two vectors' remaining lengths; candidates whose bound cannot reach a
query's k-th best score are dropped, and the survivors are packed together before the
next group of dimensions. Nothing is approximated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Dimensions added between two prunings.
DIMENSIONS = 16
#: Rows in a block of queries, and in a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192

_BLOCK = "side string, block long, ids binary, size int, vectors binary"
_FOUND = "query_id long, vec_id long, score long"


def _pack(rows: DataFrame, block_rows: int, side: str) -> DataFrame:
    """Blocks of rows of equal length, each with its ids and its values, dimension by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            values = batch["values"].flatten().to_numpy(zero_copy_only=False)
            lengths = np.diff(batch["values"].offsets.to_numpy())
            starts, ids = np.cumsum(lengths) - lengths, batch["vec_id"].to_numpy(zero_copy_only=False)
            task = int(batch["task"][0].as_py()) if batch.num_rows else 0
            for size in np.unique(lengths):
                same = np.flatnonzero(lengths == size)
                for at in range(0, len(same), block_rows):
                    part = same[at : at + block_rows]
                    vectors = values[starts[part][:, None] + np.arange(size)].T
                    row = [[side], [(task << 33) + number], [ids[part].tobytes()], [int(size)], [np.ascontiguousarray(vectors).tobytes()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(row, (pa.string(), pa.int64(), pa.binary(), pa.int32(), pa.binary()), strict=True)],
                        ["side", "block", "ids", "size", "vectors"],
                    )
                    number += 1

    return rows.withColumn("task", F.spark_partition_id()).mapInArrow(pack, _BLOCK)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` best of a block, ties to the smaller id, as rows of (query, id, score).

    ``queries`` and ``vectors`` are in vertical layout: their first axis is the dimension.
    """
    order = np.argsort(ids, kind="stable")  # then a stable sort by score leaves ties to the smaller id
    ids, vectors = ids[order], vectors[:, order]
    size = len(vectors)
    cuts = list(range(0, size, DIMENSIONS)) + [size]
    # Lengths over the dimensions from each cut on, a little too large rather than too small.
    rest = lambda m: [np.sqrt((m[c:] ** 2).sum(axis=0)) * (1 + 1e-9) for c in cuts]
    query_rest, vector_rest = rest(queries), rest(vectors)
    first = cuts[1] if size else 0
    partial = queries[:first].T @ vectors[:first]
    out = []
    for q, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        score = partial[q, alive]
        for c, cut in enumerate(cuts[1:], start=1):
            slack = query_rest[c][q] * vector_rest[c][alive]
            if len(alive) > k:
                kth = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                stay = score + slack >= kth - 1e-6 * max(1.0, abs(kth))
                alive, score = alive[stay], score[stay]
            if cut < size:
                until = cuts[c + 1]
                score = score + queries[cut:until, q] @ vectors[cut:until, alive]
        # Doubles were exact enough to prune by. The few that are left get their scores in whole numbers.
        score = (vectors[:, alive].astype(np.int64) * queries[:, q, None].astype(np.int64)).sum(0)
        top = np.argsort(-score, kind="stable")[:k]
        out.append((np.full(len(top), query_id), ids[alive[top]], score[top]))
    return tuple(np.concatenate(x) if out else np.zeros(0) for x in (zip(*out, strict=True) if out else ((), (), ())))


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows of largest inner product.

    Each component x counts as ``floor(scale * x)``. Candidates are all rows but those
    with the query's own id; a query that has fewer gets them all. Ties go to the
    smaller id. Rows with a null id or vector, or with a null, NaN or infinite component,
    take no part, vectors are compared only with vectors of their own length, and
    repeated rows count once.
    """
    value = F.transform(F.col(f"`{embedding}`"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(
        F.col(f"`{embedding}`"),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")),
    )
    clean = vectors.where(F.col(f"`{vec_id}`").isNotNull() & finite)
    rows = clean.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), value.alias("values"), is_query.alias("asks"))
    rows = rows.dropDuplicates(["vec_id", "values"])
    queries = _pack(rows.where("asks").select("vec_id", "values"), QUERY_BLOCK, "query")
    candidates = _pack(rows.select("vec_id", "values"), CANDIDATE_BLOCK, "candidate")

    # Candidates are dealt out once; the stated queries, far fewer, visit each share of them.
    shares = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    visits = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
    )
    dealt = candidates.select(F.pmod(F.xxhash64("block"), F.lit(shares)).cast("int").alias("share"), "size", "ids", "vectors")
    pairs = visits.join(dealt, ["share", "size"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                found = best_in_block(
                    np.frombuffer(row["query_ids"], np.int64),
                    np.frombuffer(row["queries"], np.float64).reshape(size, -1) if size else np.zeros((0, len(row["query_ids"]) // 8)),
                    np.frombuffer(row["ids"], np.int64),
                    np.frombuffer(row["vectors"], np.float64).reshape(size, -1) if size else np.zeros((0, len(row["ids"]) // 8)),
                    k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, _FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, by integer inner product."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return exact_top_k(table, F.col("vec_id") % 50 == 0, k=5)
