"""Learned anomaly scores for rows of a table.

A Spark ML pipeline learns the usual shape of the rows from all of their numeric
and categorical columns together: non-finite numbers become missing, missing
numbers are imputed with the median and flagged, numbers are scaled robustly
(median and interquartile range, so sentinel values do not squash the rest),
categories are hashed into a fixed number of slots, and k-means clusters the
resulting vectors. A few extreme rows can take a cluster for themselves, so only
clusters with a fair share of the rows count as usual. A row's score is its distance
to the nearest usual centre: rows far from every usual pattern score high. Training
and scoring are distributed; the centres, k vectors, are the only model state.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, Imputer, RobustScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actiscope.operators.anomalies import CATEGORICAL, NUMERIC, col, column_family


def _numeric_double(c, dtype):
    x = c.cast("double")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
    return x


def learned_anomaly_scores(
    df: DataFrame,
    id_cols: list[str],
    exclude: list[str] = (),
    k: int = 8,
    seed: int = 7,
    least_share: float = 0.02,
) -> DataFrame:
    """``id_cols`` plus ``cluster`` and ``anomaly_score`` for every row of ``df``.

    Features are every numeric and text column not in ``id_cols`` or ``exclude``. A cluster
    is usual when it holds at least ``least_share`` of the rows.
    """
    skip = set(id_cols) | set(exclude)
    numeric = [f for f in df.schema.fields if f.name not in skip and column_family(f.dataType) == NUMERIC]
    text = [f for f in df.schema.fields if f.name not in skip and column_family(f.dataType) == CATEGORICAL]
    prepared = df.select(
        *[col(c) for c in id_cols],
        *[_numeric_double(col(f.name), f.dataType).alias(f"n{i}") for i, f in enumerate(numeric)],
        *[F.concat(F.lit("v:"), col(f.name)).alias(f"c{i}") for i, f in enumerate(text)],
    )
    prepared = prepared.select(
        "*", *[F.col(f"n{i}").isNull().cast("double").alias(f"m{i}") for i in range(len(numeric))]
    )
    num_in = [f"n{i}" for i in range(len(numeric))]
    stages = []
    if num_in:
        stages += [
            Imputer(inputCols=num_in, outputCols=[f"{c}_i" for c in num_in], strategy="median"),
            VectorAssembler(inputCols=[f"{c}_i" for c in num_in], outputCol="_num"),
            RobustScaler(inputCol="_num", outputCol="_num_s", withCentering=True),
        ]
    cat_in = [f"c{i}" for i in range(len(text))]
    if cat_in:
        stages.append(FeatureHasher(inputCols=cat_in, outputCol="_cat", numFeatures=128))
    parts = (["_num_s"] if num_in else []) + [f"m{i}" for i in range(len(numeric))] + (["_cat"] if cat_in else [])
    stages += [
        VectorAssembler(inputCols=parts, outputCol="features", handleInvalid="keep"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30),
    ]
    model = Pipeline(stages=stages).fit(prepared)
    sizes = model.stages[-1].summary.clusterSizes
    usual = [i for i, n in enumerate(sizes) if n >= min(max(sizes), least_share * sum(sizes))]
    centres = [model.stages[-1].clusterCenters()[i] for i in usual]
    scored = model.transform(prepared)
    feats = vector_to_array("features")

    def squared_distance(centre):
        there = F.array(*[F.lit(float(v)) for v in centre])
        return F.aggregate(F.zip_with(feats, there, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)

    sq = F.array_min(F.array(*[squared_distance(c) for c in centres]))
    return scored.select(*[col(c) for c in id_cols], F.col("cluster").cast("int").alias("cluster"), F.sqrt(sq).alias("anomaly_score"))
