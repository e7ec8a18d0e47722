"""Joins whose strategy depends on a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiscope.sources.tables import checkpoint_root

#: Fallback broadcast budget when the session sets none.
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


def broadcast_budget(spark) -> int:
    """Bytes a broadcast side may hold: the session's auto-broadcast threshold."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_BROADCAST_BYTES))
    digits = "".join(ch for ch in raw if ch.isdigit() or ch == "-")
    try:
        value = int(digits)
    except ValueError:
        return DEFAULT_BROADCAST_BYTES
    unit = raw.strip().lower()
    if unit.endswith(("k", "kb")):
        value *= 1024
    elif unit.endswith(("m", "mb")):
        value *= 1024 * 1024
    elif unit.endswith(("g", "gb")):
        value *= 1024 * 1024 * 1024
    return value


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def filter_join(big: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Semi- or anti-join ``big`` against a derived key set, broadcasting it only when measured small.

    The key set is materialised once; its rows and bytes are counted, and only if it
    fits the session's broadcast budget is it broadcast, so the big side is filtered
    in place without a shuffle. Otherwise both sides are shuffled on the keys (and
    adaptive execution splits skewed partitions).
    """
    keys = materialize(keys.select(*on).distinct())
    size = keys.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in on), F.lit(0))).alias("b"),
    ).first()
    budget = broadcast_budget(big.sparkSession)
    if size["n"] == 0 and how == "left_semi":
        return big.limit(0)
    if budget > 0 and (size["b"] or 0) <= budget:
        return big.join(F.broadcast(keys), on, how)
    return big.join(keys, on, how)


def null_safe_filter_join(big: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Like :func:`filter_join`, with NULL equal to NULL on every key column."""
    keys = materialize(keys.select(*on).distinct())
    size = keys.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in on), F.lit(0))).alias("b"),
    ).first()
    if size["n"] == 0 and how == "left_semi":
        return big.limit(0)
    renamed = keys.select(*[F.col(c).alias(f"_k_{i}") for i, c in enumerate(on)])
    budget = broadcast_budget(big.sparkSession)
    right = F.broadcast(renamed) if budget > 0 and (size["b"] or 0) <= budget else renamed
    cond = None
    for i, c in enumerate(on):
        term = big[c].eqNullSafe(right[f"_k_{i}"])
        cond = term if cond is None else cond & term
    return big.join(right, cond, how)


def anti_join_existing(new: DataFrame, existing: DataFrame, on: list[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``new`` whose keys are not in ``existing``, without shuffling ``existing`` when ``new`` is small.

    The existing keys that also occur in ``new`` are found first by filtering
    ``existing`` against ``new``'s (measured) key set; ``new`` is then anti-joined
    against that overlap, which is never larger than ``new`` itself.
    """
    join = null_safe_filter_join if null_safe else filter_join
    overlap = join(existing.select(*on), new.select(*on), on, "left_semi")
    return join(new, overlap, on, "left_anti")
