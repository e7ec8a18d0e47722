"""Removing repeated byte strings with sorted suffixes.

Text that may repeat is cut into runs that share an anchor, and every task sorts the
suffixes of its runs by bucket-pointer refinement: suffixes are first put in buckets by
their leading bytes; a bucket is then refined by sorting its suffixes on the bucket
numbers at a later offset, which at once doubles the length that is known to be equal.
The refined numbers serve the next round, until a bucket holds equal strings only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.llm.recurrence import Units, Windows, covered_spans, covered_units, recurring_anchors, shares_of, with_spans
from actiscope.llm.text import Texts, byte_values, column_pieces

#: Bytes of an anchor, and of a string long enough to be removed.
ANCHOR, STRING = 20, 100


def _windows(texts: Texts, length: int) -> Windows:
    return Windows(Units(byte_values(texts.data), texts.offsets), min(ANCHOR, length), length)


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each start, equal exactly where ``data[start:start + length]`` is equal.

    Every string must lie within ``data``.
    """
    known, steps = min(8, length), []
    while known + sum(steps) < length:
        steps.append(min(known + sum(steps), length - known - sum(steps)))
    # From the last round back: a round must refine only the suffixes that later ones read.
    wanted, rounds = np.zeros(len(data), bool), []
    wanted[starts] = True
    for step in reversed(steps):
        rounds.append((step, np.flatnonzero(wanted)))
        wanted[step:] |= wanted[:-step].copy()
    places = np.flatnonzero(wanted)

    leading, padded = np.zeros(len(places), np.uint64), np.append(data, np.zeros(8, np.uint8))
    for i in range(known):
        leading = (leading << np.uint64(8)) | padded[places + i]
    bucket = np.zeros(len(data), np.int64)
    bucket[places] = np.unique(leading, return_inverse=True)[1]
    del leading, padded
    for step, places in reversed(rounds):
        # Only buckets of several suffixes can still be parted; the others keep their number.
        size = np.bincount(bucket[places], minlength=int(bucket.max()) + 1)
        open_ = places[size[bucket[places]] > 1]
        pair = bucket[open_] * (len(size) + 1) + bucket[open_ + step]
        bucket[open_] = np.unique(pair, return_inverse=True)[1] + len(size)
        bucket = _dense(bucket)
    return bucket[starts]


def _dense(numbers: np.ndarray) -> np.ndarray:
    """The same numbers without gaps, in the same order."""
    used = np.zeros(int(numbers.max()) + 1 if len(numbers) else 0, bool)
    used[numbers] = True
    return (np.cumsum(used) - 1)[numbers]


def repeated_strings(documents: DataFrame, length: int = STRING) -> DataFrame:
    """``doc_id, spans``: starts of ``length``-byte strings that also start earlier in the corpus."""
    anchor_shares, window_shares = shares_of(documents)

    def describe(batch: pa.RecordBatch) -> Iterator[tuple]:
        at = 0
        for part in column_pieces(batch["text"], 1 << 20):
            texts, anchors = Texts(part), batch["anchors"].slice(at, len(part))
            windows = _windows(texts, length)
            known = np.unique(anchors.flatten().to_numpy().view(np.uint64))
            places = np.minimum(np.searchsorted(known, windows.anchors), len(known) - 1)
            starts, sizes = windows.runs(known[places] == windows.anchors)
            text = np.searchsorted(texts.offsets, starts, "right") - 1
            data = texts.data.tobytes()
            contents = [data[a : a + n + length - 1] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
            yield at + text, starts - texts.offsets[text], sizes, windows.anchors[starts], contents
            at += len(part)

    def repeated(docs: np.ndarray, starts: np.ndarray, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, contents), np.int64, len(contents)) - length + 1
        if not len(sizes):
            return (np.zeros(0, np.int64),) * 3
        run = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begins = np.cumsum(sizes + length - 1) - (sizes + length - 1)
        same = equal_strings(np.frombuffer(b"".join(contents), np.uint8), begins[run] + offset, length)
        order = np.lexsort((starts[run] + offset, docs[run], same))
        new = np.ones(len(run), bool)
        new[1:] = same[order[1:]] != same[order[:-1]]
        # Different texts of one id may have a string at the same place; then none is earlier.
        first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = np.zeros(len(run), bool)
        later[order] = (docs[run[order]] != docs[run[first]]) | ((starts[run] + offset)[order] != (starts[run] + offset)[first])
        # Neighbouring redundant windows of a run are told as one.
        begin = later.copy()
        begin[1:] &= ~(later[:-1] & (run[1:] == run[:-1]))
        end = later.copy()
        end[:-1] &= ~(later[1:] & (run[1:] == run[:-1]))
        first, last = np.flatnonzero(begin), np.flatnonzero(end)
        return run[first], offset[first], last - first + 1

    anchors = recurring_anchors(documents, lambda part: _windows(Texts(part), length), anchor_shares)
    return covered_spans(documents, anchors, describe, repeated, window_shares, within=True)


def kept_bytes(text: Column, spans: Column, length: int = STRING) -> Column:
    """``n_bytes, n_removed, n_spans, kept``: a text's bytes outside its repeated strings."""

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def keep(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, runs in zip(texts.cast(pa.binary()), found, strict=True):
            data = value.as_py() or b""
            if not runs.is_valid:
                out.append((len(data), 0, 0, data))
                continue
            gone = covered_units(runs.as_py(), length, len(data))
            begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), int(gone.sum()), begins, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        kinds = dict(n_bytes=pa.int64(), n_removed=pa.int64(), n_spans=pa.int64(), kept=pa.binary())
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))

    return keep(text, spans)


def remove_repeated_strings(documents: DataFrame, length: int = STRING, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the struct column ``strings``: ``n_bytes, n_removed, n_spans`` and the ``kept`` bytes.

    A byte goes when a string of ``length`` bytes that covers it also starts earlier: in a
    document of a smaller id, or before in the same one. Strings are judged on the texts as
    given and do not cross documents. What is kept may end within a character, so it is
    binary. Documents with a null id or text lose nothing, and a repeated row is not earlier
    than its equals: all keep the same bytes.
    """
    given = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    spans = repeated_strings(given, length)
    joined = with_spans(documents.drop("strings"), spans, doc_id, text)
    return joined.withColumn("strings", kept_bytes(F.col(f"`{text}`"), F.col("_spans"), length)).drop("_spans")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many bytes repeat earlier strings, and a checksum of the rest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    result = remove_repeated_strings(documents).select("doc_id", "strings.*")
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
