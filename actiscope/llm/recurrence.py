"""Finding windows that occur more than once in a corpus, without a row for each window.

A sequence's units are its bytes or its words. Of every window of units, the short run
("gram") with the least hash is its anchor, so equal windows have equal anchors, and
neighbouring windows mostly share one. The search takes two steps:

1. Only anchors are compared over the whole corpus. Most occur once, and with them all
   of their windows are settled.
2. Windows with a recurring anchor are sent, in runs that share it, to the task of that
   anchor, where all their equals are.

What several texts of one batch have in common is sent once, so that a passage in a
third of all texts does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actiscope.llm.text import column_pieces, gram_hashes, window_min

#: Text for which anchors are compared at a time, and for which windows are. Windows overlap, so
#: their runs take several times the room of the text, and sorting them many times that.
ANCHOR_BYTES, WINDOW_BYTES = 12 << 20, 1 << 20


@dataclass
class Units:
    """The units of several texts: a hash for each, and where each text begins."""

    values: np.ndarray
    first: np.ndarray


@dataclass
class Windows:
    """Anchors of all windows of ``window`` units, from grams of ``gram`` units."""

    units: Units
    gram: int
    window: int

    def __post_init__(self):
        values, first = self.units.values, self.units.first
        self.grams = gram_hashes(values, self.gram)
        self.anchors = window_min(self.grams, self.window - self.gram + 1)
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(values))
        #: Whether a whole window of one text begins here.
        self.whole = left[: len(self.anchors)] >= self.window

    def chosen(self) -> np.ndarray:
        """Places of the grams that are the anchor of at least one window."""
        if not len(self.anchors):
            return np.zeros(0, np.int64)
        reach = self.window - self.gram
        padded = np.full(len(self.anchors) + 2 * reach, np.uint64(2**64 - 1))
        padded[reach : reach + len(self.anchors)][self.whole] = ~self.anchors[self.whole]
        return np.flatnonzero(self.grams == ~window_min(padded, reach + 1))

    def runs(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the runs of wanted windows that share an anchor and lie in one text."""
        wanted = wanted & self.whole
        begins = wanted.copy()
        text = np.searchsorted(self.units.first, np.arange(len(wanted)), "right")
        begins[1:] &= ~(wanted[:-1] & (self.anchors[1:] == self.anchors[:-1]) & (text[1:] == text[:-1]))
        starts = np.flatnonzero(begins)
        last = np.append(starts[1:], len(wanted))
        filled = np.concatenate(([0], np.cumsum(wanted)))
        return starts, filled[last] - filled[starts]


def shares_of(documents: DataFrame) -> tuple[int, int]:
    """Numbers of groups among which to deal out anchors, and runs of windows, that are compared."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-size // ANCHOR_BYTES)), max(least, -(-size // WINDOW_BYTES))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values.view(np.int64)))


def recurring_anchors(documents: DataFrame, windows_of: Callable[[pa.Array], Windows], shares: int) -> DataFrame:
    """``doc_id, anchors``: of each of the documents, the anchors that also occur elsewhere, if any."""
    schema = "share int, told boolean, keys array<long>, docs array<long>"

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at, keys, docs = batch["doc_id"].to_numpy(zero_copy_only=False), 0, [], []
            for part in column_pieces(batch["text"], 1 << 20):
                windows = windows_of(part)
                places = windows.chosen()
                keys.append(windows.grams[places])
                docs.append(ids[at + np.searchsorted(windows.units.first, places, "right") - 1])
                at += len(part)
            if not keys:
                continue
            keys, docs = np.concatenate(keys), np.concatenate(docs)
            order = np.argsort(keys, kind="stable")
            keys, docs = keys[order], docs[order]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            single = new.copy()
            single[:-1] &= new[1:]
            # What recurs here is known to; one entry tells the other batches of it.
            for told, rows in ((False, single), (True, new & ~single), (None, ~single)):
                if rows.any():
                    share = (keys[rows] % np.uint64(shares)).astype(np.int32)
                    by_share = np.argsort(share, kind="stable")
                    names, starts = np.unique(share[by_share], return_index=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names), pa.array([told] * len(names), pa.bool_()), _lists(keys[rows][by_share], starts), _lists(docs[rows][by_share], starts)],
                        ["share", "told", "keys", "docs"],
                    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        flat = lambda rows, c: np.concatenate([x.flatten().to_numpy() for x in rows[c].chunks]) if rows.num_rows else np.zeros(0, np.int64)
        told = table["told"].to_pylist()
        asked, others, known = (table.filter(pa.array([x is v for x in told])) for v in (False, True, None))
        keys, docs = flat(asked, "keys"), flat(asked, "docs")
        values, where, count = np.unique(np.concatenate([keys, flat(others, "keys")]), return_inverse=True, return_counts=True)
        again = count[where[: len(keys)]] > 1
        keys, docs = np.concatenate([keys[again], flat(known, "keys")]), np.concatenate([docs[again], flat(known, "docs")])
        order = np.argsort(docs, kind="stable")
        owners, starts = np.unique(docs[order], return_index=True)
        return pa.table({"doc_id": owners, "keys": _lists(keys[order], starts)})

    sent = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").mapInArrow(choose, schema)
    found = sent.groupBy("share").applyInArrow(compare, "doc_id long, keys array<long>")
    return found.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("anchors"))


def covered_spans(
    documents: DataFrame,
    anchors: DataFrame,
    describe: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]]],
    repeated: Callable[[np.ndarray, np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]],
    shares: int,
    within: bool,
) -> DataFrame:
    """``doc_id, spans``: runs of windows (``version, start, n``) that an earlier equal window makes redundant.

    Earlier is what a document of a smaller id has and, if ``within``, what starts before in the same one.
    Rows that repeat an id and its text are compared once. The version tells different texts of one id apart.

    ``describe`` gives, for a batch of documents with their anchors, the runs to compare:
    row in the batch, start, number of windows, anchor and content. ``repeated`` compares the runs
    of one group, without those whose whole content comes earlier, and
    returns run number, offset and length of the redundant parts.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            for rows, starts, sizes, keys, contents in describe(batch):
                one = _distinct(ids[rows], starts, texts[rows])
                rows, starts, sizes, keys, contents = rows[one], starts[one], sizes[one], keys[one], [contents[i] for i in one.tolist()]
                known = _repeats(ids[rows], starts, contents, within)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((keys % np.uint64(shares)).astype(np.int32)), pa.array(ids[rows]), pa.array(texts[rows]), pa.array(starts.astype(np.int64)),
                        pa.array(sizes.astype(np.int32)), pa.array([None if k else c for k, c in zip(known, contents, strict=True)], pa.binary()),
                    ],
                    ["share", "doc_id", "version", "start", "n", "content"],
                )

    def compare(table: pa.Table) -> pa.Table:
        docs, texts, starts, sizes = (table[c].to_numpy() for c in ("doc_id", "version", "start", "n"))
        settled = table["content"].is_null().to_numpy()
        one = _distinct(docs, starts, texts, ~settled)
        rows = one[~settled[one]]
        contents = table["content"].take(pa.array(rows)).to_pylist()
        known = _repeats(docs[rows], starts[rows], contents, within)
        settled[rows[known]] = True
        fresh = rows[~known]
        run, offset, length = repeated(docs[fresh], starts[fresh], [c for c, k in zip(contents, known, strict=True) if not k])
        run = fresh[run]
        whole = one[settled[one]]
        return pa.table(
            {
                "doc_id": np.concatenate([docs[whole], docs[run]]),
                "version": np.concatenate([texts[whole], texts[run]]),
                "start": np.concatenate([starts[whole], starts[run] + offset]),
                "n": np.concatenate([sizes[whole], length]).astype(np.int32),
            }
        )

    asked = _dealt(documents, "doc_id").join(anchors.select(F.col("doc_id").alias("_doc"), "anchors"), F.col(_KEY) == F.col("_doc"))
    found = asked.select("doc_id", "text", version_of(F.col("text")).alias("version"), "anchors").mapInArrow(
        send, "share int, doc_id long, version long, start long, n int, content binary"
    )
    spans = found.groupBy("share").applyInArrow(compare, "doc_id long, version long, start long, n int")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "n")).alias("spans"))


_KEY = "_key"


def _dealt(documents: DataFrame, doc_id: str) -> DataFrame:
    """Documents with a key that is never null.

    Both joins of the texts go by it alone. Without a filter for null keys on one side, Spark
    sees that they need the same rows in the same places, and shuffles the texts once.
    """
    return documents.withColumn(_KEY, F.coalesce(F.col(f"`{doc_id}`"), F.lit(-(2**63))))


def version_of(text: Column) -> Column:
    """A number that tells the texts of one id apart."""
    return F.xxhash64(text.cast("string"))


def with_spans(documents: DataFrame, spans: DataFrame, doc_id: str, text: str) -> DataFrame:
    """All documents, with the spans of their own text in ``_spans``, or null."""
    spans = spans.select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_all"))
    own = F.filter("_all", lambda span: span["version"] == version_of(F.col(f"`{text}`")))
    joined = _dealt(documents, doc_id).join(spans, F.col(_KEY) == F.col("_doc"), "left")
    return joined.withColumn("_spans", F.when(F.size(own) > 0, own)).drop("_doc", "_all", _KEY)


def _distinct(docs: np.ndarray, starts: np.ndarray, texts: np.ndarray, *prefer: np.ndarray) -> np.ndarray:
    """Numbers of the runs in the order of the corpus, one for each place in a text."""
    order = np.lexsort((*prefer, texts, starts, docs))
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(x[order]) != 0 for x in (docs, starts, texts)], axis=0)
    return order[new]


def _repeats(docs: np.ndarray, starts: np.ndarray, contents: list[bytes], within: bool) -> np.ndarray:
    """Which runs, given in the order of the corpus, repeat the content of an earlier run."""
    first, known = {}, np.zeros(len(docs), bool)
    for i, content in enumerate(contents):
        one = first.setdefault(content, i)
        known[i] = docs[i] != docs[one] or (within and starts[i] != starts[one])
    return known


def covered_units(spans: list[dict] | None, window: int, length: int) -> np.ndarray:
    """Which of a text's units lie in a redundant window."""
    change = np.zeros(length + 1, np.int64)
    for span in spans or ():
        change[span["start"]] += 1
        change[min(length, span["start"] + span["n"] - 1 + window)] -= 1
    return np.cumsum(change[:length]) > 0
