"""Finding benchmark items in training texts, edited copies included.

Short runs of words of an item serve as seeds, rare ones only: how rare follows from
how often the corpus uses their words. Where a text holds enough of an item's seeds
near one diagonal, both are aligned word by word with the Smith-Waterman recurrence,
and the alignment's score says how much of the item the text gives away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.llm.text import Lookup, Texts, Words, column_pieces

#: Words in a seed, and the chance at any one place beyond which a seed is too common to be one.
SEED, COMMON = 3, 1e-6
#: Least score of a leak: 1 for a full copy. An added word costs its share, a changed or missing one twice that.
LEAK = 0.6
#: Words of benchmark items that are sent to the tasks at a time (16 MB of hashes).
SENT_WORDS = 2_000_000

_FOUND = "array<struct<item_id:bigint,score:double,start:int,end:int>>"


def _letters(column: pa.Array) -> Words:
    return Words(Texts(column), lower=True, letters=True)


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and the end of its part of ``text``.

    Equal words count 1, different ones and gaps -1.
    """
    places = np.arange(len(text))
    row, best, end = np.zeros(len(text), np.int64), 0, 0
    for word in item:
        before = np.concatenate(([0], row[:-1]))
        row = np.maximum(np.maximum(before + np.where(text == word, 1, -1), row - 1), 0)
        row = np.maximum.accumulate(row + places) - places  # gaps along the text
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at + 1
    return best, end


@dataclass
class Seeds:
    """Benchmark items as word hashes, with the places of their rare seeds."""

    ids: np.ndarray
    words: list[np.ndarray]
    keys: Lookup
    first: np.ndarray  # places of seed i: first[i]:first[i + 1]
    item: np.ndarray
    place: np.ndarray
    needed: np.ndarray
    spare: np.ndarray  # points that a leak of the item may lack

    @classmethod
    def of(cls, ids: np.ndarray, words: Words, chances: dict[int, float], seed: int = SEED, least: float = LEAK) -> Seeds:
        sequences = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        chance = np.array([chances.get(int(h), 0.0) for h in words.hashes])
        starts, hashes = words.grams(seed)
        item = np.searchsorted(words.first, starts, "right") - 1
        common = np.prod([chance[starts + i] for i in range(seed)], axis=0) > COMMON if len(starts) else np.zeros(0, bool)
        # An item of common words alone keeps all its seeds.
        common &= np.bincount(item, ~common, len(sequences))[item] > 0
        item, place, hashes = item[~common], (starts - words.first[item])[~common], hashes[~common]
        keys = Lookup(hashes)
        number = np.searchsorted(keys.keys, hashes)
        order = np.argsort(number, kind="stable")
        # For each point lost, an added word breaks most seeds: all that span its place. A changed
        # or missing word breaks one more, but costs two points.
        sizes = np.array([len(s) for s in sequences], np.int64)
        spare = sizes - np.ceil(least * sizes).astype(np.int64)
        needed = np.maximum(1, np.bincount(item, minlength=len(sequences)) - max(1, seed - 1) * spare)
        return cls(ids, sequences, keys, np.searchsorted(number[order], np.arange(len(keys.keys) + 1)), item[order], place[order], needed, spare)

    def find(self, words: Words, least: float = LEAK) -> list[list[tuple[int, float, int, int]]]:
        """For each text its leaks: item, score, and the first and last word (exclusive)."""
        out: list[list] = [[] for _ in words.counts]
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        starts, hashes = words.grams(SEED)
        at, key = self.keys.find(hashes)
        if not len(at):
            return out
        uses = self.first[key + 1] - self.first[key]
        rows = np.repeat(self.first[key], uses) + np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
        begin = np.repeat(starts[at], uses)
        text, item, diagonal = np.searchsorted(words.first, begin, "right") - 1, self.item[rows], begin - self.place[rows]
        order = np.lexsort((diagonal, item, text))
        text, item, diagonal, begin = text[order], item[order], diagonal[order], begin[order]
        sizes = np.array([len(s) for s in self.words])
        # Hits of one item on nearby diagonals form one candidate: a leak can't stray further, as each step costs a point.
        cut = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(diagonal) > self.spare[item[1:]])) + 1
        for a, b in zip(np.append(0, cut), np.append(cut, len(text)), strict=True):
            t, i = int(text[a]), int(item[a])
            if len(np.unique(begin[a:b])) < self.needed[i]:
                continue
            reach, low, high = self.spare[i], words.first[t], words.first[t + 1]
            rest = [(max(low, diagonal[a] - reach), min(high, diagonal[b - 1] + sizes[i] + reach))]
            while rest:
                left, right = rest.pop()
                window = words.hashes[left:right]
                # No alignment scores more than the item's words that are there at all.
                if np.isin(self.words[i], window).sum() < least * sizes[i]:
                    continue
                score, end = align(self.words[i], window)
                if score >= least * sizes[i]:
                    _, back = align(self.words[i][::-1], window[:end][::-1])
                    start, end = int(left + end - back), int(left + end)
                    found.setdefault((t, i), []).append((start - int(low), end - int(low), score))
                    rest += [(left, start), (end, right)]
        for (t, i), passages in found.items():
            out[t] += [(int(self.ids[i]), score / int(sizes[i]), start, end) for start, end, score in _apart(passages)]
        return out


def _apart(passages: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of passages ``start, end, score`` that overlap, as nearby candidates may give, the best."""
    kept: list[tuple[int, int, int]] = []
    for passage in sorted(passages):
        if not kept or passage[0] >= kept[-1][1]:
            kept.append(passage)
        elif passage[2] > kept[-1][2]:
            kept[-1] = passage
    return kept


def _word_chances(documents: DataFrame, text: str, keys: np.ndarray) -> dict[int, float]:
    """How often each of the given words is met in the corpus, as a share of all its words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Lookup(keys), 0
        uses = np.zeros(len(known.keys), np.int64)
        for batch in batches:
            for part in column_pieces(batch["text"]):
                hashes = _letters(part).hashes
                uses += np.bincount(known.find(hashes)[1], minlength=len(uses))
                total += len(hashes)
        met = np.flatnonzero(uses)
        cells = [np.append(known.keys[met].view(np.int64), 0), np.append(uses[met], total), np.append(np.zeros(len(met), bool), True)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in cells], ["word", "n", "all"])

    counted = documents.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word long, n long, all boolean")
    rows = counted.groupBy("word", "all").agg(F.sum("n").alias("n")).collect()  # a row for each key at most
    total = max(1, sum(r["n"] for r in rows if r["all"]))
    return {r["word"] & 0xFFFFFFFFFFFFFFFF: r["n"] / total for r in rows if not r["all"]}


def _finder(seeds: Seeds, least: float) -> Callable[[Column], Column]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(_FOUND)
    def find(column: pa.Array) -> pa.Array:
        rows = [leaks for part in column_pieces(column) for leaks in seeds.find(_letters(part), least)]
        return pa.array([[dict(zip(("item_id", "score", "start", "end"), leak, strict=True)) for leak in leaks] for leaks in rows], kind)

    return find


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", least: float = LEAK) -> Column:
    """For each text of ``documents``, its leaks as an array of ``item_id, score, start, end`` (in words).

    ``benchmark`` has ``item_id`` and ``text``; items without words, and null texts, match
    nothing. Words are compared without case and punctuation. A large benchmark is sent to
    the tasks in parts of bounded size, and each part looks at every text.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.size(F.split("text", r"[^\p{L}]+")))).first()[0] or 0
    parts = -(-size // SENT_WORDS)
    found = [F.array().cast(_FOUND)]
    for part in range(parts):
        share = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().toArrow()
        share = share.combine_chunks().sort_by([("item_id", "ascending"), ("text", "ascending")])
        if not share.num_rows:
            continue
        words = _letters(share["text"].combine_chunks())
        seeds = Seeds.of(share["item_id"].to_numpy(), words, _word_chances(documents, text, words.hashes), least=least)
        found.append(_finder(seeds, least)(F.col(f"`{text}`")))
    return F.concat(*found) if len(found) > 1 else found[0]


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that gives away a benchmark item, with its alignment score."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return documents.select("doc_id", F.inline(benchmark_leaks(documents, benchmark)))
