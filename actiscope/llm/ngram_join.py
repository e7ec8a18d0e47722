"""Linking texts whose word n-grams overlap, with a join that treats small and large sets differently.

A text is the set of its n-grams, and two texts link when the sets' Jaccard similarity
reaches a threshold. Candidates are found without comparing pairs:

* Of a small set, all subsets are enumerated that a linked partner can share; two small
  sets link only if they have such a subset in common.
* A large set has too many subsets. Its n-grams are split by hash into more slices than a
  linked partner can differ in, and each slice is an entry of an inverted list. Linked
  sets meet in a list, while a passage that many texts share fills no slice by itself.

The size that parts small from large is where enumerating begins to cost more than the
slices and the comparison that these need. Sets that meet anywhere form a cluster;
within it, exact comparisons decide. Equal sets are treated as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.llm.components import connected_components
from actiscope.llm.tables import stored
from actiscope.llm.text import Texts, Words, column_pieces, mix, ragged

#: Size ratio within which large sets are cut into equally many slices.
RATIO = 1.25
#: Slices beyond those in which linked sets can differ, so that one in common is hardly ever empty.
SPARE = 3
#: N-grams that one task compares at a time; larger clusters are dealt out in pairs of blocks.
BLOCK = 3_000_000
#: Ranges of a set's sketch. Each range in which two sketches differ takes an element that only one
#: set has, so small linked sets can differ in few. Sets that fill ``MANY`` ranges or more must also
#: agree in the share ``AGREE``: linked ones do in four fifths on average, and in so few by a chance
#: below one in 10**12, which is less than that of two shingles having the same hash.
SKETCH, MANY, AGREE = 64, 48, 0.3


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, as sorted 48-bit numbers, and where each set begins.

    A-Z count as a-z. A text with fewer words has one shingle, all its words; a text without
    words, or null, has none.
    """
    words = Words(Texts(texts), lower=True)
    starts, hashes = words.grams(size)
    owner = np.searchsorted(words.first, starts, "right") - 1
    for few in range(1, size):
        short = np.flatnonzero(words.counts == few)
        begins, grams = words.grams(few)
        hashes = np.append(hashes, grams[np.searchsorted(begins, words.first[short])] if len(short) else grams[:0])
        owner = np.append(owner, short)
    # Sorting number and shingle in one integer is many times faster than sorting by two keys.
    key = np.unique((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.searchsorted(key, np.arange(len(words.counts) + 1, dtype=np.uint64) << np.uint64(48))
    return key & np.uint64((1 << 48) - 1), first


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return total[first[1:]] - total[first[:-1]]


class Signatures:
    """What two sets of at least ``percent`` similarity must have in common."""

    def __init__(self, percent: int):
        self.percent = percent
        if not 0 < percent < 100:  # equal sets are one from the start, so at 100 there is nothing to join
            raise ValueError("percent must lie between 0 and 100, both excluded")
        size = 2
        # Eight bytes for each entry, and twice the text of a set that is to be compared.
        while 8 * self.subsets(size) <= 8 * self.slices(self.kind(size)) + 2 * 6 * size:
            size += 1
        self.boundary = size

    def missing(self, size: int) -> int:
        """How many of its elements a set can lack in a linked partner."""
        return size * (100 - self.percent) // 100

    def subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self.missing(size) + 1))

    @staticmethod
    def kind(size: int | np.ndarray) -> int | np.ndarray:
        """Number of the size class."""
        return np.floor(np.log(np.maximum(1, size)) / log(RATIO)).astype(np.int64)

    def slices(self, kind: int | np.ndarray) -> int | np.ndarray:
        """Slices for a size class: linked sets of it differ in fewer by ``SPARE``."""
        largest = np.ceil(RATIO ** (np.asarray(kind) + 1.0))
        odd = (100 - self.percent) / self.percent
        return (largest * odd / (1 + odd / 2)).astype(np.int64) + SPARE

    def of(self, elements: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All signatures and the number of the set that each belongs to."""
        sizes, spread = np.diff(first), mix(elements)
        owners, found = [], []
        for i in np.flatnonzero((sizes < self.boundary) & (sizes * 100 >= self.percent * (100 // (100 - self.percent)))):
            part = [int(x) for x in spread[first[i] : first[i + 1]]]
            total = sum(part)
            for k in range(self.missing(len(part)) + 1):
                for out in combinations(part, k):
                    found.append((total - sum(out)) % 2**64)
                    owners.append(i)
        out = [(np.array(owners, np.int64), mix(np.array(found, np.uint64)))]
        large = np.flatnonzero(sizes * 100 >= self.percent * self.boundary)
        own, above = self.kind(sizes[large]), self.kind(sizes[large] * 100 // self.percent)
        for sets, kinds in ((large, own), (large[above > own], above[above > own])):
            out.append(self._slices(spread, elements, first, sets, kinds))
        return np.concatenate([x[1] for x in out]), np.concatenate([x[0] for x in out])

    def _slices(self, spread, elements, first, sets, kinds) -> tuple[np.ndarray, np.ndarray]:
        if not len(sets):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        sizes, slices = np.diff(first)[sets], self.slices(kinds)
        rows, number = ragged(first[sets], sizes), np.repeat(np.arange(len(sets)), sizes)
        # A set is sorted, so each slice is a run of its elements.
        place = ((elements[rows] >> np.uint64(16)) * slices[number].astype(np.uint64)) >> np.uint64(32)
        new = np.flatnonzero((np.diff(place) != 0) | (np.diff(number) != 0)) + 1
        begins = np.concatenate(([0], new))
        label = lambda kind, place: mix((kind.astype(np.uint64) << np.uint64(40)) + place + np.uint64(1))
        which = number[begins]
        keys = mix(np.add.reduceat(spread[rows], begins) ^ label(kinds[which], place[begins]))
        owners = sets[which]
        # Where so many slices are empty that all common ones may be, empty ones are entries too.
        for i in np.flatnonzero(slices - np.bincount(which, minlength=len(sets)) >= SPARE):
            empty = np.setdiff1d(np.arange(slices[i], dtype=np.uint64), place[begins][which == i])
            keys = np.append(keys, mix(label(np.full(len(empty), kinds[i]), empty)))
            owners = np.append(owners, np.full(len(empty), sets[i]))
        return owners, keys


def sketches(elements: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each sorted set, one byte of the least element in each of 64 equal ranges; 0 where there is none."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = owner * SKETCH + (elements >> np.uint64(42)).astype(np.int64)
    begins = np.flatnonzero(np.diff(place, prepend=-1))
    out = np.zeros((len(first) - 1) * SKETCH, np.uint8)
    out[place[begins]] = mix(elements[begins]) % np.uint64(255) + np.uint64(1)
    data = out.tobytes()
    return [data[i : i + SKETCH] for i in range(0, len(data), SKETCH)]


def _alike(one: np.ndarray, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches leave it open that sets are linked; ``sizes`` are those of both sets added up."""
    filled, differ = ((one | others) > 0).sum(1), (one != others).sum(1)
    few = differ * (100 + percent) <= (100 - percent) * sizes
    return few & ((filled < MANY) | (filled - differ >= AGREE * filled))


def _meetings(entries: DataFrame, known: DataFrame, tasks: int, percent: int) -> DataFrame:
    """``a, b``: links that connect all sets which share a key and whose sketches do not rule each other out.

    Each key's sets become stars, not pairs.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["keys"]
            keys = lists.flatten().to_numpy().view(np.uint64)
            docs = np.repeat(batch["doc_id"].to_numpy(), np.diff(lists.offsets.to_numpy()))
            share = (keys % np.uint64(tasks)).astype(np.int32)
            order = np.argsort(share, kind="stable")
            names, starts = np.unique(share[order], return_index=True)
            cut = pa.array(np.append(starts, len(keys)).astype(np.int32))
            listed = [pa.ListArray.from_arrays(cut, pa.array(x[order])) for x in (keys.view(np.int64), docs)]
            yield pa.RecordBatch.from_arrays([pa.array(names), *listed], ["share", "keys", "docs"])

    def shared(table: pa.Table) -> pa.Table:
        keys, docs = (np.concatenate([x.flatten().to_numpy() for x in table[c].chunks]) for c in ("keys", "docs"))
        _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = count[where] > 1
        return pa.table({"key": keys[again], "doc_id": docs[again]})

    def connect(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("key", "ascending"), ("doc_id", "ascending")])
        keys, docs, held = (table[c].to_numpy() for c in ("key", "doc_id", "n"))
        marks = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        begins = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
        sizes = np.diff(np.append(begins, len(keys)))
        two = begins[sizes == 2]
        two = two[_alike(marks[two], marks[two + 1], held[two] + held[two + 1], percent)]
        edges = [np.stack([docs[two + 1], docs[two]])]
        for begin, size in zip(begins[sizes > 2], sizes[sizes > 2], strict=True):
            # Grow one star after another: what is like a member joins, until nothing is left to ask.
            left = np.arange(begin, begin + size)
            while len(left) > 1:
                asking, left = [left[0]], left[1:]
                centre = docs[asking[0]]
                while asking and len(left):
                    one = asking.pop()
                    near = _alike(marks[one], marks[left], held[one] + held[left], percent)
                    edges.append(np.stack([docs[left[near]], np.full(near.sum(), centre)]))
                    asking.extend(left[near])
                    left = left[~near]
        a, b = np.unique(np.concatenate(edges, axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    sent = entries.select("doc_id", "keys").mapInArrow(send, "share int, keys array<long>, docs array<long>")
    pairs = sent.groupBy("share").applyInArrow(shared, "key long, doc_id long").join(known, "doc_id")
    task = F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task")
    return pairs.select(task, "key", "doc_id", "n", "sketch").groupBy("task").applyInArrow(connect, "a long, b long").distinct()


def link_sets(elements: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each of several sets, the least number of a set that it is connected to by links.

    A link needs one common element among a set's few rarest, so edited copies that are too
    far from all others drop out at once. Every pair that is left and not yet connected is
    compared, one set with all others at a time.
    """
    sizes, n = np.diff(first), len(first) - 1
    root = np.arange(n)
    known, ids, uses = np.unique(elements, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.lexsort((ids, uses[ids], owner))
    rank = np.arange(len(ids)) - first[owner]
    rare = order[rank < (sizes * (100 - percent) // 100 + 1)[owner]]
    shared = np.bincount(ids[rare], minlength=len(known))
    alive = np.unique(owner[rare[shared[ids[rare]] > 1]])
    common = np.bincount(owner, uses[ids], n) / np.maximum(1, sizes)
    alive = alive[np.argsort(-common[alive], kind="stable")]  # the likeliest origin of copies comes first
    mask = np.zeros(len(known), bool)
    done = np.zeros(n, bool)
    first_pass = True
    while len(alive) > 1:
        roots, count = np.unique(root[alive], return_counts=True)
        if len(roots) == 1:
            break
        # Each pair not connected has a side outside the largest part: comparing those suffices.
        outside = alive[~done[alive] & ((root[alive] != roots[count.argmax()]) | first_pass)]
        first_pass = False
        if not len(outside):
            break
        one = outside[0]
        done[one] = True
        others = alive[(root[alive] != root[one]) & (100 * np.minimum(sizes[alive], sizes[one]) >= percent * np.maximum(sizes[alive], sizes[one]))]
        if not len(others):
            continue
        mine = ids[first[one] : first[one + 1]]
        mask[mine] = True
        begins = np.cumsum(sizes[others]) - sizes[others]
        both = np.add.reduceat(mask[ids[ragged(first[others], sizes[others])]], begins, dtype=np.int64)
        mask[mine] = False
        near = others[100 * both >= percent * (sizes[others] + sizes[one] - both)]
        if len(near):
            joined = np.isin(root, np.append(root[near], root[one]))
            root[joined] = root[joined].min()
    return root


def link_texts(documents: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: texts of at least ``percent`` similarity, joined by links.

    The component is the smallest id that a text reaches over links, its own included.
    Texts without words link with nothing. Rows with a null id keep their size and get a
    null component; texts under one repeated id count as linked.
    """
    spark, signatures = documents.sparkSession, Signatures(percent)
    texts = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in column_pieces(batch["text"]):
                elements, first = shingle_sets(part, words)
                keys, owners = signatures.of(elements, first)
                order = np.argsort(owners, kind="stable")
                offsets = np.searchsorted(owners[order], np.arange(len(part) + 1)).astype(np.int32)
                sizes = np.diff(first)
                print_ = mix(_sums(mix(elements), first) ^ mix(sizes.astype(np.uint64)))
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order].view(np.int64)))
                ids = batch["doc_id"].slice(at, len(part))
                at += len(part)
                cells = [ids, pa.array(sizes), pa.array(print_.view(np.int64)), pa.array(sketches(elements, first), pa.binary()), lists]
                yield pa.RecordBatch.from_arrays(cells, ["doc_id", "n", "same", "sketch", "keys"])

    signed = stored(texts.mapInArrow(sign, "doc_id long, n long, same long, sketch binary, keys array<long>"), "signatures")
    filled = signed.where("n > 0 AND doc_id IS NOT NULL")
    # One row stands for all texts with the same set.
    stands = filled.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.max("sketch").alias("sketch"))
    stands = stored(stands, "sets")
    entries = filled.select("same", "doc_id", "keys").join(stands.select("same", "doc_id"), ["same", "doc_id"], "left_semi")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(signed.agg(F.sum("n")).first()[0] or 0) // BLOCK)
    met = _meetings(entries, stands.select("doc_id", "n", "sketch"), tasks, percent)
    clusters = connected_components(met)

    members = stands.join(clusters, stands["doc_id"] == clusters["node"]).select("doc_id", "n", F.col("component").alias("cluster"))
    weights = members.groupBy("cluster").agg(F.sum("n").alias("size"))
    total = weights.agg(F.sum("size"), F.max("size")).first()
    shares = max(1, ceil((total[0] or 0) / BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions")))
    members = members.join(weights, "cluster").select(
        "doc_id", "cluster", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")
    )
    # A cluster beyond one block is dealt out in blocks, and every two blocks are compared somewhere.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, block), F.greatest(x, block)))
    visits = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("cluster"), F.lit(shares)))).otherwise(
        F.transform(others, lambda x: F.xxhash64("cluster", x))
    )
    compared = texts.join(members.dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "cluster", "text", F.explode(visits).alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        ids, cluster = table["doc_id"].to_numpy(), table["cluster"].to_numpy()
        parts = [shingle_sets(part, words) for chunk in table["text"].chunks for part in column_pieces(chunk)]
        elements, first = np.concatenate([p[0] for p in parts]), np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))))
        root = np.empty_like(ids)
        edges = np.concatenate(([0], np.flatnonzero(np.diff(cluster)) + 1, [len(ids)]))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            root[a:b] = ids[a + link_sets(elements[first[a] : first[b]], first[a : b + 1] - first[a], percent)]
        return pa.table({"a": ids, "b": root})

    links = compared.groupBy("task").applyInArrow(compare, "a long, b long")
    if (total[1] or 0) > BLOCK:  # a text was compared in several places
        links = connected_components(links).select(F.col("node").alias("a"), F.col("component").alias("b"))
    links = links.where("a > b").groupBy("a").agg(F.min("b").alias("b"))
    reached = stands.join(links, stands["doc_id"] == F.col("a"), "left").select("same", F.coalesce("b", "doc_id").alias("reached"))
    return signed.join(reached, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "doc_id")).alias("component_id")
    )


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return link_texts(documents, words=3, percent=90)
