"""Removing passages that an earlier document has, located by automata of repeated phrases.

A phrase is confirmed as recurring when it occurs in more than one document. Each batch of
documents gets the phrases that concern it, compiled into one Aho-Corasick automaton, and
all its texts stream through it, so that every occurrence of every phrase is located in a
single reading. Only passages around such places are compared with those of other documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.llm.recurrence import Units, Windows, covered_spans, covered_units, recurring_anchors, shares_of, with_spans
from actiscope.llm.text import Texts, Words, column_pieces, gram_hashes, window_min

#: Words of a phrase, and of a passage long enough to be removed.
PHRASE, PASSAGE = 8, 50


def _windows(words: Words, passage: int) -> Windows:
    return Windows(Units(words.hashes, words.first), min(PHRASE, passage), passage)


def locate_phrases(words: Words, size: int, phrases: np.ndarray) -> np.ndarray:
    """Word numbers at which one of the phrases begins.

    ``phrases`` has one place for each phrase. The automaton reads the words joined by single
    spaces, a byte as one character, so it compares the phrases' text itself.
    """
    data = words.data.tobytes().decode("latin-1")
    spelled = [data[a:b] for a, b in zip(words.starts.tolist(), words.ends.tolist(), strict=True)]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for place in phrases.tolist():
        automaton.add_word(" " + " ".join(spelled[place : place + size]) + " ")
    automaton.make_automaton()
    found = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if last - first < size:
            continue
        ends = np.cumsum(words.ends[first:last] - words.starts[first:last] + 1)  # of each word's closing space
        hits = np.fromiter((end for end, _ in automaton.iter(" " + " ".join(spelled[first:last]) + " ")), np.int64)
        found.append(first + np.searchsorted(ends, hits) - size + 1)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def repeated_passages(documents: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``doc_id, spans``: runs of ``passage``-word windows that a document with a smaller id also has."""
    anchor_shares, window_shares = shares_of(documents)

    def describe(batch: pa.RecordBatch) -> Iterator[tuple]:
        at = 0
        for part in column_pieces(batch["text"]):
            words, anchors = Words(Texts(part)), batch["anchors"].slice(at, len(part))
            windows = _windows(words, passage)
            known = np.unique(anchors.flatten().to_numpy().view(np.uint64))
            places = np.flatnonzero(np.isin(windows.grams, known))
            _, one = np.unique(windows.grams[places], return_index=True)
            hit = np.full(len(windows.grams), np.uint64(2**64 - 1))
            located = locate_phrases(words, windows.gram, places[one])
            hit[located] = windows.grams[located]
            starts, sizes = windows.runs(window_min(hit, passage - windows.gram + 1) == windows.anchors)
            text = np.searchsorted(words.first, starts, "right") - 1
            hashes = gram_hashes(words.hashes, passage).tobytes()
            contents = [hashes[8 * a : 8 * (a + n)] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
            yield at + text, starts - words.first[text], sizes, windows.anchors[starts], contents
            at += len(part)

    def repeated(docs: np.ndarray, starts: np.ndarray, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.frombuffer(b"".join(contents), np.uint64)
        sizes = np.fromiter(map(len, contents), np.int64, len(contents)) // 8
        run = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((docs[run], hashes))
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[order][1:] != hashes[order][:-1]
        first = docs[run[order]][np.flatnonzero(new)][np.cumsum(new) - 1]
        later = np.zeros(len(hashes), bool)
        later[order] = docs[run[order]] > first
        at = np.flatnonzero(later)
        return run[at], at - (np.cumsum(sizes) - sizes)[run[at]], np.ones(len(at), np.int64)

    anchors = recurring_anchors(documents, lambda part: _windows(Words(Texts(part)), passage), anchor_shares)
    return covered_spans(documents, anchors, describe, repeated, window_shares, within=False)


def kept_words(text: Column, spans: Column, passage: int = PASSAGE) -> Column:
    """``n_words, n_removed, kept``: a text's words outside its repeated passages, joined by single spaces."""

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def keep(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, runs in zip(texts.cast(pa.binary()), found, strict=True):
            words = (value.as_py() or b"").split()
            gone = covered_units(runs.as_py(), passage, len(words)) if runs.is_valid else np.zeros(len(words), bool)
            kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["n_words", "n_removed", "kept"]
        )

    return keep(text, spans)


def remove_repeated_passages(documents: DataFrame, passage: int = PASSAGE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the struct column ``passages``: ``n_words``, ``n_removed`` and the ``kept`` text.

    A word goes when it lies in a run of ``passage`` words that also occurs in a document of a
    smaller id; all runs are judged on the texts as given. Documents with a null id or text
    lose nothing. Rows that repeat an id count as one document, so none loses text to another.
    """
    given = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    spans = repeated_passages(given, passage)
    joined = with_spans(documents.drop("passages"), spans, doc_id, text)
    return joined.withColumn("passages", kept_words(F.col(f"`{text}`"), F.col("_spans"), passage)).drop("_spans")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many words repeat passages of earlier ones, and a checksum of the rest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    result = remove_repeated_passages(documents).select("doc_id", "passages.*")
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
