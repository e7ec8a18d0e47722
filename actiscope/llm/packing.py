"""Packing of texts into training sequences along a space-filling curve.

A sequence should hold texts that resemble each other. Each text's tokens are counted
in a hashed vector, which a fixed random projection turns into a point in a cube. The
Hilbert curve runs through the cube so that points next to each other on the curve are
close in the cube. The texts are sorted along the curve, and each share of it is cut
into full sequences; only the last one of a share can be short.
"""

from __future__ import annotations

import os
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.llm.tables import stored
from actiscope.llm.text import Texts, column_pieces, ragged

#: Components of the hashed vector, dimensions of the cube, and bits for each dimension.
HASHED, DIMENSIONS, BITS = 512, 3, 20
#: Distinct words whose tokens a task remembers at a time.
REMEMBERED = 1 << 20
#: Words that the tokenizer gets at a time, and the signs of which one stands between them.
ENCODED_TOGETHER = 1 << 8
SIGNS = "^~|`"
#: Letters of plain words, which any normalizer that lowers or composes letters leaves as they are.
LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(f"[{LETTERS}]+")

_tokenizers: dict[str, "WordTokenizer"] = {}


class WordTokenizer:
    """Token ids of many texts at once, for tokenizers that drop white space.

    Such a tokenizer treats each word by itself, so a word is encoded once and looked up
    afterwards. Where it also parts letters from the punctuation behind them, these count as
    two words, as far fewer then differ.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Where the tokenizer puts A-Z in lower case anyway, words that differ in it are one.
        upper, normalizer = string.ascii_uppercase, self.tokenizer.normalizer
        self.one_case = normalizer is not None and normalizer.normalize_str(upper) == upper.lower()
        signs = ((sign, self._ids(self.tokenizer, [sign])[0]) for sign in SIGNS)
        self.sign, self.sign_id = next(((sign, ids[0]) for sign, ids in signs if len(ids) == 1), ("", -1))
        self.plain = self._for_plain_words(path)
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        marks = "".join(mark for mark in string.punctuation if mark not in special and self._parts(mark))
        #: For each byte, 1 if it is a letter, 2 if a mark that letters end before, else 0.
        self.kinds = bytes((chr(i) in string.ascii_letters) + 2 * (chr(i) in marks) for i in range(256))
        self._forget()

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of a text, piece by piece."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return [text] if cutter is None else [piece for piece, _ in cutter.pre_tokenize_str(text)]

    def _parts(self, mark: str) -> bool:
        """Whether letters end before this mark, whatever follows it."""
        texts = [("a", mark + after) for after in ["", *string.ascii_lowercase, *string.digits, *string.punctuation]]
        return self._pieces(" ".join(a + b for a, b in texts)) == self._pieces(" ".join(f"{a} {b}" for a, b in texts))

    def _for_plain_words(self, path: str):
        """The tokenizer without its rules for signs, digits and accents, if words of letters need none of them."""
        from tokenizers import Tokenizer, pre_tokenizers

        pairs = " ".join([LETTERS, *(a + b for a in LETTERS for b in LETTERS)])
        at_spaces = pre_tokenizers.WhitespaceSplit()
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        for cutter in (at_spaces, pre_tokenizers.Sequence([at_spaces, as_bytes])):
            if [piece for piece, _ in cutter.pre_tokenize_str(pairs)] == self._pieces(pairs):
                plain = Tokenizer.from_file(path)
                plain.normalizer, plain.pre_tokenizer = None, cutter
                if self._ids(plain, [self.sign]) == [[self.sign_id]]:
                    return plain
        return self.tokenizer

    def _forget(self) -> None:
        self.number: defaultdict[bytes, int] = defaultdict(count().__next__)  # numbers new words as they come
        self.ids, self.starts, self.sizes, self.used = np.zeros(1 << 16, self.dtype), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each has.

        One text of all words, with a sign between them, is encoded much faster than each by
        itself. If a word holds the sign too, the signs don't add up, and the words are encoded singly.
        """
        if self.sign:
            ids = np.array(self._ids(tokenizer, [f" {self.sign} ".join(words)])[0], self.dtype)
            ends = np.append(np.flatnonzero(ids == self.sign_id), len(ids))
            if len(ends) == len(words):
                return ids[ids != self.sign_id], np.diff(ends, prepend=-1) - 1
        found = self._ids(tokenizer, words)
        return np.array([i for ids in found for i in ids], self.dtype), np.array([len(ids) for ids in found])

    def _learn(self, first: int, words: list[bytes]) -> None:
        """Store the ids of the words numbered last, from ``first`` on."""
        while len(self.number) > len(self.sizes):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = np.array([_PLAIN.fullmatch(text) is not None for text in texts])
        for tokenizer, places in ((self.plain, np.flatnonzero(plain)), (self.tokenizer, np.flatnonzero(~plain))):
            for at in range(0, len(places), ENCODED_TOGETHER):
                some = places[at : at + ENCODED_TOGETHER]
                ids, sizes = self._encode_words(tokenizer, [texts[i] for i in some.tolist()])
                while self.used + len(ids) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
                self.ids[self.used : self.used + len(ids)] = ids
                self.starts[first + some], self.sizes[first + some] = self.used + np.cumsum(sizes) - sizes, sizes
                self.used += len(ids)

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of all texts, and after how many of them each text ends."""
        read = Texts(texts)
        data = read.data.tobytes()
        data = data.lower() if self.one_case else data
        kinds = np.frombuffer(data.translate(self.kinds), np.uint8)
        # A text may begin with a mark after one that ends with a letter; a space before it does no harm.
        parted = np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1
        offsets = read.offsets + np.searchsorted(parted, read.offsets)
        spaced = pa.LargeStringArray.from_buffers(len(read), pa.py_buffer(offsets), pa.py_buffer(np.insert(np.frombuffer(data, np.uint8), parted, 32)))
        split = pc.ascii_split_whitespace(spaced)
        return split.flatten().dictionary_encode(), split.offsets.to_numpy()[1:] - split.offsets[0].as_py()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and how many each has."""
        if len(self.number) > REMEMBERED:
            self._forget()
        words, ends = self._words(texts)
        distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        known = len(self.number)
        which = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        if new := len(self.number) - known:
            self._learn(known, list(islice(reversed(self.number), new))[::-1])
        which = which[words.indices.to_numpy()]
        sizes = self.sizes[which]
        total = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[ragged(self.starts[which], sizes)], np.diff(total[ends], prepend=0)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole numbers below ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns and mirrorings of the curve's parts, from the coarsest on
        below = level - 1
        for i in range(n):
            high = (x[i] & level) != 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swapped)
            x[i] ^= swapped
        level >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where((x[n - 1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_positions(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each text lies on the curve, from the ids of its tokens."""
    slots = (ids.astype(np.int64) * 40503 >> 4) % HASHED + np.repeat(np.arange(len(sizes)), sizes) * HASHED
    vectors = np.sqrt(np.bincount(slots, minlength=len(sizes) * HASHED).reshape(-1, HASHED))
    vectors /= np.maximum(1e-12, np.linalg.norm(vectors, axis=1, keepdims=True))
    directions = np.linalg.qr(np.random.default_rng(3).normal(size=(HASHED, DIMENSIONS)))[0]
    cube = (vectors @ directions + 1) / 2
    return hilbert_key(np.clip(cube * (1 << BITS), 0, (1 << BITS) - 1))


def pack_texts(
    documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut the documents' tokens into sequences of at most ``length``, neighbours on the curve together.

    ``tokenizer`` is the path of a tokenizer file, the same on all machines. Each
    document's ids end with ``end_id``; a null text has only that one. One row is
    returned for each piece of a document: ``doc_id``, ``start`` within the document's
    ids, its ``length`` and ``ids`` (little-endian, 4 bytes each), ``doc_tokens``, and the
    ``sequence_id`` and ``offset`` where it lies. Repeated rows are packed each time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if tokenizer not in _tokenizers:
                _tokenizers[tokenizer] = WordTokenizer(tokenizer)
            at = 0
            for part in column_pieces(batch["text"], 1 << 23):
                ids, sizes = _tokenizers[tokenizer].encode(part)
                data, ends = ids.tobytes(), np.cumsum(sizes) * ids.itemsize
                rows = [data[b - n : b] for b, n in zip(ends, sizes * ids.itemsize, strict=True)]
                owner = batch["doc_id"].slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays(
                    [owner, pa.array(curve_positions(ids, sizes)), pa.array(np.full(len(part), ids.itemsize, np.int32)), pa.array(rows, pa.binary())],
                    ["doc_id", "position", "width", "tokens"],
                )

    columns = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    encoded = stored(columns.mapInArrow(encode, "doc_id long, position long, width int, tokens binary"), "tokens")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            out: list[tuple] = []
            for owner, width, tokens in zip(*(batch[c].to_pylist() for c in ("doc_id", "width", "tokens")), strict=True):
                ids = np.append(np.frombuffer(tokens, f"<u{width}"), end_id).astype("<u4")
                start = 0
                while start < len(ids):
                    size = min(len(ids) - start, length - offset)
                    out.append((owner, start, size, len(ids), sequence, offset, ids[start : start + size].tobytes()))
                    start, offset = start + size, offset + size
                    if offset == length:
                        sequence, offset = sequence + 1, 0
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            cells = zip(*out, strict=True) if out else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cells, kinds, strict=True)], names)

    # The id takes part in the order, so that a crowd of equal texts is also cut into shares.
    along = encoded.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return along.select("doc_id", "width", "tokens").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    pieces = pack_texts(documents, os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
