"""Groups the spellings of a corpus: words that differ by one letter, each led to its usual form.

The pairs come from finite-state composition. The minimal acceptor of the vocabulary is
composed with a transducer that makes exactly one edit, and with the acceptor again; what
the result accepts are the pairs of near words. As all states of equal future are one, the
pairs that start from a state are worked out once, however many words lead there.

The composition is shared out by initial state. An edit touches one stretch of a word and
leaves the rest alone, so each word is dealt once for each of its stretches, by what lies
around it. Words dealt together start from one state, which accepts their stretches, and
each near pair meets for exactly one stretch. Where many words agree in the rest, words are
cut into more stretches, so that the words of a state stay few.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiscope.llm.tables import stored

#: Distinct words that a task counts before it hands them on, and states and pairs of states that it keeps.
COUNTED, STATES = 1 << 19, 1 << 17
#: Letters of the longest stretch, and words that may start from one state.
STRETCH, TOGETHER = 16, 1 << 14
_END = "\n"


def word_counts(documents: DataFrame, text: str = "text", least_length: int = 6) -> DataFrame:
    """``word, n``: the runs of letters of all texts, A to Z in lower case, and how often each occurs."""
    run = re.compile(r"[a-zÀ-ÿ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        hand_on = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for row in batch["text"]:
                counts.update(run.findall((row.as_py() or "").encode().lower().decode()))  # bytes: only A to Z change
                if len(counts) > COUNTED:
                    yield hand_on()
                    counts.clear()
        yield hand_on()

    runs = documents.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return runs.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimal deterministic acceptor: a state is a number that stands for the strings accepted from it.

    State 0 accepts the empty string. Every other string ends with a sign that occurs nowhere else.
    """

    def __init__(self) -> None:
        self.edges: list[dict[str, int]] = [{}]
        self.number: dict[tuple[tuple[str, int], ...], int] = {(): 0}
        self.shared: dict[tuple[int, int], list[str]] = {(0, 0): [""]}
        self.pairs: dict[int, list[tuple[str, str]]] = {0: []}

    def state(self, strings: list[str]) -> int:
        """The state that accepts exactly these sorted strings."""
        if strings == [""]:
            return 0
        edges = tuple((letter, self.state([s[1:] for s in some])) for letter, some in groupby(strings, itemgetter(0)))
        if edges not in self.number:
            self.number[edges] = len(self.edges)
            self.edges.append(dict(edges))
        return self.number[edges]

    def common(self, p: int, q: int) -> list[str]:
        """The strings that both states accept: the composition after its edit."""
        if (p, q) not in self.shared:
            one, other = self.edges[p], self.edges[q]
            self.shared[p, q] = [c + s for c in one if c in other for s in self.common(one[c], other[c])]
        return self.shared[p, q]

    def near(self, p: int) -> list[tuple[str, str]]:
        """The pairs of strings accepted from ``p`` that are one edit apart, each once, the longer one first.

        A string's last two signs, the letter after the stretch and the end, are no part of
        the stretch. Of equal letters in a row, the last counts as the deleted one.
        """
        if p not in self.pairs:
            edges = self.edges[p]
            found = [(c + u, c + v) for c, to in edges.items() for u, v in self.near(to)]
            for (a, x), (b, y) in combinations(edges.items(), 2):
                found += [(a + s, b + s) for s in self.common(x, y)]
            for a, x in edges.items():
                found += [(a + s, s) for s in self.common(x, p) if len(s) > 1 and s[0] != a]
            self.pairs[p] = found
        return self.pairs[p]


def _dealt(words: DataFrame, cuts: int) -> DataFrame:
    """Each word once for each stretch: ``state`` (what lies around it), ``stretch``, ``id``, ``n`` and ``shorter``.

    Stretches are those of the longer word of a pair, so a word is dealt for its own length
    and for the next one, as the shorter word.
    """
    div = lambda a, b: F.call_function("div", a, b)
    rows = words.withColumn("size", F.length("word"))
    rows = rows.withColumn("longer", F.explode(F.array(F.col("size"), F.col("size") + 1)))
    rows = rows.withColumn("cuts", F.least("longer", F.greatest(F.lit(cuts), F.ceil(F.col("longer") / STRETCH).cast("int"))))
    rows = rows.withColumn("cut", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    before = div(F.col("longer") * F.col("cut"), F.col("cuts")).cast("int")
    after = F.col("longer") - div(F.col("longer") * (F.col("cut") + 1), F.col("cuts")).cast("int")
    rows = rows.withColumns({"before": before, "after": after})
    start = F.substr("word", F.lit(1), F.col("before"))
    middle = F.substr("word", F.col("before") + 1, F.col("size") - F.col("before") - F.col("after"))
    end = F.substr("word", F.col("size") - F.col("after") + 1, F.col("after"))
    following = F.when(F.col("after") > 0, F.substr(end, F.lit(1), F.lit(1))).otherwise(F.lit(" "))
    return rows.select(
        F.md5(F.concat_ws(" ", "longer", "cut", start, end)).alias("state"),
        F.concat(middle, following, F.lit(_END)).alias("stretch"),
        "id", "n", (F.col("size") < F.col("longer")).alias("shorter"),
    )


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by state, what each word has near it there: how many, and the most frequent one."""
    acceptor = Acceptor()
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    out: list[tuple[int, int, int, int]] = []
    for _, group in groupby(rows, itemgetter(0)):
        words = {stretch: (n, -number, shorter) for _, stretch, number, n, shorter in group}
        if len(words) < 2:
            continue
        if len(acceptor.edges) + len(acceptor.shared) > STATES:
            acceptor = Acceptor()
        met: dict[str, list[str]] = {}
        for u, v in acceptor.near(acceptor.state(sorted(words))):
            if words[u][2]:  # two shorter words, which meet as longer ones elsewhere
                continue
            met.setdefault(u, []).append(v)
            met.setdefault(v, []).append(u)
        for word, others in met.items():
            n, number, _ = max(words[other] for other in others)
            out.append((-words[word][1], len(others), n, -number))
        if len(out) > 1 << 16:
            yield _near_batch(out)
            out = []
    yield _near_batch(out)


_NEAR = "id long, near long, form_n long, form long"


def _near_batch(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    cells = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cells], ["id", "near", "form_n", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """``id, root``: where the forms of ``id, form`` lead in the end. A form is more frequent than its word, so there are no circles."""
    hops = stored(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = hops.select(F.col("id").alias("root"), F.col("root").alias("next"))
        twice = hops.join(further, "root", "left")
        twice = stored(twice.select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        hops = twice.select("id", "root")
        if twice.where("moved").isEmpty():
            return hops


def spelling_variants(
    documents: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``least_length`` letters that occurs ``least_count`` times.

    Two words are near if one inserted, deleted or replaced letter turns one into the other. A
    word's form is its most frequent near word (of equal ones the first by code points), if that
    occurs ``times`` as often as the word; else null. ``root`` is the end of the chain of forms, or
    the word itself. Null and empty texts have no words, and repeated rows count again.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead back to their word")
    counted = word_counts(documents, text, least_length).where(F.col("n") >= least_count)
    # Sorted first, so that ids order words by code points.
    words = stored(counted.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")
    cuts, longest = 2, words.agg(F.max(F.length("word"))).first()[0] or 0
    while cuts < longest and not _dealt(words, cuts).groupBy("state").count().where(F.col("count") > TOGETHER).isEmpty():
        cuts *= 2
    near = _dealt(words, cuts).repartition("state").sortWithinPartitions("state").mapInArrow(_near_words, _NEAR)
    best = F.max(F.struct("form_n", (-F.col("form")).alias("back")))
    near = near.groupBy("id").agg(F.sum("near").alias("n_near"), best.alias("best"))
    usual = F.col("best.form_n") >= times * F.col("n")
    known = words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.back")).alias("form"), F.when(usual, F.col("best.form_n")).alias("form_n"),
    )
    known = stored(known, "near-words")
    roots = _roots(known.where("form IS NOT NULL"))
    named = lambda role: words.select(F.col("id").alias(role), F.col("word").alias(f"{role}_word"))
    found = known.join(roots, "id", "left").join(named("form"), "form", "left").join(named("root"), "root", "left")
    return found.select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
