"""Toxic texts by weak supervision.

Many simple voters, word lists and patterns, each say of a text that it looks toxic.
How often every combination of votes occurs is counted over all documents. From these
counts alone a generative model of two hidden classes learns how reliable each voter
is in each class, and how far voters repeat each other, so that correlated voters
share their say. The probabilities it gives to texts then train a linear classifier on
words and word beginnings, which also learns toxic words that no list has, in all
their inflections.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.llm.quality import SAMPLE, held_out, labelled_sample
from actiscope.llm.tables import stored
from actiscope.llm.text import Lookup, Texts, Words, byte_values, column_pieces, gram_hashes, span_hashes, word_hashes

#: Insults and abuse by kind, one voter each.
LEXICONS = {
    "stupid": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile cretin dimwit halfwit brainless",
    "useless": "loser losers worthless useless pathetic failure deadbeat nobody wimp coward",
    "dirt": "trash garbage scum scumbag filth filthy vermin parasite parasites swine",
    "disgust": "disgusting disgusted repulsive revolting sickening hideous ugly",
    "ridicule": "clown clowns buffoon fool fools freak freaks weirdo laughable",
    "obscene": "fuck fucking fucker shit shitty bullshit bitch bastard asshole cunt dick whore slut damn",
    "german": "idioten trottel dummkopf arschloch schlampe abschaum versager wichser widerlich",
    "spanish": "idiota imbécil estúpido estúpida basura mierda puta cabrón gilipollas inútil",
    "french": "imbécile connard connasse salope merde ordure crétin débile minable",
}
#: Fixed phrases, two words each; one voter.
PHRASES = ("shut up", "drop dead", "kill yourself", "hate you", "screw you", "fuck you", "fuck off", "piss off")
_YOU = ("you", "your", "youre", "u", "du", "tu", "vous")
VOTERS = (*LEXICONS, "phrase", "at someone")
#: Share of toxic texts that are taken to escape every voter.
UNNOTICED = 0.05
#: How far a given label is trusted beside the voters.
TRUST = 0.999
#: Log odds that a listed word has at least before training, as no text may yet have used its list.
LEAST_WORTH = 6.0
#: Lengths in bytes of word beginnings that the classifier knows besides whole words.
STEMS = (3, 4, 5, 6, 7, 8)


class _Voters:
    def __init__(self):
        lists = [word_hashes(words.split()) for words in LEXICONS.values()]
        self.words = Lookup(np.concatenate(lists))
        self.kind = np.zeros(len(self.words.keys), np.int64)
        for number, hashes in enumerate(lists):
            self.kind[np.searchsorted(self.words.keys, hashes)] = number
        self.phrases = Lookup(np.concatenate([gram_hashes(word_hashes(p.split()), 2) for p in PHRASES]))
        self.you = Lookup(word_hashes(list(_YOU)))

    def votes(self, words: Words) -> np.ndarray:
        """One row for each text, one column for each voter."""
        out = np.zeros((len(words.counts), len(VOTERS)), bool)
        at, key = self.words.find(words.hashes)
        text_of = np.searchsorted(words.first, at, "right") - 1
        out[text_of, self.kind[key]] = True
        starts, pairs = words.grams(2)
        found, _ = self.phrases.find(pairs)
        out[np.searchsorted(words.first, starts[found], "right") - 1, len(LEXICONS)] = True
        you, _ = self.you.find(words.hashes)
        if len(you):
            before = np.searchsorted(you, at) - 1
            near = (before >= 0) & (at - you[before] <= 3) & (you[before] >= words.first[text_of])
            out[text_of[near], len(LEXICONS) + 1] = True
        return out


def _letters(column: pa.Array) -> Words:
    return Words(Texts(column), lower=True, letters=True)


def vote_pattern(text: Column) -> Column:
    """The votes on a text as the bits of one number."""

    @F.arrow_udf("int")
    def vote(column: pa.Array) -> pa.Array:
        voters = _Voters()
        parts = [voters.votes(_letters(part)) @ (1 << np.arange(len(VOTERS))) for part in column_pieces(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.int32())

    return vote(text)


@dataclass
class LabelModel:
    """For each voter, how often it fires on toxic and on clean texts, and its share of say among its like.

    A voter that does not fire abstains, as a short text gives it little to fire on; only
    when none fires, that counts as a vote for clean.
    """

    prior: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    say: np.ndarray

    def posterior(self, votes: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
        """Probability that a text with these votes, and perhaps a given label (NaN: none), is toxic."""
        fires = np.log(self.on_toxic / self.on_clean) * self.say
        silence = (votes.sum(1) == 0) * np.log(UNNOTICED)
        if labels is not None:
            silence = np.where(np.isnan(labels), silence, (2 * labels - 1) * np.log(TRUST / (1 - TRUST)))
        logit = np.log(self.prior / (1 - self.prior)) + votes @ fires + silence
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
        """Fit by expectation maximisation on distinct vote patterns and how many texts have each."""
        n = votes.shape[1]
        model = cls(0.1, np.full(n, 0.3), np.full(n, 0.01), np.ones(n))
        votes, total = votes.astype(float), counts.sum()
        for step in range(2 * rounds if total else 0):
            toxic = model.posterior(votes) * counts
            clean = counts - toxic
            # A few imagined texts keep every rate away from 0 and 1.
            model.prior = float(np.clip(toxic.sum() / total, 1e-3, 0.5))
            model.on_toxic = np.clip((votes.T @ toxic + 0.3) / (toxic.sum() + 1), 1e-3, 0.999)
            model.on_clean = np.clip((votes.T @ clean + 1e-3) / (clean.sum() + 1), 1e-5, 0.5)
            if step == rounds:
                model.say = 1 / _repetition(votes, toxic, clean)
        return model


def _repetition(votes: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """For each voter, 1 plus its positive correlations with the others within the classes."""
    weight = toxic.sum() + clean.sum()
    joint = np.zeros((votes.shape[1],) * 2)
    for share in (toxic, clean):
        if share.sum() > 0:
            centred = votes - (votes.T @ share) / share.sum()
            joint += (centred * share[:, None]).T @ centred / weight
    spread = np.sqrt(np.maximum(np.diag(joint), 1e-12))
    return np.maximum(1, np.clip(joint / np.outer(spread, spread), 0, 1).sum(1))


def fit_label_model(documents: DataFrame) -> LabelModel:
    """Learn the voters' reliability from the votes on every document.

    Only the counts of distinct vote patterns reach the driver, of which there are at
    most two to the power of the number of voters.
    """
    rows = documents.groupBy(vote_pattern(F.col("text")).alias("pattern")).agg(F.count(F.lit(1)).alias("n")).collect()
    patterns = np.array(sorted((r["pattern"], r["n"]) for r in rows), np.int64).reshape(-1, 2)
    return LabelModel.fit((patterns[:, :1] >> np.arange(len(VOTERS))) & 1, patterns[:, 1].astype(float))


@dataclass
class ToxicityModel:
    """Weights of the words and word beginnings that a text may hold, and the score of a text without any.

    Each has one weight for occurring at all and one for occurring often.
    """

    base: float
    keys: np.ndarray
    weights: np.ndarray
    stems: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, from its words alone; null counts as empty."""
        model = self

        @F.arrow_udf("double")
        def probability(column: pa.Array) -> pa.Array:
            known = Lookup(model.keys)
            parts = [model.probabilities(_present(_letters(part), known, model.stems)) for part in column_pieces(column)]
            return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

        return probability(text)

    def probabilities(self, present: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
        text_of, feature, n = present
        return 1 / (1 + np.exp(-np.clip(self.base + np.bincount(text_of, self.weights[feature], n), -30, 30)))


def _terms(words: Words, stems: tuple[int, ...]):
    """Hashes of the whole words, and of the first ``n`` bytes of longer ones for each ``n`` of ``stems``."""
    yield 0, np.arange(len(words.hashes)), words.hashes
    for size in stems:
        longer = np.flatnonzero(words.ends - words.starts > size)
        begins = words.starts[longer]
        yield size, longer, span_hashes(byte_values(words.data), begins, begins + size) ^ np.uint64(size)


def _present(words: Words, known: Lookup, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, int]:
    """Which text has which feature, each pair once, and the number of texts.

    Feature ``2 * i`` says that term ``i`` occurs, ``2 * i + 1`` that it is at least every hundredth word.
    """
    size, pairs = max(1, len(known.keys)), []
    for _, at, hashes in _terms(words, stems):
        found, key = known.find(hashes)
        pairs.append((np.searchsorted(words.first, at[found], "right") - 1) * size + key)
    pair, count = np.unique(np.concatenate(pairs), return_counts=True)
    text_of, term = pair // size, pair % size
    often = (count >= 2) & (100 * count >= words.counts[text_of])
    return np.concatenate([text_of, text_of[often]]), np.concatenate([2 * term, 2 * term[often] + 1]), len(words.counts)


def _sample_features(sample: DataFrame, voters: LabelModel, least: int, sure: float) -> tuple[np.ndarray, list]:
    """The terms to train on, and for each text of ``text, label`` its probability and the features that it has.

    Only these reach the driver, never a text: terms are counted in Spark, and a text's
    features are few numbers.
    """

    def targets(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray]]:
        voter, at = _Voters(), 0
        for part in column_pieces(batch["text"]):
            words, labels = _letters(part), batch["label"].slice(at, len(part)).cast(pa.float64()).to_numpy(zero_copy_only=False)
            at += len(part)
            yield words, voters.posterior(voter.votes(words).astype(float), labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, target in targets(batch):
                found = [(hashes, np.searchsorted(words.first, places, "right") - 1) for _, places, hashes in _terms(words, STEMS)]
                hashes, text_of = (np.concatenate(x) for x in zip(*found, strict=True))
                known, term = np.unique(hashes, return_inverse=True)
                pairs = np.unique(term * len(target) + text_of)
                term, text_of = pairs // len(target), pairs % len(target)
                cells = [known.view(np.int64), np.bincount(term, minlength=len(known)), np.bincount(term, target[text_of], len(known))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in cells], ["term", "held", "toxic"])
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([len(target)]), pa.array([target.sum()])], ["term", "held", "toxic"])

    terms = sample.mapInArrow(count, "term long, held long, toxic double").groupBy("term").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
    terms = stored(terms, "terms")
    total = terms.where("term IS NULL").first()
    if total is None:
        return _Voters().words.keys, []
    mean = total["toxic"] / total["held"]
    spread = max(1e-9, float(np.sqrt(mean * (1 - mean))))  # the probabilities are nearly all 0 or 1
    excess = F.col("toxic") - F.col("held") * F.lit(mean)
    telling = terms.where(F.col("term").isNotNull() & (F.col("held") >= least) & (excess > F.sqrt("held") * F.lit(sure * spread)))
    keys = Lookup(np.concatenate([_Voters().words.keys, telling.select("term").toArrow()["term"].to_numpy().view(np.uint64)])).keys

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lookup(keys)
        for batch in batches:
            for words, target in targets(batch):
                text_of, feature, n = _present(words, known, STEMS)
                rows = [feature[text_of == i].tolist() for i in range(n)]
                yield pa.RecordBatch.from_arrays([pa.array(target), pa.array(rows, pa.list_(pa.int32()))], ["target", "features"])

    return keys, sorted(sample.mapInArrow(extract, "target double, features array<int>").collect())


def fit_classifier(sample: DataFrame, voters: LabelModel, least: int = 5, sure: float = 5.0) -> ToxicityModel:
    """A logistic regression on the probabilities that the voters give to the texts of ``text, label``.

    A given label (1: toxic) counts as one more voter that is hardly ever wrong; a null one
    leaves the say to the others. Features are the words and word beginnings that at least
    ``least`` texts hold and that go with toxic texts by more than ``sure`` standard errors.
    """
    keys, rows = _sample_features(sample, voters, least, sure)
    target, n = np.array([r["target"] for r in rows]), len(rows)
    text_of = np.repeat(np.arange(n), [len(r["features"]) for r in rows])
    feature = np.array([i for r in rows for i in r["features"]], np.int64)

    # Words of the lists start from what their list's voter is worth, as the sample may lack them.
    voter, start = _Voters(), np.zeros(2 * len(keys))
    worth = np.log(voters.on_toxic / voters.on_clean)[voter.kind]
    start[2 * np.searchsorted(keys, voter.words.keys)] = np.clip(worth, LEAST_WORTH, 10)
    model, seen = ToxicityModel(-5.0, keys, start.copy(), STEMS), np.full(len(start) + 1, 1e-6)
    for _ in range(300 if n else 0):
        error = model.probabilities((text_of, feature, n)) - target
        slope = np.bincount(feature, error[text_of], len(start)) + 0.05 * (model.weights - start)
        slope = np.append(slope, error.sum() + 0.05 * (model.base + 5))
        seen += slope**2
        move = 0.5 * slope / np.sqrt(seen)
        model.weights, model.base = model.weights - move[:-1], float(model.base - move[-1])
    return model


def training_sample(documents: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``text, label`` of at most ``bound`` labelled documents, and with a null label those of as many others that got a vote.

    Where every voter abstains, nothing is known of a text without a label, so it can't teach.
    """
    others = documents.where("doc_id IS NOT NULL").join(labels.select("doc_id"), "doc_id", "left_anti").select("doc_id")
    chosen = others.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
    unlabelled = documents.join(F.broadcast(chosen), "doc_id", "left_semi").where(vote_pattern(F.col("text")) != 0)
    unlabelled = unlabelled.select("text", F.lit(None).cast("int").alias("label"))
    return labelled_sample(documents, labels, label, bound).unionByName(unlabelled)


def train_toxicity_model(documents: DataFrame, labels: DataFrame, label: str = "toxic", bound: int = SAMPLE) -> ToxicityModel:
    """A model of toxicity from the votes on all documents, at most ``bound`` labelled ones and as many others."""
    voters = fit_label_model(documents)
    return fit_classifier(stored(training_sample(documents, labels, label, bound), "sample"), voters)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is kept from training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 5, 0))
    model = train_toxicity_model(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
