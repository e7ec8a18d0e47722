"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, in
the same columns; the last returns where each piece of every document lies in the training
sequences. Every stage's result is written as Parquet and read again by the next, so a lost
executor never sets the job back by more than one stage. Labels and benchmark items come
from the tables in ``tables_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.llm.decontamination import benchmark_leaks
from actiscope.llm.ngram_join import link_texts
from actiscope.llm.packing import pack_texts
from actiscope.llm.phrase_dedup import remove_repeated_passages
from actiscope.llm.tables import stored
from actiscope.llm.toxicity import train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return docs.where(train_toxicity_model(docs, labels).score(F.col("text")) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group linked by five-word shingles.

    Documents without words are no copies of each other and stay. Of rows that repeat an id and its
    text, one is kept.
    """
    linked = link_texts(docs, words=5, percent=80)
    copies = linked.where("n_shingles > 0 AND component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    again = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return kept
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one has; others stay as they are."""
    cut = F.col("passages.n_removed") > 0
    text = F.when(cut, F.col("passages.kept")).otherwise(F.col("text"))
    size = F.when(cut, F.length("passages.kept").cast("long")).otherwise(F.col("n_chars"))
    return remove_repeated_passages(docs).withColumns({"text": text, "n_chars": size}).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that give away no benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.where(F.size(leaks) == 0)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, one row for each piece of a document."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
