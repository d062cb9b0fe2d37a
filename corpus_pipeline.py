"""Preparing a text corpus for training, stage by stage.

Each stage takes what the one before kept: toxic documents go, one document of
every group of near duplicates stays, documents that hold benchmark items go,
personal values become pseudonyms, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.decontamination import without_benchmark
from barlake.llm.jaccard_join import one_of_each_group
from barlake.llm.packing import pack_documents
from barlake.llm.pseudonyms import pseudonymise_documents
from barlake.llm.queries import PSEUDONYM_KEY, vocabulary_path
from barlake.llm.scratch import Scratch
from barlake.llm.toxicity import without_toxic
from barlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the table ``labels`` does not find toxic."""
    return without_toxic(spark, docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares at least 80% of its five-word shingles."""
    return one_of_each_group(spark, docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return without_benchmark(spark, docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal values replaced and ``n_chars`` counted anew."""
    hidden = pseudonymise_documents(spark, docs, PSEUDONYM_KEY)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of the remaining documents lies in sequences of 2048 ids."""
    return pack_documents(spark, docs, vocabulary_path(), capacity=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_values", hide_personal_values),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read back."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.store(name, stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
