"""Ready-to-run jobs of ``(spark, folder)`` over the Parquet tables of a text corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.decontamination import benchmark_passages
from barlake.llm.jaccard_join import similar_documents
from barlake.llm.line_quality import line_quality
from barlake.llm.packing import pack_documents
from barlake.llm.pseudonyms import pseudonymise_documents
from barlake.llm.substring_dedup import remove_repeated_passages
from barlake.llm.suffix_dedup import remove_repeated_bytes
from barlake.llm.token_files import write_token_files
from barlake.llm.toxicity import toxicity_scores
from barlake.llm.url_filter import judge_urls
from barlake.llm.vector_codes import compress_vectors
from barlake.llm.vector_dedup import similar_vectors
from barlake.sources.tables import read_table

#: File of the byte-level vocabulary, in the folder that ``TOKENIZER_DIR`` names.
VOCABULARY = "byte_bpe_50k.json"

#: Listed URLs: host, start of the path, and what happens to pages below them.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Key of the pseudonyms when the environment names none; set your own so that nobody else can test guesses.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "barlake")


def vocabulary_path() -> str:
    """Where the byte-level vocabulary lies by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their four-word shingles."""
    return similar_documents(spark, read_table(spark, base_dir, "documents"), shingle_words=4, percent=85)


def repeated_bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that occur elsewhere, as counts and a digest."""
    rest = remove_repeated_bytes(spark, read_table(spark, base_dir, "documents"), length=200)
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere, as counts and a digest."""
    rest = remove_repeated_passages(spark, read_table(spark, base_dir, "documents"), length=35)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and read every one back by its key."""
    files = write_token_files(spark, read_table(spark, base_dir, "documents"), vocabulary_path(), end_id=2)
    read = files.checksums(files.look_up(files.documents.select("doc_id", "copy")))
    return read.join(F.broadcast(files.shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 ids."""
    return pack_documents(spark, read_table(spark, base_dir, "documents"), vocabulary_path(), capacity=2048, end_id=0)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.9; the smallest id of each component is kept."""
    return similar_vectors(spark, read_table(spark, base_dir, "embeddings"), threshold=0.9)


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL; pages that no listed URL covers are allowed."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark, read_table(spark, base_dir, "pages"), listed)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return benchmark_passages(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    return toxicity_scores(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def documents_with_pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format."""
    return pseudonymise_documents(spark, read_table(spark, base_dir, "documents"), PSEUDONYM_KEY)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    return line_quality(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with each vector's and each label's squared error."""
    coded = compress_vectors(spark, read_table(spark, base_dir, "embeddings"))
    errors = coded.vectors.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.vectors.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(coded.digest()).alias("codebooks_sha256"))
