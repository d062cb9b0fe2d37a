"""Scoring texts for toxicity with a factorization machine over hashed terms.

A linear model adds up single words. A factorization machine also learns a
weight for every pair of terms, as the product of two short vectors, and so
can tell an insult aimed at a group from either word alone. The model is
trained on a bounded sample of labelled texts, travels to the executors as two
small arrays, and scores whole texts there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.scratch import Scratch
from barlake.llm.sequences import PUNCTUATION, run_names, small_batches, text_slices, words

#: Labelled texts to train on at most: those with the smallest hashed ids.
MOST_TRAINING_TEXTS = 10_000

#: Buckets that terms are hashed to, and buckets that the model keeps.
BUCKETS, KEPT = 1 << 20, 2048

#: Least z-score of a kept bucket, and tasks that spell out the sample's terms.
LEAST_SCORE, SAMPLE_PARTS = 3.5, 16

#: Bytes in a part of a word.
PART = 6

#: Length of a term's vector, passes over the sample, texts per step, step size, and pull towards zero.
FACTORS, EPOCHS, BATCH, STEP, DECAY = 8, 15, 256, 0.02, 1e-5


def text_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed terms of each whole text, as sorted bucket numbers.

    Terms are words and all runs of ``PART`` bytes, which also catch insults inside
    compounds and inflected words.
    """
    for _, data, offsets in text_slices(texts):
        codes, _, _, bounds = words(data, offsets, lower=True, separators=PUNCTUATION)
        buckets = (codes % np.uint64(BUCKETS)).astype(np.int32)
        small = np.where((data >= 65) & (data <= 90), data + 32, data)
        parts = (run_names(small, PART) % np.uint64(BUCKETS)).astype(np.int32)
        edges = zip(bounds.tolist(), bounds[1:].tolist(), offsets.tolist(), offsets[1:].tolist())
        for start, end, first, last in edges:
            yield np.unique(np.concatenate([buckets[start:end], parts[first: max(first, last - PART + 1)]]))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        terms = pa.array(list(text_terms(batch.column("text"))), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([terms, batch.column("toxic")], names=["terms", "toxic"])


@dataclass
class FactorizationMachine:
    """``column`` gives each bucket's place in ``weights`` and ``factors``; buckets without one count for nothing."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, present: np.ndarray) -> np.ndarray:
        """Log odds for rows of 0/1 features."""
        sums = present @ self.factors
        pairs = (sums ** 2 - present @ self.factors ** 2).sum(axis=1) / 2
        return self.bias + present @ self.weights + pairs

    def features(self, texts: list[np.ndarray]) -> np.ndarray:
        """0/1 features of texts given as bucket numbers."""
        present = np.zeros((len(texts), len(self.weights)), dtype=np.float32)
        for row, terms in enumerate(texts):
            columns = self.column[terms]
            present[row, columns[columns >= 0]] = 1
        return present

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of the label for each text."""
        return 1 / (1 + np.exp(-np.clip(self.margin(self.features(texts)), -30, 30).astype(np.float64)))


def train(texts: list[np.ndarray], labels: np.ndarray, buckets: np.ndarray) -> FactorizationMachine:
    """Fit ``buckets`` by Adam on the logistic loss; without both labels present, every text scores their smoothed rate."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    both = 0 < labels.sum() < len(labels)
    column = np.full(BUCKETS, -1, dtype=np.int32)
    column[buckets] = np.arange(len(buckets))
    chance = np.random.default_rng(5)
    machine = FactorizationMachine(column, float(np.log(rate / (1 - rate))), np.zeros(len(buckets), np.float32),
                                   chance.normal(0, 0.01, (len(buckets), FACTORS)).astype(np.float32))
    if not both:
        return machine
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1), machine.weights, machine.factors)]
    turn = 0
    for _ in range(EPOCHS):
        order = chance.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at: at + BATCH]
            present = machine.features([texts[i] for i in rows])
            sums = present @ machine.factors
            error = (1 / (1 + np.exp(-np.clip(machine.margin(present), -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
            spread = present.T @ error
            slopes = [np.array([error.sum()]), spread + DECAY * machine.weights,
                      present.T @ (error[:, None] * sums) - machine.factors * spread[:, None] + DECAY * machine.factors]
            turn += 1
            steps = []
            for slope, (mean, square) in zip(slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                steps.append(STEP * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8))
            machine.bias -= float(steps[0][0])
            machine.weights -= steps[1]
            machine.factors -= steps[2]
    return machine


def held_out(doc_id):
    """Whether a document is kept out of training: every fifth by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _telling_buckets(sample: DataFrame) -> np.ndarray:
    """The buckets whose presence says most about the label, by z-score, among those in three texts or more."""
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < rate < 1:
        return np.zeros(0, np.int64)
    counts = sample.select("toxic", F.explode("terms").alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("held"), F.sum("toxic").alias("toxic"))
    score = F.abs(F.col("toxic") - rate * F.col("held")) / F.sqrt(F.col("held") * (rate * (1 - rate)))
    telling = counts.where("held >= 3").select("bucket", score.alias("score")).where(F.col("score") >= LEAST_SCORE)
    return np.sort(np.array([r[0] for r in telling.orderBy(F.desc("score"), "bucket").limit(KEPT).collect()], dtype=np.int64))


def _only(buckets: np.ndarray):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            terms = [np.intersect1d(np.asarray(t.values, dtype=np.int32), buckets).astype(np.int32) for t in batch.column("terms")]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.int32())), batch.column("toxic")], names=["terms", "toxic"])
    return keep


def _score(machine: FactorizationMachine):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = list(text_terms(batch.column("text")))
            scores = [machine.score(texts[at: at + BATCH]) for at in range(0, len(texts), BATCH)]
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in others], pa.array(np.concatenate([*scores, np.zeros(0)]))], names=[*others, "score"])
    return score


def _kept(machine: FactorizationMachine, most: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = list(text_terms(batch.column("text")))
            scores = np.concatenate([machine.score(texts[at: at + BATCH]) for at in range(0, len(texts), BATCH)] + [np.zeros(0)])
            yield batch.filter(pa.array(scores < most))
    return keep


def trained_model(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model of ``labels`` (``doc_id``, ``toxic``) from at most ``MOST_TRAINING_TEXTS`` documents that are not held out."""
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRAINING_TEXTS)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    sample = texts.orderBy(F.xxhash64("doc_id", "text")).limit(MOST_TRAINING_TEXTS)  # repeated ids may give more rows
    scratch = Scratch(documents.sparkSession, "toxicity")
    terms = scratch.store("sample", sample.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(
        SAMPLE_PARTS).mapInArrow(_terms, "terms array<int>, toxic int"))
    buckets = _telling_buckets(terms)
    rows = terms.mapInArrow(_only(buckets), "terms array<int>, toxic int").toArrow()
    scratch.drop("sample")
    return train([np.asarray(t.values, dtype=np.int32) for t in rows["terms"]], rows["toxic"].to_numpy().astype(np.float32), buckets)


def toxicity_scores(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``documents``.

    ``score`` is the probability that the label is 1 and depends on the whole
    text alone; a null or wordless text gets the model's base rate, repeated
    rows the same score. Labels whose ``toxic`` or ``doc_id`` is null are ignored; of
    several for one document the highest counts. Without usable labels every
    score is the same. Other columns are ignored; empty tables are fine.
    """
    machine = trained_model(documents, labels)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(_score(machine), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, documents: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``most``, with all their columns; scores are those of ``toxicity_scores``."""
    return documents.mapInArrow(_kept(trained_model(documents, labels), most), documents.schema)
