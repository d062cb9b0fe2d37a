"""Document quality from a linear-chain conditional random field over lines.

Junk comes in runs of lines: menus, tables of symbols, shouted or repeated text.
The field labels every line of a document good or bad, from measures of the
line itself and of the lines around it, and from how often labels change from
one line to the next. Forward and backward passes give each line's probability
of being good, and a document's quality is their mean, weighted by length.

Only documents are labelled, so the field learns from lines that carry their
document's label. It trains on a bounded sample and scores whole texts in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.sequences import joined, small_batches, text_slices, words

#: Labelled texts to train on at most (those with the smallest hashed ids), and their length in characters at most.
MOST_TRAINING_TEXTS, MOST_TRAINING_CHARS = 10_000, 100_000

#: Steps at which each measure of a line turns a feature on.
STEPS = {
    "symbols_per_word": (0.02, 0.1, 0.3, 0.7, 1.5, 3.0),
    "upper_share": (0.02, 0.05, 0.1, 0.2, 0.4, 0.7),
    "digit_share": (0.01, 0.05, 0.15, 0.4),
    "word_bytes": (2.0, 3.5, 5.0, 7.0, 10.0, 20.0),
    "words": (0.5, 2.5, 5.5, 12.5, 40.5, 150.5),
    "distinct_share": (0.1, 0.3, 0.5, 0.7, 0.9),
    "same_as_last_word": (0.02, 0.1, 0.3, 0.7),
    "line_repeats": (0.5,),
}

#: Features of one line.
FEATURES = sum(len(steps) for steps in STEPS.values())

#: Passes over the sample, texts per step, step size and pull towards zero.
EPOCHS, BATCH, STEP, DECAY = 12, 128, 0.03, 1e-4


def text_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of a slice of texts: ``(starts, ends, first line of each text and the number of lines)``.

    Line feeds end lines and belong to none. A text has one line more than line feeds.
    """
    feeds = np.flatnonzero(data == 10)
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, feeds, side="right") - 1])
    starts = np.concatenate([offsets[:-1], feeds + 1])
    order = np.lexsort((starts, text))
    text, starts = text[order], starts[order]
    ends = np.append(starts[1:] - 1, 0)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    ends[bounds[1:] - 1] = offsets[1:]
    return starts, ends, bounds


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """0/1 features of every line, line lengths in bytes, and the first line of each text (see :func:`text_lines`)."""
    starts, ends, bounds = text_lines(data, offsets)

    def within(marks: np.ndarray, low: np.ndarray = starts, high: np.ndarray = ends) -> np.ndarray:
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return (sums[high] - sums[low]).astype(np.float64)

    upper, small, digit = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122), (data >= 48) & (data <= 57)
    letters = within(upper | small | (data >= 128))
    symbols = within((data > 32) & (data < 127) & ~(upper | small | digit | (data == 44) | (data == 46)))  # all but , and .
    codes, word_starts, word_ends, _ = words(data, offsets, lower=False)
    low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    count = (high - low).astype(np.float64)
    line_of_word = np.repeat(np.arange(len(starts)), high - low)
    again = np.append(False, (codes[1:] == codes[:-1]) & (line_of_word[1:] == line_of_word[:-1]))[: len(codes)]
    _, first = np.unique(joined(codes, line_of_word.astype(np.uint64)), return_index=True)
    different = np.bincount(line_of_word[first], minlength=len(starts)).astype(np.float64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes, out=sums[1:])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64)
    _, same, copies = np.unique(joined(sums[high] - sums[low], text), return_inverse=True, return_counts=True)
    some, length = np.maximum(count, 1), (ends - starts).astype(np.float64)
    measures = {
        "symbols_per_word": symbols / some,
        "upper_share": within(upper) / np.maximum(letters, 1),
        "digit_share": within(digit) / np.maximum(length, 1),
        "word_bytes": within(word_ends - word_starts, low, high) / some,
        "words": count,
        "distinct_share": np.where(count > 0, different / some, 1),
        "same_as_last_word": within(again, low, high) / some,
        "line_repeats": (copies[same] > 1) & (count > 0),
    }
    return np.stack([measures[name] > step for name, steps in STEPS.items() for step in steps], axis=1), length, bounds


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Features of each line, of the line before and of the line after (zero beyond a text's edges), and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[bounds[:-1]], after[bounds[1:] - 1] = False, False
    return np.concatenate([features, before, after, np.ones((len(features), 1), bool)], axis=1).astype(np.float32)


def running_products(steps: np.ndarray) -> np.ndarray:
    """Product of all 2 x 2 matrices up to and including each place, scaled to a largest entry of 1.

    Spans double, so a text of very many lines takes few turns.
    """
    products, span = steps / steps.max(axis=(1, 2), keepdims=True), 1
    while span < len(products):
        wider = np.einsum("nij,njk->nik", products[:-span], products[span:])
        products[span:] = wider / wider.max(axis=(1, 2), keepdims=True)
        span *= 2
    return products


@dataclass
class LineField:
    """Weights of a line's features for the label good, and the log weight of each label following each (bad, good)."""

    weights: np.ndarray
    follows: np.ndarray

    def marginals(self, lines: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of (bad, good) for each line, and of each pair of labels for a line and the one before.

        All texts run as one chain that forgets its state where a text begins; pairs across texts are zero.
        """
        margin = np.clip(lines @ self.weights, -30, 30).astype(np.float64)
        fit = np.stack([1 / (1 + np.exp(margin)), 1 / (1 + np.exp(-margin))], axis=1)
        moves = np.broadcast_to(np.exp(self.follows), (len(lines), 2, 2)).copy()
        moves[bounds[:-1]] = 1
        steps = moves * fit[:, None, :]
        forward = running_products(steps).sum(axis=1)
        behind = running_products(steps[:0:-1].transpose(0, 2, 1)).sum(axis=1)[::-1] if len(lines) > 1 else np.zeros((0, 2))
        backward = np.concatenate([behind, np.ones((1, 2))])
        each = forward * backward
        before = np.concatenate([np.ones((1, 2)), forward[:-1]])
        pairs = before[:, :, None] * steps * backward[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        pairs[bounds[:-1]] = 0
        return each / each.sum(axis=1, keepdims=True), pairs

    def quality(self, features: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean probability of good over each text's lines, weighted by their length (an empty line weighs one byte)."""
        good = self.marginals(with_neighbours(features, bounds), bounds)[0][:, 1]
        weights = np.maximum(lengths, 1)
        mean = np.add.reduceat(good * weights, bounds[:-1]) / np.add.reduceat(weights, bounds[:-1])
        return np.round(mean, 12)  # equal texts score alike, whatever lies beside them


def train(texts: list[np.ndarray], labels: np.ndarray) -> LineField:
    """Fit the field by Adam to texts (the features of their lines) whose lines all carry the text's label.

    Without both labels, every line has their smoothed rate.
    """
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    field = LineField(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    field.weights[-1] = np.log(rate / (1 - rate))
    if not 0 < labels.sum() < len(labels):
        return field
    chance, turn = np.random.default_rng(11), 0
    moments = [[np.zeros_like(part), np.zeros_like(part)] for part in (field.weights, field.follows)]
    for _ in range(EPOCHS):
        order = chance.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at: at + BATCH]
            sizes = np.array([len(texts[row]) for row in rows])
            bounds = np.append(0, np.cumsum(sizes))
            lines = with_neighbours(np.concatenate([texts[row] for row in rows]), bounds)
            share = np.repeat(1 / sizes, sizes) / len(rows)  # every text counts alike, however long
            label = np.repeat(labels[rows], sizes).astype(np.int64)
            each, pairs = field.marginals(lines, bounds)
            seen = np.zeros_like(pairs)
            seen[np.arange(len(label)), label, label] = 1
            seen[bounds[:-1]] = 0
            slopes = [lines.T @ ((each[:, 1] - label) * share) + DECAY * field.weights,
                      ((pairs - seen) * share[:, None, None]).sum(axis=0) + DECAY * field.follows]
            turn += 1
            for part, slope, (mean, square) in zip((field.weights, field.follows), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                part -= STEP * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    return field


def _packed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        packed = []
        for _, data, offsets in text_slices(batch.column("text")):
            features, _, bounds = line_features(data, offsets)
            packed += [np.packbits(features[a:b], axis=1).tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column("label")], names=["lines", "label"])


def _scores(field: LineField):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [field.quality(*line_features(data, offsets)) for _, data, offsets in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([*found, np.zeros(0)]))], names=["doc_id", "score"])
    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: every fourth by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_field(documents: DataFrame, labels: DataFrame) -> LineField:
    """A field learned from ``labels`` (``doc_id``, ``quality``) and at most ``MOST_TRAINING_TEXTS`` documents not held out."""
    known = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRAINING_TEXTS)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text") <= MOST_TRAINING_CHARS)
    sample = texts.join(chosen, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    rows = sample.select("text", "label").mapInArrow(_packed_lines, "lines binary, label int").toArrow()
    width = -(-FEATURES // 8)
    lines = [np.unpackbits(np.frombuffer(packed, np.uint8).reshape(-1, width), axis=1)[:, :FEATURES].astype(bool)
             for packed in rows["lines"].to_pylist()]
    return train(lines, rows["label"].to_numpy().astype(np.float64))


def line_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of ``least`` or more) for every row of ``documents``.

    ``score`` is the length-weighted probability that the text's lines are good. It
    depends on the whole text alone, so repeated rows score alike; a null or
    empty text counts as one empty line. Labels whose ``quality`` or ``doc_id`` is
    null are ignored; of several for one document the lowest counts. Without
    usable labels every score is the same. Other columns are ignored; empty tables are fine.
    """
    field = trained_field(documents, labels)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(_scores(field), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))
