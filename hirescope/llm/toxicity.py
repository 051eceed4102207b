"""Toxicity by a small convolutional network over hashed word embeddings.

A word is the sum of two hashed embeddings: one of the whole word, one of its
first bytes, so that inflected forms of a word share what was learned.  Filters
of several widths slide over the words, each keeps its largest response in the
text, and one logistic unit turns these into a score.

All labelled texts take part.  Spark counts the texts that hold each word, which
gives the network its first word weights.  Then tasks train it side by side, each
on its own texts, and the average of their networks goes into the next round.
Every fifth text is left out of this; decision thresholds are calibrated on these,
per language.  The language is never an input of a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.io import read_table, ship_package
from hirescope.llm.labelled import Adam, fold, labelled_texts, scored, sigmoid, summed
from hirescope.llm.textblocks import hashed_words, row_blocks, text_bytes

BUCKETS = 1 << 17
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8  # per width
PREFIX_BYTES = 4
ROUNDS = 3
TRAINER_TEXTS = 8_000  # texts that a task trains on in a round, at least; fewer texts are repeated
POOL_WORDS = 4_000_000  # words from which mini-batches are drawn
BATCH = 64
MOST_IMPORTANCE = 20.0  # of a text of the rarer class
THRESHOLD = 0.3
FOLDS = 4
HELD_OUT = 2

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket pairs (word, prefix) of all words, each row followed by pad words, and row starts."""
    words, at = hashed_words(data, offsets, SEPARATORS)
    prefixes, _ = hashed_words(data, offsets, SEPARATORS, prefix_bytes=PREFIX_BYTES)
    pad = max(WIDTHS)
    lengths = np.diff(at)
    starts = at[:-1] + np.arange(len(lengths)) * pad
    out = np.full((2, len(words) + pad * len(lengths)), 2 * BUCKETS, np.int32)
    place = np.arange(len(words)) + np.repeat(np.arange(len(lengths)) * pad, lengths)
    out[0, place] = words & np.uint64(BUCKETS - 1)
    out[1, place] = (prefixes & np.uint64(BUCKETS - 1)) + np.uint64(BUCKETS)
    return out, starts


def bucket_counts(buckets: np.ndarray, starts: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For both classes, the number of texts that hold each bucket; the last one counts all texts."""
    row = np.searchsorted(starts, np.arange(buckets.shape[1]), "right") - 1
    counts = np.zeros((2, 2 * BUCKETS + 1))
    for kind in buckets:
        pairs = np.unique(row.astype(np.int64) * (2 * BUCKETS + 1) + kind)
        np.add.at(counts, (y[pairs // (2 * BUCKETS + 1)].astype(int), pairs % (2 * BUCKETS + 1)), 1)
    counts[:, -1] = np.bincount(y.astype(int), minlength=2)
    return counts


def start_weights(counts: np.ndarray, rng: np.random.Generator) -> dict:
    """An untrained network.  The first value of a bucket's embedding is its smoothed log-odds of standing in a toxic text."""
    weights = {f"filter{w}": rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        weights[f"filter{w}"][:, 0] = np.abs(weights[f"filter{w}"][:, 0]) + 0.1
    rates = (counts + 3) / (counts[:, -1:] + 6)
    words = np.zeros((2 * BUCKETS + 1, DIMENSIONS), np.float32)
    words[:, 0] = np.where(counts.sum(axis=0) < 3, 0, np.log(rates[1] / rates[0]))
    words[:, 1:] = rng.normal(0, 0.02, (len(words), DIMENSIONS - 1))
    words[-1] = 0
    total = len(WIDTHS) * FILTERS
    return weights | {
        "words": words,
        "shift": np.full(total, -0.1, np.float32),
        "out": np.full(total, 0.1, np.float32),
        "bias": np.full(1, -1, np.float32),
    }


def features(weights: dict, buckets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Largest response of every filter in each row; also the word vectors and all responses.

    A filter sees the words of one text and the pads behind it, never the next text.
    """
    vectors = weights["words"].take(buckets[0], axis=0)
    vectors += weights["words"].take(buckets[1], axis=0)
    pooled, every = [], []
    ends = np.append(starts[1:], buckets.shape[1])
    for width in WIDTHS:
        kernel = weights[f"filter{width}"]
        response = vectors @ kernel[0]
        for k in range(1, width):
            response[:-k] += vectors[k:] @ kernel[k]
            response[ends - k] = -np.inf  # would reach into the next text
        pooled.append(np.maximum.reduceat(response, starts, axis=0))
        every.append(response)
    return np.maximum(np.concatenate(pooled, axis=1) + weights["shift"], 0), vectors, every


def optimizer(weights: dict) -> Adam:
    """Updates of all weights but the embeddings, which move by plain steps."""
    return Adam({k: v for k, v in weights.items() if k != "words"}, 0.01)


def fit(data: np.ndarray, offsets: np.ndarray, y: np.ndarray, steps: int = 375, seed: int = 11) -> dict:
    """A network trained on the texts of one block."""
    rng = np.random.default_rng(seed)
    buckets, starts = word_buckets(data, offsets)
    weights = start_weights(bucket_counts(buckets, starts, y), rng)
    train(weights, optimizer(weights), buckets, starts, y, np.ones(2), -(-steps * BATCH // len(y)), rng)
    return weights


def train(weights: dict, dense: Adam, buckets: np.ndarray, starts: np.ndarray, y: np.ndarray, importance: np.ndarray,
          passes: int, rng: np.random.Generator) -> None:
    """Improve the weights in place, by mini-batches of whole texts; ``importance`` weighs the texts of each class."""
    ends = np.append(starts[1:], buckets.shape[1])
    for _ in range(passes):
        order = rng.permutation(len(y))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            part = np.concatenate([buckets[:, starts[r] : ends[r]] for r in rows], axis=1)
            sizes = ends[rows] - starts[rows]
            begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            pooled, vectors, every = features(weights, part, begin)
            error = (sigmoid(pooled @ weights["out"] + weights["bias"]) - y[rows]) * importance[y[rows].astype(int)] / len(rows)
            back = error[:, None] * weights["out"][None, :] * (pooled > 0)
            gradients = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "shift": back.sum(axis=0)}
            for j, width in enumerate(WIDTHS):
                top = np.array([every[j][b : b + n].argmax(axis=0) + b for b, n in zip(begin, sizes, strict=True)])
                own = back[:, j * FILTERS : (j + 1) * FILTERS]
                kernel = weights[f"filter{width}"]
                change = np.zeros_like(kernel)
                for k in range(width):
                    place = np.minimum(top + k, len(vectors) - 1)
                    change[k] = np.einsum("rf,rfd->df", own, vectors[place])
                    moved = (-0.5 * own[:, :, None] * kernel[k].T[None, :, :]).reshape(-1, DIMENSIONS)
                    for kind in part:
                        np.add.at(weights["words"], kind[place].ravel(), moved)
                gradients[f"filter{width}"] = change
            weights["words"][-1] = 0
            dense.step(gradients)


def pools(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word buckets, row starts and labels of the texts, for about ``POOL_WORDS`` words at a time."""
    held, size = [], 0
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        y = batch.column("y").to_numpy().astype(np.float32)
        for lo, hi in row_blocks(offsets):
            buckets, starts = word_buckets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            held.append((buckets, starts + size, y[lo:hi]))
            size += buckets.shape[1]
            if size >= POOL_WORDS:
                yield tuple(np.concatenate(part, axis=-1) for part in zip(*held))
                held, size = [], 0
    if held:
        yield tuple(np.concatenate(part, axis=-1) for part in zip(*held))


def count_words(texts: DataFrame) -> np.ndarray:
    """:func:`bucket_counts` of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for pool in pools(batches):
            total = bucket_counts(*pool) + (0 if total is None else total)
        return None if total is None else total.ravel()

    found = summed(texts.select("text", "y"), count)
    return np.zeros((2, 2 * BUCKETS + 1)) if found is None else found.reshape(2, -1).astype(np.float64)


def fit_all(texts: DataFrame, counts: np.ndarray, seed: int = 11) -> dict:
    """A network trained on all texts.

    In each round, every task trains a copy on its own texts.  The copies' average,
    weighted by their numbers of texts, starts the next round.  A class that is rare
    counts as much as the other, up to ``MOST_IMPORTANCE`` a text.
    """
    size = int(counts[:, -1].sum())
    importance = np.minimum(MOST_IMPORTANCE, size / (2 * counts[:, -1]))
    passes = -(-TRAINER_TEXTS // size)
    dealt = texts.select("text", "y").coalesce(max(1, size // TRAINER_TEXTS))
    weights = start_weights(counts, np.random.default_rng(seed))
    for nth in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(weights)

        def improve(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            own, seen = {k: v.copy() for k, v in shared.value.items()}, 0
            dense, rng = optimizer(own), np.random.default_rng([seed, nth, TaskContext.get().partitionId()])
            for buckets, starts, y in pools(batches):
                train(own, dense, buckets, starts, y, importance, passes, rng)
                seen += len(y)
            return np.concatenate([*(v.ravel() for v in own.values()), [1]]) * seen if seen else None

        total = summed(dealt, improve)
        shared.unpersist()
        parts = np.split(total[:-1] / total[-1], np.cumsum([v.size for v in weights.values()])[:-1])
        weights = {k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), parts, strict=True)}
    return weights


def score_rows(weights: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Toxicity score of each whole text of a block; an empty text has pad words only."""
    buckets, starts = word_buckets(data, offsets)
    return sigmoid(features(weights, buckets, starts)[0] @ weights["out"] + weights["bias"])


def language_thresholds(rated: DataFrame) -> DataFrame:
    """(lang, threshold): the threshold with the best F1 on the given (lang, y, score) rows.

    Scores count by their first four decimals.  Languages that show one class only are left out.
    """
    steps = rated.where("lang is not null").groupBy("lang", F.round("score", 4).alias("step")).agg(
        F.sum("y").alias("toxic"), F.count("*").alias("texts"))
    every, down = Window.partitionBy("lang"), Window.partitionBy("lang").orderBy(F.desc("step"))
    f1 = 2 * F.sum("toxic").over(down) / (F.sum("texts").over(down) + F.sum("toxic").over(every))
    return (
        steps.select("lang", "toxic", "texts", f1.alias("f1"), ((F.col("step") + F.lead("step", 1, 0.0).over(down)) / 2).alias("limit"))
        .groupBy("lang").agg(F.max(F.struct("f1", "limit"))["limit"].alias("threshold"), F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .where("toxic > 0 and toxic < texts").select("lang", "threshold")
    )


def toxicity_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for toxicity.

    Every label outside the held-out fold is used: four fifths of the texts train
    the network, the others decide the language thresholds.  If the labels show one
    class only, every text gets the same score.  Only the text is an input of the
    score; null counts as empty, and an empty text is scored like any other.  A
    language without labels has the general threshold.  Repeated rows each get a
    result; other columns are ignored.

    Returns one row per document: doc_id, held_out, score (0 to 1, high:
    toxic), predicted (1 if score >= 0.3), and flagged (score against the
    calibrated threshold of the document's language).
    """
    ship_package(spark)
    texts = labelled_texts(docs, labels, "toxic", fold(F.col("doc_id"), FOLDS) != HELD_OUT, extra=("lang",))
    apart = F.pmod(F.xxhash64(F.lit("thresholds"), "doc_id"), F.lit(5)) == 4
    counts = count_words(texts.where(~apart))
    clean, toxic = counts[:, -1]
    if clean and toxic:
        shared = spark.sparkContext.broadcast(fit_all(texts.where(~apart), counts))
        score = lambda data, offsets: score_rows(shared.value, data, offsets)
        limits = language_thresholds(scored(texts.where(apart).select("lang", "y", "text"), score))
    else:
        constant = (toxic + 1) / (clean + toxic + 2)
        score = lambda data, offsets: np.full(len(offsets) - 1, constant)
        limits = spark.createDataFrame([], "lang string, threshold double")
    rated = scored(docs.select("doc_id", "lang", "text"), score).join(F.broadcast(limits), "lang", "left")
    return rated.select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        (F.col("score") >= F.coalesce("threshold", F.lit(THRESHOLD))).alias("flagged"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the stored labels."""
    return toxicity_scores(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
