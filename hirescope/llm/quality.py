"""Text quality by a small byte-level convolutional network in numpy.

Learned filters slide over the bytes of a text.  Each byte comes with a flag
that tells whether the bytes before it have just occurred, so that a filter can
see repetition.  The text is covered by overlapping chunks; each filter keeps
its largest response per chunk, the chunks are averaged, and one logistic unit
turns the averages into the probability that the text is good.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.io import read_table, ship_package
from hirescope.llm.labelled import Adam, base_rate, fold, scored, sigmoid, training_sample

WIDTH = 6  # bytes that a filter sees
FILTERS = 8
HALF_CHUNK = 128  # a chunk is two halves, and the next chunk starts at its second half
LOOK_BACK = 24  # how far back a repeat is noticed
PAD = 512  # symbol after the end of a text
SAMPLE_PER_CLASS = 1_000
STEPS = 190  # mini-batches, however small the sample
BATCH = 64
THRESHOLD = 0.3
FOLDS = 5


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte symbols with ``WIDTH`` pads after each row, and the row starts among them.

    Symbols from 256 on are bytes that end a four-byte sequence seen within the
    last ``LOOK_BACK`` bytes of the same text.
    """
    n, lengths = len(data), np.diff(offsets)
    flagged = data.astype(np.int16)
    if n > 4:
        four = np.zeros(n, np.uint32)
        for k in range(4):
            four[3:] |= data[3 - k : n - k].astype(np.uint32) << np.uint32(8 * k)
        seen = np.zeros(n, bool)
        for back in range(1, LOOK_BACK + 1):
            if n > back:
                seen[back:] |= four[back:] == four[:-back]
        # the first bytes of a text are looked at again, without those before it
        count = np.minimum(lengths, LOOK_BACK + 3)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(offsets[:-1], count) + place
        seen[at] = False
        for back in range(1, LOOK_BACK + 1):
            own = at[place >= back + 3]
            seen[own] |= four[own] == four[own - back]
        flagged += seen * np.int16(256)
    starts = offsets[:-1] + np.arange(len(lengths)) * WIDTH
    out = np.full(n + len(lengths) * WIDTH, PAD, np.int16)
    out[np.arange(n) + np.repeat(np.arange(len(lengths)) * WIDTH, lengths)] = flagged
    return out, starts


def halves(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every half chunk, and the first half of each row (every row has one at least)."""
    count = np.maximum(1, -(-lengths // HALF_CHUNK))
    first = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(count)), count)
    return starts[row] + (np.arange(first[-1]) - first[row]) * HALF_CHUNK, first


def responses(table: np.ndarray, symbol: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Filter responses at every position; ``table`` is (WIDTH, symbols, FILTERS).

    Where a filter would reach into the next row, its response is too low to count.
    """
    n = len(symbol) - WIDTH + 1
    out = np.empty((len(symbol), table.shape[2]), np.float32)
    out[max(n, 0) :] = -1e9
    for lo in range(0, n, 16_384):
        hi = min(n, lo + 16_384)
        total = table[0].take(symbol[lo:hi], axis=0)
        for k in range(1, WIDTH):
            total += table[k].take(symbol[lo + k : hi + k], axis=0)
        out[lo:hi] = total
    for k in range(1, WIDTH):
        out[starts[1:] - k] = -1e9
    return out


def chunk_means(best: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean over each row's overlapping chunks of the rectified chunk maximum."""
    chunk = np.maximum(best, 0)
    joined = chunk.copy()
    joined[:-1] = np.maximum(chunk[:-1], chunk[1:])
    last = first[1:] - 1
    joined[last] = chunk[last]
    alone = np.diff(first) == 1
    sums = np.add.reduceat(joined, first[:-1], axis=0) - np.where(alone[:, None], 0, joined[last])
    return sums / np.maximum(1, np.diff(first) - 1)[:, None]


def fit(data: np.ndarray, offsets: np.ndarray, y: np.ndarray, steps: int = STEPS, seed: int = 7) -> dict:
    """Train on whole texts in mini-batches."""
    rng = np.random.default_rng(seed)
    weights = {
        "table": rng.normal(0, 0.1, (WIDTH, PAD + 1, FILTERS)).astype(np.float32),
        "out": rng.normal(0, 0.3, FILTERS).astype(np.float32),
        "bias": np.zeros(1, np.float32),
    }
    weights["table"][:, PAD] = 0
    adam = Adam(weights, 0.01)
    epochs = -(-steps * BATCH // len(y))
    for epoch in range(epochs):
        adam.rate = 0.01 if epoch < epochs * 2 // 3 else 0.003
        order = rng.permutation(len(y))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            lengths = offsets[rows + 1] - offsets[rows]
            part = np.concatenate([data[offsets[r] : offsets[r + 1]] for r in rows])
            symbol, starts = symbols(part, np.concatenate([[0], np.cumsum(lengths)]))
            begin, first = halves(starts, lengths)
            response = responses(weights["table"], symbol, starts)
            best = np.maximum.reduceat(response, begin, axis=0)
            features = chunk_means(best, first)
            error = (sigmoid(features @ weights["out"] + weights["bias"]) - y[rows]) / len(rows)
            gradients = {"out": features.T @ error, "bias": error.sum(keepdims=True)}
            # back through the pooling: a chunk passes its share to the half that holds its maximum
            count = np.maximum(1, np.diff(first) - 1)
            share = np.repeat((error / count)[:, None] * weights["out"][None, :], np.diff(first), axis=0)
            last = np.zeros(len(best), bool)
            last[first[1:] - 1] = True
            single = np.repeat(np.diff(first) == 1, np.diff(first))
            later = np.zeros(best.shape, bool)
            later[:-1] = best[1:] > best[:-1]
            later[last] = False
            give = share * ~(last & ~single)[:, None]
            to_half = give * ~later
            to_half[1:] += (give * later)[:-1]
            to_half *= best > 0
            table = np.zeros_like(weights["table"])
            ends = np.append(begin[1:], len(response))
            half, filt = np.nonzero(to_half)
            if len(half):
                place = np.array([response[begin[h] : ends[h]].argmax(axis=0) for h in range(len(begin))]) + begin[:, None]
                top = place[half, filt]
                for k in range(WIDTH):
                    np.add.at(table[k], (symbol[np.minimum(top + k, len(symbol) - 1)], filt), to_half[half, filt])
            table[:, PAD] = 0
            adam.step(gradients | {"table": table})
    return weights


def score_rows(weights: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability that each whole text of a block is good; an empty text gets the bias alone."""
    symbol, starts = symbols(data, offsets)
    begin, first = halves(starts, np.diff(offsets))
    best = np.maximum.reduceat(responses(weights["table"], symbol, starts), begin, axis=0)
    return sigmoid(chunk_means(best, first) @ weights["out"] + weights["bias"])


def trained_scorer(docs: DataFrame, labels: DataFrame, per_class: int):
    """A function that scores the texts of a block, learned from a bounded sample of the labels."""
    sample = training_sample(docs, labels, "quality", fold(F.col("doc_id"), FOLDS) != 0, per_class)
    constant = base_rate(sample["y"])
    if constant is not None:
        return lambda data, offsets: np.full(len(offsets) - 1, constant)
    weights = fit(sample["data"], sample["offsets"], sample["y"])
    return lambda data, offsets: score_rows(weights, data, offsets)


def quality_scores(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Score every document for quality.

    The network learns from a bounded sample (``per_class`` rows of each class)
    of the labels outside the held-out fold; if these show one class only, every
    text gets the same score.  Only the text is an input of the score; null
    counts as empty, and an empty text is scored like any other.  Repeated rows
    each get a result; other columns are ignored.

    Returns one row per document: doc_id, held_out, score (0 to 1, high: good),
    predicted (1 if score >= 0.3).
    """
    ship_package(spark)
    return scored(docs.select("doc_id", "text"), trained_scorer(docs, labels, per_class)).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def good_documents(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores as good.  Nothing shuffles."""
    ship_package(spark)
    rated = scored(docs, trained_scorer(docs, labels, per_class), name="_quality_score", keep_text=True)
    return rated.where(F.col("_quality_score") >= THRESHOLD).drop("_quality_score")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the stored labels."""
    return quality_scores(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
