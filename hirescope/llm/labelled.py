"""Shared parts of the text classifiers: labelled texts, sums over tasks, Adam, and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.io import BROADCAST_ROWS, stored
from hirescope.llm.textblocks import row_blocks, text_bytes

#: Characters of sampled text per class, whatever the length of its texts.
SAMPLE_CHARS = 12_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text, *extra, y): every text whose label may be learned from.

    Texts stay where they are unless there are too many labels to broadcast; then
    the result is stored, since learning reads it several times.
    """
    known = labels.where(usable).select("doc_id", F.col(label).cast("int").alias("y")).where("y in (0, 1)")
    texts = docs.select("doc_id", "text", *extra)
    if known.count() <= BROADCAST_ROWS:
        return texts.join(F.broadcast(known), "doc_id")
    return stored(texts.join(known, "doc_id"), "labelled_texts")


PIECE = 1 << 14  # values of a vector that are added up together


def summed(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """The sum of the vectors that ``work`` makes of each task's rows (None: nothing to add).

    Spark adds them up piece by piece, so only the sum reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = work(batches)
        for at in range(0, 0 if vector is None else len(vector), PIECE):
            part = pa.array([vector[at : at + PIECE].astype(np.float32)], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([TaskContext.get().partitionId()]), part], ["at", "task", "part"])

    def add(parts: pa.Table) -> pa.Table:
        # always in the same order, so that equal input gives equal sums
        vectors = parts.sort_by("task").column("part").combine_chunks()
        total = vectors.flatten().to_numpy().reshape(len(vectors), -1).sum(axis=0, dtype=np.float64)
        return pa.table({"at": parts.column("at")[:1], "part": pa.array([total.astype(np.float32)], pa.list_(pa.float32()))})

    pieces = rows.mapInArrow(run, "at long, task long, part array<float>").groupBy("at").applyInArrow(add, "at long, part array<float>")
    found = pieces.toArrow().sort_by("at").column("part").combine_chunks()
    return found.flatten().to_numpy() if len(found) else None


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int, extra: tuple[str, ...] = ()
) -> dict[str, np.ndarray]:
    """At most ``per_class`` labelled texts of each class, chosen by a hash of their id.

    ``usable`` says which label rows may be learned from.  Texts are taken in
    hash order until a class has ``SAMPLE_CHARS`` characters, so the sample fits
    the driver at any corpus size and with texts of any length.  A class whose
    first text alone is longer than that is an error, not an empty class.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id")
    usable_labels = labels.where(usable).select(F.col("doc_id").alias("sample_id"), F.col(label).cast("int").alias("y"), order.alias("o"))
    parts = [usable_labels.where(F.col("y") == y).orderBy("o", "sample_id").limit(per_class) for y in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    so_far = Window.partitionBy("y").orderBy("o", "doc_id", size).rowsBetween(Window.unboundedPreceding, 0)
    texts = (
        docs.select("doc_id", "text", *extra)
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("sample_id"))
        .withColumn("chars", F.sum(size).over(so_far))
        .withColumn("nth", F.row_number().over(so_far))
    )
    # the first text of a class always comes along, without its content if that is too long
    fits = F.col("chars") <= SAMPLE_CHARS
    table = (
        texts.where(fits | (F.col("nth") == 1))
        .select("doc_id", F.when(fits, F.col("text")).alias("text"), "y", *extra, fits.alias("fits"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not all(table.column("fits").to_pylist()):
        raise ValueError(f"a labelled text is longer than the whole sample of its class ({SAMPLE_CHARS:,} characters)")
    data, offsets = text_bytes(table.column("text"))
    found = {"data": data, "offsets": offsets, "y": table.column("y").to_numpy().astype(np.float32)}
    return found | {name: np.array(table.column(name).to_pylist(), object) for name in extra}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam updates over a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.t = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in gradients.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            m, v = self.first[k] / (1 - 0.9**self.t), self.second[k] / (1 - 0.999**self.t)
            self.weights[k] -= self.rate * m / (np.sqrt(v) + 1e-7)


def scored(
    docs: DataFrame, score_rows: Callable[[np.ndarray, np.ndarray], np.ndarray], name: str = "score", keep_text: bool = False
) -> DataFrame:
    """``docs`` with the score of every whole text; ``score_rows`` takes a block's bytes and row offsets.

    Rows stay where they are: nothing shuffles.
    """
    columns = [(n, t) for n, t in docs.dtypes if keep_text or n != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            scores = [
                score_rows(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                for lo, hi in row_blocks(offsets)
            ]
            score = np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n, _ in columns), pa.array(score)], [*(n for n, _ in columns), name]
            )

    fields = ", ".join(f"`{n}` {t}" for n, t in [*columns, (name, "double")])
    return docs.mapInArrow(run, fields)


def base_rate(y: np.ndarray) -> float | None:
    """The score of every text when the labels show one class or none at all; else None."""
    return None if 0 < y.sum() < len(y) else float((y.sum() + 1) / (len(y) + 2))
