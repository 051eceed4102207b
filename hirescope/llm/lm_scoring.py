"""Score texts with a stupid-backoff bigram model counted over the whole corpus.

S(word | previous) = c(previous word) / c(previous) where the pair occurs in
some other document, else 0.4 * c(word) / N.  Leaving the scored document's own
pairs out keeps a text from confirming itself.

Counts and lookups are relational.  Word counts form one table; its most
frequent words, a bounded number, get short ids known to every task.  Word
pairs are partitioned by hash: each partition counts its pairs and scores them
in place.  Less frequent words are looked up by a join with the count table.
Partial sums are added up per document.  Pairs travel as packed columns, several bytes a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.io import read_table, ship_package, stored
from hirescope.llm.textblocks import BASE, hashed_words, identified, mix, row_blocks, text_bytes

BACKOFF = 0.4
HEAD_WORDS = 1 << 19  # words whose counts every task knows (8 MB)
RARE = np.uint64(1 << 63)  # marks a word given by its hash instead of its id


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, word hashes (without the top bit) and word offsets, block by block."""
    data, offsets = text_bytes(batch.column("text"))
    ids = batch.column("doc_id").to_numpy()
    for lo, hi in row_blocks(offsets):
        words, at = hashed_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        yield ids[lo:hi], words >> np.uint64(1), at


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [words for _, words, _ in _words(batch)]
        word, n = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def pack(columns: list[np.ndarray]) -> bytes:
    """64-bit columns with all first bytes together, then all second bytes, and so on: small values compress away."""
    return b"".join(c.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)


def unpack(blob: bytes, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(blob, np.uint8).reshape(n_columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _known(words: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Id of each frequent word, marked hash of each other word."""
    if not len(head):
        return words | RARE
    at = np.minimum(np.searchsorted(head, words), len(head) - 1)
    return np.where(head[at] == words, at.astype(np.uint64), words | RARE)


def _pair_up(shared, parts: int):
    """Word pairs of each block with their document and number there, packed by partition of the pair's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = shared.value[0]
        for batch in batches:
            for ids, words, at in _words(batch):
                if not len(words):
                    continue
                known = _known(words, head)
                row = np.repeat(np.arange(len(ids)), np.diff(at))
                # the first word of a text has no previous word: id 2**62
                previous = np.concatenate([[np.uint64(1 << 62)], known[:-1]])[: len(known)]
                previous[at[:-1][np.diff(at) > 0]] = np.uint64(1 << 62)
                part = (mix(previous * np.uint64(BASE) + known) % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((row, known, previous, part))
                a, b, r, p = previous[order], known[order], row[order], part[order]
                new = np.ones(len(a), bool)
                new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (r[1:] != r[:-1])
                first = np.flatnonzero(new)
                n = np.diff(np.append(first, len(a)))
                a, b, doc, p = a[first].view(np.int64), b[first].view(np.int64), ids[r[first]], p[first]
                cuts = np.flatnonzero(np.diff(p, prepend=-1))
                ends = np.append(cuts[1:], len(p))
                blobs = [pack([c[lo:hi] for c in (a, b, doc, n)]) for lo, hi in zip(cuts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(p[cuts], pa.int64()), pa.array(blobs, pa.binary())], ["part", "pairs"])

    return run


def _resolve(shared):
    """Count the pairs of a partition, score them, and ask for the counts of less frequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, counts, total = shared.value
        blobs = [unpack(blob.as_buffer(), 4) for batch in batches for blob in batch.column("pairs")]
        if not blobs:
            return
        a, b, doc, n = np.concatenate(blobs, axis=1)
        del blobs
        order = np.lexsort((b, a))
        a, b, doc, n = a[order], b[order], doc[order], n[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        others = np.add.reduceat(n, np.flatnonzero(new))[np.cumsum(new) - 1] - n
        seen = (others > 0) & (a != 1 << 62)
        # what is left to look up: the previous word's count below, or the word's own above
        word, sign = np.where(seen, a, b), np.where(seen, -1, 1)
        value = np.where(seen, np.log(np.maximum(others, 1)), np.log(BACKOFF / max(total, 1)))
        frequent = word >= 0
        value[frequent] += sign[frequent] * np.log(counts[word[frequent]])
        docs, at = np.unique(doc, return_inverse=True)
        sums = np.bincount(at, weights=value * n)
        rare = ~frequent
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([docs, doc[rare]])),
                pa.array(np.concatenate([sums, (sign * n)[rare]])),
                pa.array(np.concatenate([docs, word[rare] & np.int64(2**63 - 1)]), mask=np.arange(len(docs) + rare.sum()) < len(docs)),
            ],
            ["doc_id", "value", "word"],
        )

    return run


def language_model_scores(
    spark: SparkSession, docs: DataFrame, head_words: int = HEAD_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Mean log score per word of every document under the corpus's own bigram model.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    The first word of a text backs off to its own frequency.  A null, empty or
    blank text has no words and a null score.  Rows without an id are left out;
    all rows of one id add up, words and scores alike; other columns are ignored.

    Returns one row per document: doc_id, n_words, log_score (sum), mean_log_score.
    """
    ship_package(spark)
    texts = identified(docs, id_col, text_col)
    words = stored(
        texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts"
    )
    total = words.agg(F.sum("n")).first()[0] or 0
    head = words.orderBy(F.desc("n"), "word").limit(head_words).toArrow().sort_by("word")
    shared = spark.sparkContext.broadcast(
        (head.column("word").to_numpy().view(np.uint64), head.column("n").to_numpy().astype(np.float64), total)
    )
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(
        texts.mapInArrow(_pair_up(shared, parts), "part long, pairs binary")
        .repartition("part")
        .mapInArrow(_resolve(shared), "doc_id long, value double, word long"),
        "pair_scores",
    )
    looked_up = (
        found.where("word is not null").join(words, "word").select("doc_id", (F.col("value") * F.log("n")).alias("value"))
    )
    sums = (
        found.where("word is null").select("doc_id", "value").unionByName(looked_up)
        .groupBy("doc_id").agg(F.sum("value").alias("log_score"))
    )
    n_words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")).cast("long")
    return (
        texts.groupBy("doc_id").agg(F.sum(n_words).alias("n_words"))
        .join(sums, "doc_id", "left")
        .select("doc_id", "n_words", "log_score", (F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document against the whole corpus."""
    return language_model_scores(spark, read_table(spark, data_dir, "documents"))
