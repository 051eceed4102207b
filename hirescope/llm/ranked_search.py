"""Ranked search of documents by the terms of benchmark items, over a compressed quadtree.

The documents of a block and their terms span a grid: a point is a term that
occurs in a document, its value the impact that the term gives the document.  A
quadtree over the grid stores, for every cell that is not empty, the largest
impact inside (rounded up, but exact for points), and one bit per quadrant that
tells which cells go on.  Rows are ordered by frequency and columns by length, so that cells hold like values.

A search follows the rows of all terms of an item down the tree at once.  The
cells that these rows meet in a range of documents bound the score of every
document there.  The most promising ranges are opened first; ranges whose bound
is below the best scores found so far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.io import read_table, ship_package, stored
from hirescope.llm.textblocks import hashed_words, identified, row_blocks, text_bytes

TOP = 50
BLOCK_BYTES = 2_000_000  # text whose grid is one tree
OPENED = 128  # document ranges opened at a time
FIRST_FILES = 2  # files of the index searched first, for scores that the others must reach
STEP = 4_096  # maxima of cells are kept as multiples of this in one byte; an impact is below a million
QUERY_TERMS = 500_000  # item terms searched in one pass over the index

#: Everything in ASCII but letters and digits separates terms.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

INDEX_SCHEMA = "doc_ids binary, terms binary, frequencies binary, levels array<long>, quadrants binary, maxima binary, impacts binary"


def term_blocks(batch: pa.RecordBatch, limit: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a batch with the hashed terms of their whole texts and the rows' offsets."""
    data, offsets = text_bytes(batch.column("text"))
    for lo, hi in row_blocks(offsets, limit):
        yield lo, hi, *hashed_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], SEPARATORS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_docs = n_terms = 0
    for batch in batches:
        for _, _, words, at in term_blocks(batch, BLOCK_BYTES):
            n_docs += int(np.count_nonzero(np.diff(at)))
            n_terms += len(words)
    yield pa.RecordBatch.from_pydict({"n_docs": [n_docs], "n_terms": [n_terms]})


def spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of 32-bit numbers."""
    x = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def grid_tree(ids: np.ndarray, words: np.ndarray, at: np.ndarray, n_docs: int, n_terms: int) -> dict | None:
    """The quadtree of one block of documents, as bytes; None if no document has a term."""
    length = np.diff(at)
    order = np.argsort(length, kind="stable")
    order = order[length[order] > 0]
    if not len(order):
        return None
    column = np.zeros(len(length), np.int64)
    column[order] = np.arange(len(order))
    terms, row = np.unique(words, return_inverse=True)
    points, count = np.unique(row * len(order) + np.repeat(column, length), return_counts=True)
    row, column = points // len(order), points % len(order)
    frequency = np.bincount(row)
    by_frequency = np.argsort(-frequency, kind="stable")
    place = np.empty_like(by_frequency)
    place[by_frequency] = np.arange(len(terms))
    spread_length = 50 + 50 * length[order] * n_docs // n_terms
    impact = 1_000_000_000 * count // (1000 * count + 20 * spread_length[column])

    code = spread(place[row]) << np.uint64(1) | spread(column)
    by_code = np.argsort(code)
    code, largest = code[by_code], impact[by_code].astype(np.int32)
    impacts, levels, quadrants, maxima = largest, [len(code)], [], []
    for _ in range(max(len(terms) - 1, len(order) - 1, 1).bit_length()):
        above = code >> np.uint64(2)
        first = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
        cell = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(code))))
        bits = np.zeros(4 * len(first), bool)
        bits[4 * cell + (code & np.uint64(3)).astype(np.int64)] = True
        code, largest = above[first], np.maximum.reduceat(largest, first)
        quadrants.append(bits)
        maxima.append((-(-largest // STEP)).astype(np.uint8))
        levels.append(len(first))
    return {
        "doc_ids": ids[order].tobytes(),
        "terms": terms[by_frequency].tobytes(),
        "frequencies": frequency[by_frequency].astype(np.int32).tobytes(),
        "levels": levels[::-1],
        "quadrants": np.packbits(np.concatenate(quadrants[::-1])).tobytes(),
        "maxima": np.concatenate(maxima[::-1]).tobytes(),
        "impacts": impacts.tobytes(),
    }


class Grid:
    """A stored quadtree, ready for descents.

    Cells of all levels are numbered from the root on; each level ends with an
    empty cell, to which all missing quadrants lead.
    """

    def __init__(self, found: dict):
        self.doc_ids = np.frombuffer(found["doc_ids"], np.int64)
        self.terms = np.frombuffer(found["terms"], np.uint64)
        levels = found["levels"]
        self.depth = len(levels) - 1
        bits = np.unpackbits(np.frombuffer(found["quadrants"], np.uint8))
        maxima = np.frombuffer(found["maxima"], np.uint8)
        self.largest = np.zeros(sum(levels) + len(levels), np.int64)
        self.child = np.zeros(4 * (sum(levels[:-1]) + self.depth), np.int32)
        start, cell = 0, 0
        for n, below in zip(levels[:-1], levels[1:], strict=True):
            after = start + n + 1
            target = np.full(4 * (n + 1), after + below, np.int32)
            target[:-4][bits[4 * cell : 4 * (cell + n)].astype(bool)] = after + np.arange(below)
            self.child[4 * start : 4 * after] = target
            self.largest[start : start + n] = maxima[cell : cell + n].astype(np.int64) * STEP
            start, cell = after, cell + n
        self.largest[start:-1] = np.frombuffer(found["impacts"], np.int32)
        # above this level, one cell is as wide as all documents
        self.top_level = self.depth - max(len(self.doc_ids) - 1, 0).bit_length()

    def rows(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms occur, and their rows."""
        order = np.argsort(self.terms)
        near = np.minimum(np.searchsorted(self.terms, terms, sorter=order), len(order) - 1)
        row = order[near]
        known = self.terms[row] == terms
        return known, row

    def start(self, rows: np.ndarray) -> np.ndarray:
        """The cell of each row at the level where ranges of documents begin."""
        cell = np.zeros(len(rows), np.int64)
        for level in range(self.top_level):
            cell = self.child[4 * cell + 2 * (rows >> (self.depth - 1 - level) & 1)]
        return cell

    def best(self, rows: np.ndarray, cells: np.ndarray, weights: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``top`` best documents that score ``least`` or more; equal scores by id."""
        scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        cells = cells[None, :]
        bound = self.largest[cells] @ weights
        level, column = np.array([self.top_level]), np.zeros(1, np.int64)
        least = max(least, 1)
        while len(bound):
            if len(bound) > OPENED:
                chosen = np.zeros(len(bound), bool)
                chosen[np.argpartition(-bound, OPENED)[:OPENED]] = True
            else:
                chosen = np.ones(len(bound), bool)
            done = chosen & (level == self.depth)
            if done.any():
                scores, ids = np.concatenate([scores, bound[done]]), np.concatenate([ids, self.doc_ids[column[done]]])
                if len(scores) > top:
                    order = np.lexsort((ids, -scores))[:top]
                    scores, ids = scores[order], ids[order]
                    least = max(least, int(scores[-1]))
            opened = chosen & ~done
            down = level[opened]
            step = 4 * cells[opened] + 2 * (rows[None, :] >> (self.depth - 1 - down)[:, None] & 1)
            new = np.concatenate([self.child[step], self.child[step + 1]])
            cells = np.concatenate([cells[~chosen], new])
            bound = np.concatenate([bound[~chosen], self.largest[new] @ weights])
            level = np.concatenate([level[~chosen], down + 1, down + 1])
            column = np.concatenate([column[~chosen], 2 * column[opened], 2 * column[opened] + 1])
            open_still = bound >= least
            cells, bound, level, column = cells[open_still], bound[open_still], level[open_still], column[open_still]
        order = np.lexsort((ids, -scores))[:top]
        return scores[order], ids[order]


def search_index(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, int]:
    """The stored index of all documents, and how many of them have a term.

    One row per block of documents; nothing shuffles.  The impact of a term
    depends on the average length of all documents, so these are counted first.
    """
    ship_package(spark)
    texts = identified(docs)
    n_docs, n_terms = texts.select("text").mapInArrow(_count, "n_docs long, n_terms long").agg(
        F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))
    ).first()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        names = ["doc_ids", "terms", "frequencies", "levels", "quadrants", "maxima", "impacts"]
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for lo, hi, words, at in term_blocks(batch, BLOCK_BYTES):
                if tree := grid_tree(ids[lo:hi], words, at, n_docs, n_terms):
                    yield pa.RecordBatch.from_arrays([pa.array([tree[n]], k) for n, k in zip(names, kinds, strict=True)], names)

    return stored(texts.mapInArrow(build, INDEX_SCHEMA), "search_index"), n_docs


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("item_id").to_numpy()
        for lo, hi, words, at in term_blocks(batch, BLOCK_BYTES):
            owner = np.repeat(ids[lo:hi], np.diff(at))
            yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(words.view(np.int64))], ["item_id", "term"])


def _frequencies(terms: np.ndarray):
    """Documents that hold each of the given terms, by partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, count in zip(batch.column("terms"), batch.column("frequencies"), strict=True):
                known = np.frombuffer(known.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(terms, known), len(terms) - 1)
                asked = terms[at] == known
                total[at[asked]] += np.frombuffer(count.as_buffer(), np.int32)[asked]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["nth", "df"])

    return run


def _search(items: np.ndarray, first: np.ndarray, term: np.ndarray, terms: np.ndarray, weights: np.ndarray, least: np.ndarray, top: int):
    """The best documents of each item in a partition's blocks; an item's terms are ``term[first[k]:first[k + 1]]``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            for k in range(batch.num_rows):
                grid = Grid({n: c[k].as_py() if n == "levels" else c[k].as_buffer() for n, c in zip(batch.schema.names, batch.columns, strict=True)})
                known, rows = grid.rows(terms)
                cells = grid.start(rows)
                for item in range(len(items)):
                    own = term[first[item] : first[item + 1]]
                    own = own[known[own]]
                    if not len(own):
                        continue
                    scores, ids = best.get(item, (np.zeros(0, np.int64),) * 2)
                    reach = max(int(least[item]), int(scores[-1]) if len(scores) == top else 0)
                    new = grid.best(rows[own], cells[own], weights[own], reach, top)
                    scores, ids = np.concatenate([scores, new[0]]), np.concatenate([ids, new[1]])
                    order = np.lexsort((ids, -scores))[:top]
                    best[item] = scores[order], ids[order]
        for item, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), items[item])), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"]
            )

    return run


def ranked_documents(spark: SparkSession, index: DataFrame, n_docs: int, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of every item, among all that the index holds.

    ``items`` has item_id and text; rows without an id are left out, and texts
    of one id are searched together.  Items are searched in slices of
    ``QUERY_TERMS`` terms, each in one pass over the stored index.  A few files go
    first: what they reach is the least that counts in all others.

    Returns item_id, rank (from 1), doc_id and score; equal scores are ranked by
    doc_id.  An item without a matching document has no row.
    """
    ship_package(spark)
    texts = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    asked = stored(texts.mapInArrow(_item_terms, "item_id long, term long").distinct(), "item_terms")
    first_files = spark.read.schema(index.schema).parquet(*index.inputFiles()[:FIRST_FILES]) if n_docs else index
    n_slices = asked.count() // QUERY_TERMS + 1
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for nth in range(n_slices):
        table = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_slices)) == nth).toArrow().sort_by([("item_id", "ascending"), ("term", "ascending")])
        if not table.num_rows:
            continue
        ids, first = np.unique(table.column("item_id").to_numpy(), return_index=True)
        terms, term = np.unique(table.column("term").to_numpy().view(np.uint64), return_inverse=True)
        counts = index.select("terms", "frequencies").mapInArrow(_frequencies(terms), "nth long, df long").groupBy("nth").agg(F.sum("df").alias("df")).toArrow()
        weights = np.zeros(len(terms), np.int64)
        for k, df in zip(counts.column("nth").to_pylist(), counts.column("df").to_pylist(), strict=True):
            weights[k] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        query = (ids, np.append(first, table.num_rows), term, terms, weights)
        least = np.zeros(len(ids), np.int64)
        schema = "item_id long, doc_id long, score long"
        early = first_files.mapInArrow(_search(*query, least, top), schema)
        reached = early.groupBy("item_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= top).toArrow()
        least[np.searchsorted(ids, reached.column("item_id").to_numpy())] = reached.column("least").to_numpy()
        found.append(index.mapInArrow(_search(*query, least, top), schema))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.unionByName, found)
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
        .select("item_id", "rank", "doc_id", "score")
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents of every benchmark item."""
    index, n_docs = search_index(spark, read_table(spark, data_dir, "documents"))
    return ranked_documents(spark, index, n_docs, read_table(spark, data_dir, "benchmark"))
