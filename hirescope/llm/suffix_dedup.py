"""Remove every passage of at least ``SPAN`` bytes that occurs earlier in the corpus.

All texts are searched as UTF-8 bytes.  Suffixes that share a long prefix must
meet in one task, without sending every suffix there:

1. Every window of ``SPAN`` bytes is assigned to the smallest hash of the byte
   sequences inside it, its anchor.  Equal windows have equal anchors.  Windows
   next to each other with one anchor form a piece of at most 168 bytes.
2. Pieces meet by anchor, as hashes only.  A piece that equals an earlier one is
   a repeat as a whole; a piece whose anchor is unique repeats nothing.
3. Only pieces that share an anchor but differ need their text.  They get an
   enhanced suffix array (suffix order, common-prefix lengths, preceding bytes).
   One scan with a stack walks its tree of common-prefix intervals; an interval
   whose occurrences follow different bytes is a maximal repeat, and comes out
   with all its occurrences.

Repeats longer than a piece come out as overlapping parts, which add up to the
whole.  Copies within a batch are settled before any shuffle, and anchors with very many
different pieces are split by single windows, so no common passage gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.io import read_table, ship_package, stored
from hirescope.llm.textblocks import BASE, byte_codes, identified, mix, row_blocks, span_hashes, text_bytes

SPAN = 100
GRAM = 32  # bytes of an anchor
WINDOW = SPAN - GRAM + 1  # anchors to choose from in a window; also the most windows in a piece
PIECE = SPAN + WINDOW - 1  # most bytes in a piece
CROWDED = 500  # different pieces of one anchor that a task compares at once
SORT_ROWS = 20_000  # suffixes sorted at once
PLACE = np.uint64((1 << 22) - 1)  # low bits of an anchor that hold its place while minima are taken

_PIECES = "anchor long, piece long, doc_id long, start int, n int"
_FOUND = "doc_id long, start int, n int, anchor long, crowded boolean"
_TEXTS = "key long, doc_id long, start int, n int, before int, text binary"
_SPANS = "doc_id long, start int, length int"


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields]
    )


def window_minimum(values: np.ndarray) -> np.ndarray:
    """Minimum of every ``WINDOW`` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= WINDOW:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (WINDOW - size)], values[WINDOW - size :])


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every piece of a block of texts: anchor, row, start in the block, number of windows,
    and whether its anchor occurs twice in it (as in periodic text)."""
    empty = np.zeros(0, np.int64)
    if len(data) < SPAN:
        return np.zeros(0, np.uint64), empty, empty, empty, empty.astype(bool)
    gram, step, size = byte_codes()[data], np.uint64(BASE), 1
    while size < GRAM:
        gram = gram[:-size] * step + gram[size:]
        step = np.uint64(int(step) ** 2 % 2**64)
        size *= 2
    # the low bits hold the place, so that the minimum also tells where its leftmost (rightmost) occurrence is
    gram = mix(gram) & ~PLACE
    place = np.arange(len(gram), dtype=np.uint64) & PLACE
    leftmost, rightmost = window_minimum(gram | place), window_minimum(gram | (PLACE - place))
    least = leftmost & ~PLACE
    # windows that cross the end of a text belong to no piece
    lengths = np.diff(offsets)
    count = np.maximum(lengths - SPAN + 1, 0)
    first = np.zeros(len(least) + 1, bool)
    first[1:-1] = least[1:] != least[:-1]
    has = count > 0
    first[offsets[:-1][has]] = True
    first[(offsets[:-1] + count)[has]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(least))
    row = np.searchsorted(offsets, starts, "right") - 1
    inside = (starts < len(least)) & (starts - offsets[np.minimum(row, len(lengths) - 1)] < count[np.minimum(row, len(lengths) - 1)])
    starts, ends, row = starts[inside], ends[inside], row[inside]
    # cut long runs of one anchor (periodic text)
    parts = -(-(ends - starts) // WINDOW)
    of = np.repeat(np.arange(len(starts)), parts)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = starts[of] + nth * WINDOW
    n = np.minimum(ends[of] - begin, WINDOW)
    twice = leftmost[begin] & PLACE != PLACE - (rightmost[begin + n - 1] & PLACE)
    return least[begin], row[of], begin, n, twice


def repeats_inside(data: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that repeat an earlier window of their own piece: piece, first window, number."""
    piece = np.repeat(np.arange(len(n)), n)
    nth = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    place = start[piece] + nth
    order, new = _first_of_each(piece, span_hashes(data, place, place + SPAN, byte_codes()), nth)
    later = np.zeros(len(piece) + 1, bool)
    later[order] = ~new
    opens = later[:-1].copy()
    opens[1:] &= ~(later[:-2] & (piece[1:] == piece[:-1]))
    closes = later[:-1].copy()
    closes[:-1] &= ~(later[1:-1] & (piece[1:] == piece[:-1]))
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    return piece[first], nth[first], last - first + 1


def _first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the keys, and which rows open a new value of the first two keys.

    Rows equal in all keys (a repeated row) count once.
    """
    order = np.lexsort(keys[::-1])
    new, fresh = np.ones(len(order), bool), np.ones(len(order), bool)
    for nth, key in enumerate(keys):
        ranked = key[order]
        change = ranked[1:] != ranked[:-1]
        fresh[1:] = change | (fresh[1:] if nth else False)
        if nth < 2:
            new[1:] = fresh[1:]
    return order[fresh], new[fresh]


def _settled(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Windows known to repeat.  They travel under their document's hash, so that they spread evenly."""
    spread = mix(doc.astype(np.int64).view(np.uint64)).view(np.int64)
    return _batch(_PIECES, [spread, np.zeros(len(doc), np.int64), doc, start, -n])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed pieces of each text; copies within the batch are settled here (negative ``n``)."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        found = []
        for lo, hi in row_blocks(offsets):
            part, own = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
            anchor, row, start, n, twice = pieces(part, own)
            if len(anchor):
                whole = span_hashes(part, start, start + n + SPAN - 1, byte_codes())
                found.append((anchor.view(np.int64), whole.view(np.int64), ids[row + lo], start - own[row], n))
            if twice.any():
                at, first, count = repeats_inside(part, start[twice], n[twice])
                doc = ids[row[twice][at] + lo]
                yield _settled(doc, (start - own[row])[twice][at] + first, count)
        if not found:
            continue
        anchor, whole, doc, start, n = (np.concatenate(x) for x in zip(*found, strict=True))
        order, new = _first_of_each(anchor, whole, doc, start)
        heads, later = order[new], order[~new]
        yield _batch(_PIECES, [anchor[heads], whole[heads], doc[heads], start[heads], n[heads]])
        yield _settled(doc[later], start[later], n[later])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pieces of some anchors: later copies are repeats, anchors with different pieces stay open."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None:
        return
    anchor, whole, doc, start, n = (table.column(c).to_numpy() for c in ("anchor", "piece", "doc_id", "start", "n"))
    settled = n < 0
    yield _batch(_FOUND, [doc[settled], start[settled], -n[settled], pa.nulls(int(settled.sum())), np.zeros(settled.sum(), bool)])
    anchor, whole, doc, start, n = (x[~settled] for x in (anchor, whole, doc, start, n))
    order, new = _first_of_each(anchor, whole, doc, start)
    later = order[~new]
    yield _batch(_FOUND, [doc[later], start[later], n[later], pa.nulls(len(later)), np.zeros(len(later), bool)])
    heads = order[new]
    _, at, different = np.unique(anchor[heads], return_inverse=True, return_counts=True)
    different = different[at]
    heads, different = heads[different > 1], different[different > 1]
    yield _batch(_FOUND, [doc[heads], start[heads], n[heads], anchor[heads], different > CROWDED])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the open pieces; pieces of crowded anchors are sent window by window."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        lists = batch.column("open")
        row = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        start, n, anchor, crowded = (
            lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("start", "n", "anchor", "crowded")
        )
        key, doc, at, count = anchor[~crowded], row[~crowded], start[~crowded], n[~crowded]
        settled = np.zeros(len(key), bool)
        if crowded.any():
            of = np.repeat(np.flatnonzero(crowded), n[crowded])
            nth = np.arange(len(of)) - np.repeat(np.cumsum(n[crowded]) - n[crowded], n[crowded])
            begin = start[of] + nth
            place = offsets[row[of]] + begin
            hashes = np.concatenate(
                [
                    span_hashes(data[offsets[lo] : offsets[hi]], own, own + SPAN, byte_codes())
                    for lo, hi in row_blocks(offsets)
                    for own in [place[(row[of] >= lo) & (row[of] < hi)] - offsets[lo]]
                ]
            ).view(np.int64)
            order, new = _first_of_each(hashes, hashes, ids[row[of]], begin)
            # windows repeated within the batch are settled: few rows once they are merged
            ordinal, run, length = merged_spans(row[of][order[~new]], begin[order[~new]], np.full((~new).sum(), SPAN))
            key = np.concatenate([key, hashes[order[new]], mix(ids[ordinal].astype(np.int64).view(np.uint64)).view(np.int64)])
            doc = np.concatenate([doc, row[of][order[new]], ordinal])
            at = np.concatenate([at, begin[order[new]], run])
            count = np.concatenate([count, np.ones(new.sum(), np.int64), length - SPAN + 1])
            settled = np.arange(len(key)) >= len(key) - len(ordinal)
        place = offsets[doc] + at
        before = np.where(at > 0, data[np.maximum(place - 1, 0)].astype(np.int64), -1) if len(data) else at
        raw = data.tobytes()
        texts = [None if s else raw[p : p + c + SPAN - 1] for p, c, s in zip(place.tolist(), count.tolist(), settled.tolist(), strict=True)]
        yield _batch(_TEXTS, [key, ids[doc], at, count, before, texts])


def maximal_repeats(texts: np.ndarray, lengths: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of ``SPAN`` bytes or more among suffixes: length and all occurrences.

    ``texts`` holds one zero-padded suffix per row, ``before`` the byte in front
    of it (-1: none to compare, which counts as different from any other).
    """
    order = np.argsort(lengths, kind="stable")
    fixed = np.ascontiguousarray(texts[order]).view(f"S{texts.shape[1]}").ravel()
    order = order[np.argsort(fixed, kind="stable")]
    ranked, size = texts[order], lengths[order]
    differs = ranked[1:] != ranked[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), texts.shape[1])
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    left = before[order]
    varied = np.concatenate([[0], np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0) | (left[:-1] < 0))])
    stack: list[tuple[int, int]] = []  # common-prefix length and first suffix of the open intervals
    for i, length in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            if varied[i] > varied[first]:
                yield depth, order[first : i + 1]
        if length >= SPAN and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def merged_spans(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes as fewer spans: overlapping and touching spans of a document become one."""
    _, nth = np.unique(doc, return_inverse=True)
    begin = nth.astype(np.int64) * 2**32 + start
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(begin[order] + length[order])
    opens = np.ones(len(begin), bool)
    opens[1:] = begin[1:] > end[:-1]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(begin)) - 1
    return doc[order[first]], start[order[first]], end[last] - begin[first]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later occurrences of every maximal repeat among the pieces of some anchors."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    settled = table.column("text").combine_chunks().is_null().to_numpy(zero_copy_only=False)
    doc, start, n, before = (table.column(c).to_numpy() for c in ("doc_id", "start", "n", "before"))
    yield _batch(_SPANS, [doc[settled], start[settled], n[settled] + SPAN - 1])
    data, offsets = text_bytes(table.column("text"))
    # every window start, and only those whose window occurs again
    piece = np.repeat(np.arange(len(n)), np.where(settled, 0, n))
    counts = np.where(settled, 0, n)
    nth = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = offsets[piece] + nth
    hashes = np.concatenate(
        [np.zeros(0, np.uint64)]
        + [
            span_hashes(data[offsets[lo] : offsets[hi]], own, own + SPAN, byte_codes())
            for lo, hi in row_blocks(offsets)
            for own in [place[np.searchsorted(piece, lo) : np.searchsorted(piece, hi)] - offsets[lo]]
        ]
    )
    anchor = table.column("key").to_numpy()[piece]
    _, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[at] > 1)
    again = again[np.argsort(anchor[again], kind="stable")]
    # equal windows have one anchor: cut between anchors only
    edges = np.flatnonzero(np.diff(anchor[again])) + 1
    lo = 0
    padded = np.append(data, np.zeros(PIECE, np.uint8))
    while lo < len(again):
        later = edges[edges >= lo + SORT_ROWS]
        hi = int(later[0]) if len(later) else len(again)
        mine = again[lo:hi]
        lengths = offsets[piece[mine] + 1] - place[mine]
        texts = np.lib.stride_tricks.sliding_window_view(padded, PIECE)[place[mine]]
        texts[np.arange(PIECE) >= lengths[:, None]] = 0
        # the first window of a piece may continue to the left in another piece
        left = np.where(nth[mine] > 0, padded[place[mine] - 1].astype(np.int64), -1)
        docs, starts = doc[piece[mine]], start[piece[mine]] + nth[mine]
        found = []
        for length, occurrences in maximal_repeats(texts, lengths, left):
            first = occurrences[np.lexsort((starts[occurrences], docs[occurrences]))[0]]
            rest = occurrences[(docs[occurrences] != docs[first]) | (starts[occurrences] != starts[first])]
            found.append((docs[rest], starts[rest], np.full(len(rest), length)))
        if found:
            yield _batch(_SPANS, list(merged_spans(*(np.concatenate(x) for x in zip(*found, strict=True)))))
        lo = hi


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc_id, start, length in bytes) that also start earlier; they overlap and cover all such bytes."""
    found = stored(docs.mapInArrow(_cut, _PIECES).repartition("anchor").mapInArrow(_meet, _FOUND), "repeated_pieces")
    whole = found.where("anchor is null").select("doc_id", "start", (F.col("n") + SPAN - 1).cast("int").alias("length"))
    unsettled = found.where("anchor is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n", "anchor", "crowded")).alias("open")
    )
    texts = docs.join(unsettled, "doc_id").select("doc_id", "text", "open").mapInArrow(_texts, _TEXTS)
    return whole.unionByName(texts.repartition("key").mapInArrow(_repeats, _SPANS))


def _remove(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for k, own in enumerate(batch.column("spans")):
                text = data[offsets[k] : offsets[k + 1]]
                depth = np.zeros(len(text) + 1, np.int32)
                if own.is_valid:
                    starts, lengths = (own.values.field(f).to_numpy() for f in ("start", "length"))
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, starts + lengths, -1)
                gone = np.cumsum(depth[:-1]) > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = text[~gone].tobytes()
                rows.append((len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", *names]
            )

    return run


def without_repeats(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True
) -> DataFrame:
    """Cut every byte covered by a ``SPAN``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or sooner in the same
    document.  Strings are compared in the input, not in what is left, and never
    cross documents.  A null text counts as empty; texts shorter than ``SPAN``
    bytes stay whole.  Repeated rows of one id count as one document and get the
    same result; rows without an id are left out; other columns are ignored.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans (removed
    runs), kept_sha256 (lower-case hex) and kept_text (the remaining bytes; a
    removed run may end inside a character; null unless ``with_text``).
    """
    ship_package(spark)
    texts = identified(docs, id_col, text_col)
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove(with_text),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document after removing passages that occur earlier."""
    return without_repeats(spark, read_table(spark, data_dir, "documents"), with_text=False).drop("kept_text")
