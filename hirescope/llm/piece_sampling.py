"""SentencePiece encoding with several distinct sampled segmentations per text, and decoding.

The lattice of a text holds every way to write it with pieces of the vocabulary;
a character that is no piece is written in byte pieces.  No piece reaches over
the start of a word, so each distinct word of a block gets its lattice once, and
the probability of a text's segmentation is the product over its words.
Backward sums over a lattice give the probability of each next piece.

Segmentations are drawn without replacement by Gumbel top-k: every region of the
lattice has a perturbed log-probability, the largest among its segmentations.
A* search always opens the region with the largest value: the segmentation that
has this value is the next sample, and the alternatives left beside its path
become new regions.  The noise is seeded by the row's key, so a row gets the
same samples wherever and however often it is processed.
"""

from __future__ import annotations

import heapq
import math
import os
import random
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.io import read_table, ship_package
from hirescope.llm.textblocks import BASE, byte_codes, identified, mix, row_blocks, span_hashes, text_bytes

SAMPLES = 2
SHARPNESS = 1.0  # powers of the piece probabilities; larger stays closer to the model's own pieces
LATTICE_BYTES = 250_000  # text whose lattice is in memory at one time
WORD_END = 255  # a byte that UTF-8 never uses
SPACE_MARK = "▁"


def model_bytes(path: str | None = None) -> bytes:
    """The model file; ``path`` defaults to the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of many ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Pieces:
    """The vocabulary as arrays: bytes and log-probabilities, a trie, and the pieces that can start at a place.

    The longest piece at a place decides which others start there: its prefixes.
    They form one choice; choices 0 to 255 are single byte pieces.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = model.get_piece_size()
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(n)]
        names = [model.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(n)]
        raw = [
            names[i].encode() if plain[i] else bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else b"" for i in range(n)
        ]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.length = np.array([len(r) for r in raw])
        self.start = np.cumsum(self.length) - self.length
        # merge order stands in for frequency rank: a Zipf law gives log-probabilities
        rank = np.array([max(0.0, -model.get_score(i)) for i in range(n)])
        log_p = -SHARPNESS * np.log(rank + 10)
        log_p -= np.log(np.exp(log_p).sum())

        known = {names[i]: i for i in range(n) if plain[i]}
        byte = {raw[i][0]: i for i in range(n) if model.is_byte(i)}
        choices = [[byte[b]] if b in byte else [] for b in range(256)]
        nodes, choice_at = {b"": 0}, [-1]
        steps = []
        for name in sorted(known):  # a prefix comes before the longer pieces
            found = [known[name[:k]] for k in range(len(name), 0, -1) if name[:k] in known]
            text = name.encode()
            if name[0] not in known:
                found.append(byte[text[0]])
            for k in range(1, len(text) + 1):
                if text[:k] not in nodes:
                    before = nodes[text[: k - 1]]
                    steps.append((before, text[k - 1], len(choice_at)))
                    nodes[text[:k]] = len(choice_at)
                    choice_at.append(choice_at[before])
            choice_at[nodes[text]] = len(choices)
            choices.append(found)
        self.next = np.zeros((len(choice_at), 256), np.min_scalar_type(len(choice_at)))
        before, value, after = np.array(steps).T
        self.next[before, value] = after
        self.choice_at = np.array(choice_at, np.int32)
        self.choice_size = np.array([len(c) for c in choices])
        self.choice_start = np.cumsum(self.choice_size) - self.choice_size
        self.choice_piece = np.array([i for c in choices for i in c], np.int32)
        self.choice_length = self.length[self.choice_piece]
        self.choice_log_p = log_p[self.choice_piece]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of a piece sequence, without the space that stands before the first word."""
        parts = [ids[k : k + LATTICE_BYTES] for k in range(0, len(ids), LATTICE_BYTES)]
        return np.concatenate([self.raw[:0], *(self.raw[ranges(self.start[p], self.length[p])] for p in parts)])[1:]


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Pieces:
    """The pieces of a model, read once per process."""
    return Pieces(model)


class Path(NamedTuple):
    """Consecutive edges of a lattice, with the piece, log-probability and end-of-word mark of each."""

    edge: np.ndarray
    piece: np.ndarray
    log_q: np.ndarray
    last: np.ndarray

    def part(self, begin: int, end: int) -> Path:
        return Path(*(values[begin:end] for values in self))


def joined(paths: list[Path]) -> Path:
    return Path(*(np.concatenate(values) for values in zip(*paths, strict=True)))


class Lattice:
    """All segmentations of a block of texts, and random draws from them.

    A word is a run of spaces with what follows up to the next space.  Nodes are
    the places in distinct words, ordered by their distance from the word's end,
    so the backward sums of all words grow together; the first ``n_words`` nodes
    are the ends.  Edges are pieces, grouped by the node where they start.
    A text gets a space before its first word, unless it is ``inner``: a later
    part of a text, cut where a word starts.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, offsets: np.ndarray, inner: bool = False):
        filled = (np.diff(offsets) > 0) & (not inner)
        text = np.insert(data, offsets[:-1][filled], 32)
        rows = offsets + np.concatenate([[0], np.cumsum(filled)])
        space = text == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[rows[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(text))[: len(starts)]
        self.row_words = np.searchsorted(starts, rows)
        _, first, back = np.unique(span_hashes(text, starts, ends, byte_codes()), return_index=True, return_inverse=True)
        order = first[np.argsort((starts - ends)[first], kind="stable")]  # longest first
        rank = np.zeros(len(starts), np.int64)
        rank[order] = np.arange(len(order))
        word = rank[first][back]
        length = (ends - starts)[order]
        self.n_words = len(order)
        self._build(pieces, text, starts[order], length)
        self.top = self.level[length[word]] + word

    def _build(self, pieces: Pieces, text: np.ndarray, starts: np.ndarray, length: np.ndarray) -> None:
        n_words, longest = self.n_words, int(length.max(initial=0))
        text = np.append(text, np.uint8(WORD_END))[ranges(starts, length + 1)]
        ends = np.cumsum(length + 1) - 1
        text[ends] = WORD_END
        per_level = np.searchsorted(-length, -np.arange(1, longest + 1), "right")
        self.level = level = np.concatenate([[0], n_words + np.cumsum(per_level) - per_level, [n_words + per_level.sum()]])
        distance = np.repeat(np.arange(1, longest + 1), per_level)
        word = ranges(np.zeros(longest, np.int64), per_level)
        place = ends[word] - distance
        # follow the trie from every place as far as it goes
        reached = pieces.next[0, text[place]]
        live = np.flatnonzero(reached)
        at, now = place[live], reached[live]
        while len(live):
            at += 1
            now = pieces.next[now, text[at]]
            on = now > 0
            live, at, now = live[on], at[on], now[on]
            reached[live] = now
        choice = pieces.choice_at[reached]
        choice = np.where(choice < 0, text[place], choice)
        size = pieces.choice_size[choice]
        self.first = np.concatenate([np.zeros(n_words, np.int64), np.cumsum(size) - size, [size.sum()]])
        edge = ranges(pieces.choice_start[choice], size)
        self.piece = pieces.choice_piece[edge]
        self.target = level[np.repeat(distance, size) - pieces.choice_length[edge]]
        self.target += np.repeat(word, size)
        log_q = pieces.choice_log_p[edge]
        self.q = np.empty(len(log_q))
        total = np.zeros(n_words + len(place))  # log of the backward sums
        for k in range(1, longest + 1):
            lo, hi = level[k], level[k + 1]
            a, b = self.first[lo], self.first[hi]
            own, sizes = self.first[lo:hi] - a, size[lo - n_words : hi - n_words]
            value = log_q[a:b]
            value += total[self.target[a:b]]
            scale = value[own]
            value -= np.repeat(scale, sizes)
            share = np.exp(value, out=self.q[a:b])
            whole = np.add.reduceat(share, own)
            share /= np.repeat(whole, sizes)
            whole = np.log(whole)
            value -= np.repeat(whole, sizes)
            total[lo:hi] = scale + whole
        # near 1 a probability is known best by what the other pieces have
        likely = np.flatnonzero(self.q > 0.5)
        if len(likely):
            rest = self.q.copy()
            rest[likely] = 0
            others = np.add.reduceat(rest, self.first[n_words:-1])
            log_q[likely] = np.log1p(-others[np.repeat(np.arange(len(size), dtype=np.int32), size)[likely]])
        self.log_q = log_q

    def path(self, edges: np.ndarray) -> Path:
        return Path(edges, self.piece[edges], self.log_q[edges], self.target[edges] < self.n_words)

    def draw(self, seeds: np.ndarray, first_word: int = 0) -> tuple[Path, np.ndarray]:
        """A random segmentation of every text, end to end, and the offsets of the words in it.

        What a word gets depends on the text's seed and the word's number, counted from ``first_word``.
        """
        words = np.diff(self.row_words)
        number = ranges(np.full(len(words), first_word), words).astype(np.uint64)
        state = mix(np.repeat(seeds, words) + number * np.uint64(BASE))
        node, live, steps = self.top, np.arange(len(self.top)), []
        while len(live):
            state = mix(state + np.uint64(BASE))
            left = (state >> np.uint64(11)) * 2.0**-53
            edge, last = self.first[node], self.first[node + 1] - 1
            left -= self.q[edge]
            on = np.flatnonzero((left >= 0) & (edge < last))
            while len(on):
                edge[on] += 1
                left[on] -= self.q[edge[on]]
                on = on[(left[on] >= 0) & (edge[on] < last[on])]
            steps.append((live, edge))
            node = self.target[edge]
            going = node >= self.n_words
            node, live, state = node[going], live[going], state[going]
        count = np.zeros(len(self.top) + 1, np.int64)
        for k, (live, _) in enumerate(steps, 1):
            count[live + 1] = k
        start = np.cumsum(count)
        edges = np.zeros(start[-1], np.int64)
        for k, (live, edge) in enumerate(steps):
            edges[start[live] + k] = edge
        return self.path(edges), start

    def others(self, taken: int) -> tuple[list[int], list[float]]:
        """The other edges that start where ``taken`` does, and their probabilities."""
        node = int(np.searchsorted(self.first, taken, "right")) - 1
        found = [e for e in range(self.first[node], self.first[node + 1]) if e != taken and self.q[e] > 0]
        return found, [float(self.q[e]) for e in found]

    def finish(self, edge: int, noise: random.Random) -> Path:
        """``edge`` and a random way from there to the end of its word."""
        path = [edge]
        while (node := int(self.target[path[-1]])) >= self.n_words:
            edge, last, left = int(self.first[node]), int(self.first[node + 1]) - 1, noise.random()
            while edge < last and (left := left - self.q[edge]) >= 0:
                edge += 1
            path.append(edge)
        return self.path(np.array(path))


class LongLattice:
    """The lattice of one text of any length, in parts cut at word starts, which no piece crosses.

    Only one part is in memory at a time.  All draws are made in one pass over
    the parts; an edge has its part's first number added to its own.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, seeds: list[np.ndarray]):
        self.pieces, self.data, self.held = pieces, data, (-1, None)
        starts = np.flatnonzero((data[1:] == 32) & (data[:-1] != 32)) + 1
        near = np.searchsorted(starts, np.arange(LATTICE_BYTES, len(data), LATTICE_BYTES))
        self.cuts = np.concatenate([[0], np.unique(starts[near[near < len(starts)]]), [len(data)]])
        self.base, n_words = [0], 0
        found: list[list[Path]] = [[] for _ in seeds]
        offsets: list[list[np.ndarray]] = [[np.zeros(1, np.int64)] for _ in seeds]
        for k in range(len(self.cuts) - 1):
            lattice = self._part(k)
            for nth, seed in enumerate(seeds):
                path, start = lattice.draw(seed, n_words)
                found[nth].append(path._replace(edge=(path.edge + self.base[k]).astype(np.uint32)))
                offsets[nth].append(start[1:] + offsets[nth][-1][-1])
            n_words += int(lattice.row_words[1])
            self.base.append(self.base[k] + len(lattice.piece))
        self.row_words = np.array([0, n_words])
        self.draws = []
        while found:  # parts are let go as soon as they are joined
            self.draws.append((joined(found.pop(0)), np.concatenate(offsets.pop(0))))

    def _part(self, k: int) -> Lattice:
        if self.held[0] != k:
            self.held = (-1, None)
            part = self.data[self.cuts[k] : self.cuts[k + 1]]
            self.held = (k, Lattice(self.pieces, part, np.array([0, len(part)]), inner=k > 0))
        return self.held[1]

    def _at(self, edge: int) -> tuple[Lattice, int]:
        k = int(np.searchsorted(self.base, edge, "right")) - 1
        return self._part(k), self.base[k]

    def others(self, taken: int) -> tuple[list[int], list[float]]:
        lattice, base = self._at(taken)
        found, q = lattice.others(taken - base)
        return [e + base for e in found], q

    def finish(self, edge: int, noise: random.Random) -> Path:
        lattice, base = self._at(edge)
        path = lattice.finish(edge - base, noise)
        return path._replace(edge=(path.edge + base).astype(np.uint32))


def sample_segmentations(
    lattice: Lattice | LongLattice, draws: list[tuple[Path, np.ndarray]], row: int, seed: int
) -> list[tuple[np.ndarray, float, float]]:
    """Distinct segmentations of one text: piece ids, log-probability and inclusion probability.

    There is one sample per draw; a draw gives the words after the place where
    the sample leaves an earlier one.  Values are kept as arrival times
    ``exp(-value)``, so the largest perturbed log-probability is the earliest
    arrival: an exponential variate divided by the probability.  Samples come in
    the order of arrival.  The inclusion probability is that of being among the
    samples, given the first arrival that was left out; it is 1 if nothing was
    left out.  A text with fewer segmentations gives all of them.
    """
    lo, hi = int(lattice.row_words[row]), int(lattice.row_words[row + 1])
    if lo == hi:
        return [(np.zeros(0, np.int32), 0.0, 1.0)]
    noise = random.Random(seed)
    paths: list[Path] = []
    # a region: arrival time, path it leaves, first and last place (exclusive) where it may leave it,
    # log-probability up to the first place, and the edge taken instead (-1: any other) with its log-probability
    heap: list[tuple[float, int, int, int, float, int, float]] = []

    def later(arrival: float, parent: int, begin: int, end: int, log_p: float) -> None:
        """Add the segmentations that leave a path from ``begin`` to before ``end``; they come after ``arrival``."""
        stay = float(paths[parent].log_q[begin:end].sum())
        if stay < 0:
            wait = noise.expovariate(1.0) / -math.expm1(stay) * math.exp(min(-log_p, 700.0))
            heapq.heappush(heap, (arrival + wait, parent, begin, end, log_p, -1, 0.0))

    def found(path: Path, place: int, log_p: float, arrival: float) -> None:
        paths.append(path)
        later(arrival, len(paths) - 1, place, len(path.edge), log_p)

    drawn, start = draws[0]
    found(drawn.part(start[lo], start[hi]), 0, 0.0, noise.expovariate(1.0))
    while heap and len(paths) < len(draws):
        arrival, parent, begin, end, log_p, edge, log_q = heapq.heappop(heap)
        path = paths[parent]
        if edge >= 0:
            word = lo + int(np.count_nonzero(path.last[:begin]))
            drawn, start = draws[len(paths)]
            new = joined([path.part(0, begin), lattice.finish(edge, noise), drawn.part(start[word + 1], start[hi])])
            found(new, begin + 1, log_p + log_q, arrival)
            continue
        # draw the place where the region's first arrival leaves the path; the other places come later
        stay = -np.cumsum(path.log_q[begin:end])
        left = -math.log1p((1.0 - noise.random()) * math.expm1(-stay[-1]))
        place = begin + int(np.searchsorted(stay, min(left, stay[-1])))
        before = log_p - (float(stay[place - begin - 1]) if place > begin else 0.0)
        later(arrival, parent, begin, place, log_p)
        later(arrival, parent, place + 1, end, before + float(path.log_q[place]))
        others, chances = lattice.others(int(path.edge[place]))
        waits = [noise.expovariate(1.0) / q for q in chances]
        soonest, scale = min(waits), math.exp(min(-before, 700.0))
        for other, q, wait in zip(others, chances, waits, strict=True):
            heapq.heappush(heap, (arrival + (wait - soonest) * scale, parent, place, place + 1, before, other, math.log(q)))
    out = []
    for path in paths:
        log_p = float(path.log_q.sum())
        out.append((path.piece, log_p, -math.expm1(-math.exp(log_p) * heap[0][0]) if heap else 1.0))
    return out


def _encode(model: bytes, samples: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys = batch.column("doc_id").to_numpy()
            for lo, hi in row_blocks(offsets, LATTICE_BYTES):
                part, own = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                seeds = keys[lo:hi].astype(np.uint64)
                row_seeds = [mix(mix(seeds) + np.uint64(nth)) for nth in range(samples)]
                if len(part) > 2 * LATTICE_BYTES:  # always a single text
                    lattice = LongLattice(pieces, part, row_seeds)
                    draws = lattice.draws
                else:
                    lattice = Lattice(pieces, part, own)
                    draws = [lattice.draw(seed) for seed in row_seeds]
                rows, found = [], []
                for k in range(hi - lo):
                    text = part[own[k] : own[k + 1]]
                    drawn = sample_segmentations(lattice, draws, k, int(seeds[k]))
                    for nth, (own_ids, log_p, inclusion) in enumerate(drawn, 1):
                        same = np.array_equal(pieces.decode(own_ids), text)
                        rows.append((keys[lo + k], nth, log_p, inclusion, same))
                        found.append(own_ids)
                del lattice, draws
                doc, nth, log_p, inclusion, same = zip(*rows, strict=True)
                lengths = np.array([len(f) for f in found])
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)),
                    pa.array(np.concatenate(found).astype(np.int32, copy=False)),
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(nth, pa.int32()), tokens, pa.array(log_p), pa.array(inclusion), pa.array(same)],
                    ["doc_id", "sample", "pieces", "log_probability", "inclusion", "round_trip"],
                )

    return run


def encode_texts(
    spark: SparkSession,
    docs: DataFrame,
    samples: int = SAMPLES,
    model_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``samples`` distinct segmentations of every whole text.

    A null or empty text has one segmentation without pieces.  Rows with equal
    keys and texts get equal samples.  Rows without an id are left out; other
    columns are ignored.

    Returns one row per document and sample: doc_id, sample (1 is the first
    drawn), pieces (ids), log_probability, inclusion (probability of being
    among the samples) and round_trip (the pieces decode to the exact text).
    """
    ship_package(spark)
    texts = identified(docs, id_col, text_col)
    return texts.mapInArrow(
        _encode(model_bytes(model_path), samples),
        "doc_id long, sample int, pieces array<int>, log_probability double, inclusion double, round_trip boolean",
    )


def decode_pieces(spark: SparkSession, encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Texts of piece sequences: ``doc_id, sample, text`` of a table with ``doc_id, sample, pieces``."""
    ship_package(spark)
    model = model_bytes(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            texts = [pieces.decode(np.array(ids.values if ids.is_valid else [], np.int64)).tobytes().decode() for ids in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("sample"), pa.array(texts, pa.string())], ["doc_id", "sample", "text"]
            )

    return encoded.select("doc_id", "sample", "pieces").mapInArrow(run, "doc_id long, sample int, text string")


def piece_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled SentencePiece segmentations of every document."""
    return encode_texts(spark, read_table(spark, data_dir, "documents"))
