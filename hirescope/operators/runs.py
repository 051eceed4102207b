"""Best products of sparse vectors within a pair of blocks, without working out all of them.

The vectors of one block are put in an order in which alike ones are neighbours
and cut into short runs.  With the largest weight of each term in a run, one
product tells how much any vector of the run can reach.  Only runs that can still
matter are worked out, and these exactly.  The more vectors there are, the closer
the best ones are to what is asked, and the smaller is the part that gets worked out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

RUN_ROWS = 4
LEADING_TERMS = 6  # terms that decide a vector's place in the order
FIRST_RUNS = 32  # runs worked out first, to learn which score counts
ASKING_ROWS = 64  # vectors that ask together
PART_ROWS = 100_000  # products worked out at once
ROUNDING = 1e-5  # bounds are sums in single precision

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]  # asking row, place in the block, product


def _flat(terms: pd.Series, weights: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms and weights of the rows, and how many each row has."""
    lengths = np.fromiter((len(t) for t in terms), np.int64, len(terms))
    return np.concatenate([*terms, np.zeros(0, object)]), np.concatenate([*weights, np.zeros(0)]).astype(float), lengths


def _alike(codes: np.ndarray, weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The rows in order of their heaviest terms."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    heavy = np.lexsort((codes, -weights.round(6), rows))
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    leading = np.full((LEADING_TERMS, len(lengths)), -1)
    known = nth < LEADING_TERMS
    leading[nth[known], rows[known]] = codes[heavy][known]
    return np.lexsort(leading[::-1])


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all spans, one span after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Runs:
    """The vectors of a block; ``terms`` and ``weights`` list those of each vector (none below 0); repeated terms don't occur."""

    def __init__(self, terms: pd.Series, weights: pd.Series):
        names, values, lengths = _flat(terms, weights)
        codes, self.names = pd.factorize(names)
        self.size, self.count = len(lengths), -(-len(lengths) // RUN_ROWS)
        order = _alike(codes, values, lengths)
        # neighbouring runs are dealt out, so that each stretch of runs has some of the best
        self.place = np.full(self.count * RUN_ROWS, -1)
        self.place[: self.size] = order
        self.place = self.place.reshape(-1, RUN_ROWS)[np.random.default_rng(0).permutation(self.count)].ravel()
        self.lengths = np.where(self.place < 0, 0, lengths[self.place])
        self.starts = np.cumsum(self.lengths) - self.lengths
        entries = _spans((np.cumsum(lengths) - lengths)[self.place], self.lengths)
        self.codes, self.values = codes[entries], values[entries]
        # the largest weight of each term in each run, term by term
        key = self.codes * self.count + np.repeat(np.arange(len(self.place)) // RUN_ROWS, self.lengths)
        by_key = np.argsort(key, kind="stable")
        opens = np.flatnonzero(np.diff(key[by_key], prepend=-1))
        self.most = np.maximum.reduceat(self.values[by_key], opens) if len(opens) else np.zeros(0)
        term, self.run = np.divmod(key[by_key][opens], max(1, self.count))
        self.lists = np.searchsorted(term, np.arange(len(self.names) + 1))

    def _products(self, asked: np.ndarray, own: np.ndarray, rows: np.ndarray, runs: np.ndarray, least: np.ndarray) -> Pairs:
        """The pairs of asking rows and vectors of the runs beside them whose product is above 0 and not below ``least``."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for lo in range(0, len(rows), PART_ROWS // RUN_ROWS):
            part = slice(lo, lo + PART_ROWS // RUN_ROWS)
            at = (runs[part, None] * RUN_ROWS + np.arange(RUN_ROWS)).ravel()
            row = np.repeat(rows[part], RUN_ROWS)
            lengths = self.lengths[at]
            entries = _spans(self.starts[at], lengths)
            parts = asked[np.repeat(row, lengths), own[self.codes[entries]]] * self.values[entries]
            product = np.bincount(np.repeat(np.arange(len(at)), lengths), parts, len(at))
            keep = (product > 0) & (product >= least[row])
            found.append((row[keep], self.place[at[keep]], product[keep]))
        return tuple(map(np.concatenate, zip(*found)))

    def reaching(self, terms: pd.Series, weights: pd.Series, least: np.ndarray | None = None,
                 counts: Callable[[Pairs, int], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, Pairs]]:
        """For a few asking rows at a time: their numbers, and all pairs above 0 that reach a score.

        The score is given for each row by ``least``, or found by ``counts``, which
        gets some pairs of so many rows and returns the score that others must reach.
        Pairs name a row by its place among the numbers.  Terms that a row repeats add up.
        """
        names, values, lengths = _flat(terms, weights)
        codes = pd.Index(self.names).get_indexer(names) if len(self.names) else np.full(len(names), -1)
        order, starts = _alike(codes, values, lengths), np.cumsum(lengths) - lengths
        own = np.zeros(len(self.names), np.int64)
        for lo in range(0, len(order), ASKING_ROWS):
            rows = order[lo : lo + ASKING_ROWS]
            entries = _spans(starts[rows], lengths[rows])
            nth = np.repeat(np.arange(len(rows)), lengths[rows])[codes[entries] >= 0]
            entries = entries[codes[entries] >= 0]
            here, column = np.unique(codes[entries], return_inverse=True)
            asked = np.zeros((len(rows), len(here) + 1))
            np.add.at(asked, (nth, column), values[entries])
            own[:] = len(here)  # terms that nobody asks for count nothing
            own[here] = np.arange(len(here))
            sizes = self.lists[here + 1] - self.lists[here]
            listed = _spans(self.lists[here], sizes)
            most = np.zeros((len(here), self.count), np.float32)
            most[np.repeat(np.arange(len(here)), sizes), self.run[listed]] = self.most[listed]
            bounds = asked[:, :-1].astype(np.float32) @ most
            if least is None:
                cuts = np.linspace(0, self.count, min(FIRST_RUNS, self.count) + 1).astype(int)
                first = np.array([a + bounds[:, a:b].argmax(axis=1) for a, b in zip(cuts, cuts[1:]) if b], np.int64).reshape(-1, len(rows)).T
                some = self._products(asked, own, np.repeat(np.arange(len(rows)), first.shape[1]), first.ravel(), np.zeros(len(rows)))
                reach = counts(some, len(rows))
            else:
                reach = least[rows]
            limit = np.maximum(reach - ROUNDING, np.finfo(np.float32).tiny).astype(np.float32)
            within = np.flatnonzero(bounds >= limit[:, None])
            yield rows, self._products(asked, own, *np.divmod(within, max(1, self.count)), reach)


def nth_in_row(row: np.ndarray) -> np.ndarray:
    """The place of each entry among those of its row; entries of a row stand together."""
    opens = np.diff(row, prepend=-1) != 0
    place = np.arange(len(row))
    return place - np.maximum.accumulate(np.where(opens, place, 0))


def nth_best(pairs: Pairs, rows: int, n: int) -> np.ndarray:
    """The ``n``-th largest product of each row; 0 where there are fewer."""
    row, _, product = pairs
    order = np.lexsort((-product, row))
    at = order[nth_in_row(row[order]) == n - 1]
    out = np.zeros(rows)
    out[row[at]] = product[at]
    return out


def leading_pairs(found: Runs, terms: pd.Series, weights: pd.Series, n: int, slack: float, most: float) -> Iterator[Pairs]:
    """For each asking row, all pairs that can be among its ``n`` best: by product (``most`` at most), then by place.

    Pairs within ``slack`` below the n-th best stay, so that the caller may round.
    Of equal products only the first ``n`` stay.  Rows with fewer products above
    ``slack`` go on with the first places at 0.
    """
    def counts(pairs: Pairs, rows: int) -> np.ndarray:
        return np.minimum(nth_best(pairs, rows, n), most) - slack

    for rows, (row, at, product) in found.reaching(terms, weights, counts=counts):
        ranked = np.minimum(product, most)
        few = np.flatnonzero(np.bincount(row[ranked > slack], minlength=len(rows)) < n)
        if len(few):
            first = np.arange(min(2 * n, found.size))
            more = np.setdiff1d((few[:, None] * found.size + first).ravel(), row * found.size + at)
            row, at = np.append(row, more // found.size), np.append(at, more % found.size)
            product, ranked = np.append(product, np.zeros(len(more))), np.append(ranked, np.zeros(len(more)))
        order = np.lexsort((at, -ranked, row))
        row, at, product, ranked = row[order], at[order], product[order], ranked[order]
        tie = np.cumsum((np.diff(row, prepend=-1) != 0) | (np.diff(ranked, prepend=-1) != 0))
        least = nth_best((row, at, ranked), len(rows), n) - slack
        keep = (nth_in_row(tie) < n) & (ranked >= least[row])
        yield rows[row[keep]], at[keep], product[keep]
