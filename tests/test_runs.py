"""The search for the best products in a block: equal to working out all of them, on far fewer."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hirescope.operators.runs import Runs, leading_pairs


def vectors(rng, rows, terms, most):
    """Made-up unit vectors; some are empty."""
    lists, weights = [], []
    for size in rng.integers(0, most + 1, rows):
        own = np.sort(rng.choice(terms, size, replace=False))
        weight = rng.integers(1, 4, size) + own / terms
        lists.append(np.array([f"t{t}" for t in own], object))
        weights.append(weight / max(np.sqrt((weight**2).sum()), 1e-9))
    return pd.Series(lists), pd.Series(weights)


def products(asked, found, terms):
    sides = [np.zeros((len(side[0]), terms)) for side in (asked, found)]
    for dense, side in zip(sides, (asked, found)):
        for row, (own, weights) in enumerate(zip(*side)):
            dense[row, [int(t[1:]) for t in own]] = weights
    return sides[0] @ sides[1].T


@pytest.mark.parametrize(("rows", "terms", "n"), [(0, 5, 3), (1, 5, 3), (7, 5, 10), (900, 12, 10), (3_000, 60, 5)])
def test_leading_pairs_equal_the_full_ranking(rows, terms, n):
    rng = np.random.default_rng(rows)
    found, asked = vectors(rng, rows, terms, 5), vectors(rng, 130, terms, 4)
    every = products(asked, found, terms)
    pairs = [np.concatenate(c) for c in zip(*leading_pairs(Runs(*found), *asked, n, 1e-9, 1.0))]
    for row in range(130):
        at, score = pairs[1][pairs[0] == row], pairs[2][pairs[0] == row]
        best = at[np.lexsort((at, -score.round(9)))][:n]
        assert list(best) == list(np.lexsort((np.arange(rows), -every[row].round(9)))[:n])


def test_few_vectors_of_a_large_block_are_worked_out(monkeypatch):
    rng = np.random.default_rng(1)
    found, asked = vectors(rng, 20_000, 60, 5), vectors(rng, 64, 60, 4)
    worked, plain = [], Runs._products
    monkeypatch.setattr(Runs, "_products", lambda self, a, o, rows, *rest: worked.append(4 * len(rows)) or plain(self, a, o, rows, *rest))
    list(leading_pairs(Runs(*found), *asked, 10, 1e-9, 1.0))
    assert sum(worked) < 0.2 * 64 * 20_000
