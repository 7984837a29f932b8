"""Solves regressions over numbers and one-hot categories from per-cell sums.

A *cell* is a combination of category values that occurs in the data. With
each category encoded one-hot, the sums per cell say everything about the rows,
and nothing here is larger than the cells and their sums: no array has a side
for every value of one category and another for every value of the next.

The unknowns fall into three groups. Weights of the category with the most values
(the *big* one) do not interact, so they are eliminated by a division. Those of the
other large categories (the *wide* ones) interact only through shared cells and are
found by conjugate gradients. The few *dense* features that remain are solved for
directly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# Conjugate gradients end when the residual has shrunk by this factor.
RESIDUAL = 1e-14
MAX_STEPS = 20_000
# Penalty of each step towards the smallest least-squares weights.
PULL = 0.01
MAX_PULLS = 1_000
SETTLED = 1e-11
# Each step moves the weights less than the one before, until after this many only rounding moves them.
IDLE_PULLS = 5


class NotSettledError(ArithmeticError):
    """The weights of a fit did not settle, so there is no result to use."""


class Groups:
    """The cells of each value of one category."""

    def __init__(self, codes: np.ndarray, size: int):
        self.codes, self.size = codes, size
        self.order = np.argsort(codes, kind="stable")
        self.starts = np.flatnonzero(np.diff(codes[self.order], prepend=-1))

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Column sums of the cells' ``values`` for every category value."""
        out = np.zeros((self.size, values.shape[1]))
        if len(self.codes):
            out[self.codes[self.order[self.starts]]] = np.add.reduceat(values[self.order], self.starts, axis=0)
        return out


class NormalEquations:
    """``(X'X + penalty) w = rhs`` for dense, wide and big weights, the first dense one (intercept) unpenalised.

    ``gram`` holds the cross-products of the dense columns; ``counts`` and ``sums`` each cell's rows
    and dense column sums.
    """

    def __init__(
        self, gram: np.ndarray, counts: np.ndarray, sums: np.ndarray, big: Groups, wide: Sequence[Groups], penalty: float
    ):
        self.counts, self.big, self.wide, self.penalty = counts[:, None].astype(float), big, wide, penalty
        self.ends = np.cumsum([g.size for g in wide])[:-1]
        self.rows = big.sum(self.counts)
        self.inverse = 1 / (self.rows + penalty)
        self.big_dense = big.sum(sums)
        # What is left of each cell's sums once the big category has taken its share.
        left = sums - self.counts * (self.inverse * self.big_dense)[big.codes]
        self.wide_dense = self.from_cells(left)
        self.diagonal = penalty + self.from_cells(self.counts * (1 - self.counts * self.inverse[big.codes]))
        self.solved = self.solve_wide(self.wide_dense)
        dense = gram + np.diag(np.r_[0.0, np.full(len(gram) - 1, penalty)])
        dense -= self.big_dense.T @ (self.inverse * self.big_dense) + self.wide_dense.T @ self.solved
        # Columns are brought to one length first, so that a rare value counts as much as a common one.
        self.scale = 1 / np.sqrt(np.maximum(np.diag(gram), 1e-300))
        self.dense = dense * self.scale * self.scale[:, None]

    def to_cells(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the wide weights that apply to each cell."""
        parts = np.split(weights, self.ends) if self.wide else []
        return sum((w[g.codes] for g, w in zip(self.wide, parts)), np.zeros((len(self.counts), weights.shape[1])))

    def from_cells(self, values: np.ndarray) -> np.ndarray:
        """Sums of the cells' ``values`` for every wide weight."""
        return np.concatenate([np.zeros((0, values.shape[1])), *[g.sum(values) for g in self.wide]])

    def apply_wide(self, weights: np.ndarray) -> np.ndarray:
        """The wide part of the system, with the big category eliminated, times ``weights``."""
        at = self.to_cells(weights)
        mean = self.big.sum(self.counts * at) / self.rows
        # Taking the mean off first avoids the difference of two large, nearly equal numbers.
        rest = at - mean[self.big.codes] + (self.penalty * self.inverse * mean)[self.big.codes]
        return self.penalty * weights + self.from_cells(self.counts * rest)

    def solve_wide(self, rhs: np.ndarray) -> np.ndarray:
        return conjugate_gradients(self.apply_wide, rhs, self.diagonal) if len(rhs) else rhs

    def solve(self, dense: np.ndarray, wide: np.ndarray, big: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The weights for one right-hand side, given and returned in three parts."""
        share = self.inverse[:, 0] * big
        wide = wide[:, None] - self.from_cells(self.counts * share[self.big.codes, None])
        part = self.solve_wide(wide)[:, 0]
        rhs = dense - self.big_dense.T @ share - self.wide_dense.T @ part
        d = self.scale * np.linalg.solve(self.dense, self.scale * rhs)
        w = part - self.solved @ d
        b = share - self.inverse[:, 0] * (self.big_dense @ d + self.big.sum(self.counts * self.to_cells(w[:, None]))[:, 0])
        return d, w, b


def conjugate_gradients(apply: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Solves ``apply(x) = rhs`` for every column of ``rhs``; ``diagonal`` is that of the system."""
    x, left = np.zeros_like(rhs), rhs.copy()
    step = left / diagonal
    size = (left * step).sum(axis=0)
    enough = RESIDUAL**2 * size
    for _ in range(MAX_STEPS):
        open_ = size > enough
        if not open_.any():
            return x
        change = apply(step)
        length = np.where(open_, size, 0) / np.where(open_, (step * change).sum(axis=0), 1)
        x += length * step
        left -= length * change
        scaled = left / diagonal
        before, size = size, (left * scaled).sum(axis=0)
        step = scaled + step * (np.where(open_, size, 0) / np.where(open_, before, 1))
    raise NotSettledError(f"regression weights have not settled after {MAX_STEPS} steps; the largest residual is {np.abs(left).max():.1e}")


def fit_weights(
    gram: np.ndarray, label: np.ndarray, counts: np.ndarray, sums: np.ndarray, label_sums: np.ndarray,
    big: Groups, wide: Sequence[Groups], alpha: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(dense, wide, big) weights of the ridge fit with penalty ``alpha``.

    With ``alpha`` 0, those of least squares; among all its solutions, the one whose squared weights
    (the intercept apart) have the smallest sum. It is reached by ridge fits that each
    penalise only the distance from the one before, starting at zero.
    """
    system = NormalEquations(gram, counts, sums, big, wide, alpha or PULL)
    per_wide = system.from_cells(label_sums[:, None])[:, 0]
    per_big = big.sum(label_sums[:, None])[:, 0]
    weights = system.solve(label, per_wide, per_big)
    if alpha:
        return weights
    free = np.r_[0.0, np.ones(len(gram) - 1)]
    least, idle = np.inf, 0
    for _ in range(MAX_PULLS):
        d, w, b = weights
        weights = system.solve(label + PULL * free * d, per_wide + PULL * w, per_big + PULL * b)
        moved = max(np.abs(new - old).max(initial=0) for new, old in zip(weights, (d, w, b)))
        idle = 0 if moved < least else idle + 1
        least = min(least, moved)
        if idle == IDLE_PULLS or moved <= SETTLED * max(np.abs(x).max(initial=0) for x in weights):
            return weights
    raise NotSettledError(f"least-squares weights still move by {moved:.1e} after {MAX_PULLS} steps")
