"""Multinomial logistic regression with an L2 penalty, solved by Newton's method over partitioned sparse rows.

Every sum over rows (loss, gradient, curvature, products with the Hessian) is one pass over the partitions, merged
in a tree. The driver holds a few matrices of the model's own size and never a row. Newton steps come from conjugate
gradients, scaled by the Hessian's diagonal: rare and frequent terms differ by orders of magnitude in curvature, which
stops first-order methods well above the minimum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

#: Rows handled at once within a task.
BLOCK_ROWS = 4096
#: Part of the objective that the last Newton step may have been expected to gain.
TOLERANCE = 1e-5


class Block(NamedTuple):
    """Sparse rows as entries (row, term, value), in row order and again grouped by term."""

    labels: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    rows_by_term: np.ndarray
    values_by_term: np.ndarray
    term_starts: np.ndarray
    distinct_terms: np.ndarray


def _pack(rows: Iterable, size: int) -> Iterator[Block]:
    """Blocks of rows (features, label, weight); each row gets the constant 1 as its last term, for the intercept."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BLOCK_ROWS:
            yield _block(held, size)
            held = []
    if held:
        yield _block(held, size)


def _block(rows: list, size: int) -> Block:
    sparse = [(v.indices, v.values) if hasattr(v, "indices") else (np.arange(len(v)), v.toArray()) for v, _, _ in rows]
    counts = np.array([len(i) + 1 for i, _ in sparse])
    terms = np.concatenate([part for i, _ in sparse for part in (i, [size])]).astype(np.int64)
    values = np.concatenate([part for _, v in sparse for part in (v, [1.0])])
    owner = np.repeat(np.arange(len(rows)), counts)
    by_term = np.argsort(terms, kind="stable")
    distinct, first = np.unique(terms[by_term], return_index=True)
    labels, weights = np.array([int(y) for _, y, _ in rows]), np.array([float(w) for _, _, w in rows])
    return Block(labels, weights, np.cumsum(counts) - counts, terms, values, owner[by_term], values[by_term], first, distinct)


def _scores(block: Block, model: np.ndarray) -> np.ndarray:
    return np.add.reduceat(model[block.terms] * block.values[:, None], block.starts)


def _by_term(block: Block, per_row: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros((size, per_row.shape[1]))
    total[block.distinct_terms] = np.add.reduceat(per_row[block.rows_by_term] * values[:, None], block.term_starts)
    return total


def _probabilities(block: Block, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class probabilities of each row, and the logarithm of its own label's."""
    scores = _scores(block, model)
    scores -= scores.max(axis=1, keepdims=True)
    odds = np.exp(scores)
    total = odds.sum(axis=1)
    return odds / total[:, None], scores[np.arange(len(scores)), block.labels] - np.log(total)


def _loss_sums(block: Block, model: np.ndarray) -> list[np.ndarray]:
    """Loss, its gradient and the diagonal of its Hessian."""
    chances, log_own = _probabilities(block, model)
    spread = chances * (1 - chances) * block.weights[:, None]
    chances[np.arange(len(chances)), block.labels] -= 1
    gradient = _by_term(block, chances * block.weights[:, None], block.values_by_term, len(model))
    return [-(block.weights * log_own).sum(), gradient, _by_term(block, spread, block.values_by_term**2, len(model))]


def _hessian_product(block: Block, model: np.ndarray, direction: np.ndarray) -> list[np.ndarray]:
    chances, _ = _probabilities(block, model)
    change = chances * _scores(block, direction)
    change -= chances * change.sum(axis=1, keepdims=True)
    return [_by_term(block, change * block.weights[:, None], block.values_by_term, len(model))]


def _add(one: list | None, other: list | None) -> list | None:
    if one is None or other is None:
        return other if one is None else one
    return [a + b for a, b in zip(one, other)]


def _sum(blocks: RDD, part: Callable[..., list], *arguments: np.ndarray) -> list:
    """Sum of `part(block, *arguments)` over all blocks, merged in a tree of tasks."""
    sent = blocks.context.broadcast(arguments)
    try:
        return blocks.treeAggregate(None, lambda total, block: _add(total, part(block, *sent.value)), _add)
    finally:
        sent.unpersist()


def _newton_step(product: Callable[[np.ndarray], np.ndarray], gradient: np.ndarray, diagonal: np.ndarray, most: int = 200) -> np.ndarray:
    """Solve `H step = -gradient` by conjugate gradients until about a third of the scaled residual is left."""
    step, rest = np.zeros_like(gradient), -gradient
    scaled = rest / diagonal
    direction, size = scaled, (rest * scaled).sum()
    enough = 0.1 * size
    for _ in range(most):
        image = product(direction)
        length = size / (direction * image).sum()
        step = step + length * direction
        rest = rest - length * image
        scaled = rest / diagonal
        before, size = size, (rest * scaled).sum()
        if size <= enough:
            break
        direction = scaled + size / before * direction
    return step


def _newton(total: Callable[..., list], model: np.ndarray, c: float, tolerance: float, max_steps: int) -> tuple[np.ndarray, float]:
    """The minimum from a first model on; `total(part, *arguments)` sums a part over all rows."""
    penalty = np.ones((len(model), 1))
    penalty[-1] = 0

    def at(model: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, curvature = total(_loss_sums, model)
        return c * loss + 0.5 * (penalty * model**2).sum(), c * gradient + penalty * model, c * curvature + penalty + 1e-12

    value, gradient, diagonal = at(model)
    for _ in range(max_steps):
        if 0.5 * (gradient**2).sum() <= tolerance * value:  # the penalty bends the objective by 1 at least
            break
        step = _newton_step(lambda v: c * total(_hessian_product, model, v)[0] + penalty * v, gradient, diagonal)
        gain = -(gradient * step).sum()
        length = 1.0
        following = at(model + step)
        while following[0] > value - 1e-4 * length * gain and length > 1e-8:
            length /= 2
            following = at(model + length * step)
        if following[0] <= value:
            model, (value, gradient, diagonal) = model + length * step, following
        if gain <= tolerance * value:
            break
    return model, value


def _own_minimum(blocks: Iterable[Block], shape: tuple[int, int], c: float, tolerance: float, max_steps: int) -> Iterator[list]:
    """The model that fits the rows of one partition, and a count of one."""
    held = list(blocks)

    def total(part: Callable[..., list], *arguments: np.ndarray) -> list:
        sums = None
        for block in held:
            sums = _add(sums, part(block, *arguments))
        return sums

    if held:
        yield [_newton(total, np.zeros(shape), c, tolerance, max_steps)[0], 1]


def minimise(rows: DataFrame, classes: int, size: int, c: float = 1.0, max_steps: int = 100, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients (classes x size), intercepts and the objective they reach.

    `rows` has a feature vector of `size` entries, a label index and a weight, in this order. The objective is
    `c` times the weighted log-loss plus half the sum of squared coefficients; intercepts are free and sum to zero.
    It is convex, so a Newton step's expected gain tells how far the minimum is.

    Each partition first fits its own rows; the mean of these models is where the steps over all rows begin. It only
    saves passes: they go on until the minimum of the whole is reached. A task holds the sparse rows of its partition.
    """
    blocks = rows.rdd.mapPartitions(lambda part: _pack(part, size)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        share = c * rows.rdd.getNumPartitions()
        own = blocks.mapPartitions(lambda part: _own_minimum(part, (size + 1, classes), share, tolerance, max_steps))
        models, count = own.treeReduce(_add)
        model, value = _newton(lambda part, *arguments: _sum(blocks, part, *arguments), models / count, c, tolerance, max_steps)
    finally:
        blocks.unpersist()
    return model[:size].T.copy(), model[size] - model[size].mean(), float(value)
