"""Exponentially weighted means as Spark window sums, without a UDF.

The adjusted exponential mean of a series x[0..t] with decay ``beta`` is

    EWM(x, beta)[t] = sum_k beta^k * x[t-k] / sum_k beta^k,   k = 0..t

``pyspark.sql.functions`` has no such aggregate, and the closed form
``beta^t * sum(x[s] * beta^-s)`` overflows a double after a few thousand rows.
We restart the exponent in blocks of B rows instead:

1. ``t`` numbers the rows of a series from 0, ``blk = t div B`` and ``j = t mod B``.
2. ``part = beta^j * sum(x * beta^-j)`` is a running sum within ``(series, blk)``.
3. ``carry`` folds ``part`` of the last rows of all earlier blocks, each block
   back weighing ``beta^B`` as much (0 in block 0).
4. ``EWM = (part + beta^(j+1) * carry) * (1 - beta) / (1 - beta^(t+1))``.

No history is dropped: after a long flat stretch only old moves are left, and
ratios of two means still depend on them.  A series has few blocks, since B is
large, yet small enough to keep ``beta^-j`` far from overflow for the fastest
decay.  All means of one call share one block size and so the two window passes;
both order rows by ``(blk, t)``, so they share one sort, and the ``(series, blk)``
window reuses the series' exchange: no shuffle is added.

The input column must have no NULLs (callers fill or guard them first).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest exponent magnitude allowed inside one block (doubles overflow near 709).
MAX_NATS = 600.0


@dataclass(frozen=True)
class EwmSpec:
    """One exponential mean: ``target = EWM(source, beta)``."""

    source: str
    target: str
    beta: float


def ema_beta(span: int) -> float:
    """Decay of the exponential moving average with the given span."""
    return (span - 1) / (span + 1)


def smma_beta(period: int) -> float:
    """Decay of Wilder's smoothed moving average over the given period."""
    return (period - 1) / period


def ema(source: str, target: str, span: int) -> EwmSpec:
    return EwmSpec(source, target, ema_beta(span))


def smma(source: str, target: str, period: int) -> EwmSpec:
    return EwmSpec(source, target, smma_beta(period))


def common_block_size(betas: list[float]) -> int | None:
    """The largest block size at which no decay in ``betas`` overflows, or None without any decay.

    Larger blocks mean fewer block ends to fold.
    """
    rates = [-math.log(b) for b in betas if 0 < b < 1]
    return max(1, math.floor(MAX_NATS / max(rates))) if rates else None


def _folded(fade: float) -> Callable[[Column, Column], Column]:
    """One step of the carry: what came before fades by a block, and the next block's end is added."""
    return lambda total, end: total * F.lit(fade) + end


def with_ewm(
    df: DataFrame,
    specs: list[EwmSpec],
    keys: list[str],
    order: list[str],
    index_col: str,
    block: tuple[str, int] | None = None,
    along: dict[str, Column] | None = None,
) -> DataFrame:
    """Add one column per spec: the adjusted exponential mean within ``keys``.

    ``index_col`` must hold the row position within the series, from 0, in
    ``order``.  Specs with ``beta == 0`` copy their source.  ``block`` names an
    existing column holding ``index_col div size`` and its size; callers that
    pass one block for all their means (and order their other windows by
    ``(block, order)``) keep the whole chain of windows on one sort.  ``along``
    adds further columns in the same projection as the means, so windows over
    the ``(block, order)`` ordering share their window pass.
    """
    identity = {s.target: F.col(s.source).cast("double") for s in specs if s.beta == 0}
    decaying = [s for s in specs if 0 < s.beta < 1]
    if len(identity) + len(decaying) != len(specs):
        raise ValueError("EWM decay must lie in [0, 1)")
    out = df.withColumns(identity) if identity else df
    t = F.col(index_col)
    if decaying:
        blk, size = block or ("_blk", common_block_size([s.beta for s in decaying]))
        if any(-math.log(s.beta) * size > MAX_NATS for s in decaying if size > 1):
            raise ValueError(f"block size {size} does not suit every decay")
        if block is None:
            out = out.withColumn(blk, F.floor(t / size))
        j = "_j"
        out = out.withColumn(j, t - F.col(blk) * size)
        in_block = (
            Window.partitionBy(*keys, blk).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        jc = F.col(j)
        parts = {
            f"_part_{s.target}": F.pow(F.lit(s.beta), jc)
            * F.sum(F.col(s.source) * F.pow(F.lit(s.beta), -jc)).over(in_block)
            for s in decaying
        }
        out = out.withColumns(parts)
        # Ordered by (block, order): the same row order as ``order``, and the same
        # sort as the in-block window, so the carry pass needs no new sort.
        before = Window.partitionBy(*keys).orderBy(blk, *order).rowsBetween(Window.unboundedPreceding, -1)
        means: dict[str, Column] = {}
        for s in decaying:
            part = F.col(f"_part_{s.target}")
            ends = F.collect_list(F.when(jc == size - 1, part)).over(before)
            fade = s.beta ** size
            carry = F.when(F.col(blk) == 0, 0.0).otherwise(F.aggregate(ends, F.lit(0.0), _folded(fade)))
            b = F.lit(s.beta)
            means[s.target] = (part + F.pow(b, jc + 1) * carry) * (1 - s.beta) / (1 - F.pow(b, t + 1))
        if along and block is not None:
            means.update(along)
            along = None
        out = out.withColumns(means).drop(j, *parts.keys())
        if block is None:
            out = out.drop(blk)
    return out.withColumns(along) if along else out
