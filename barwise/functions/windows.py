"""Trailing-window building blocks for per-series indicators.

Windows are partitioned by the series keys and ordered by date, so every
series is processed in one task and series never affect each other. A clean
series has at most one row per weekday, which bounds a partition by the
calendar rather than by the data volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from .calendar import col_

# Bars that one task takes through the indicator windows: about 400 MB of sorted rows.
TASK_BARS = 200_000


def deal_series(rows: DataFrame, count: int, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Rows dealt to tasks by whole series, in as many tasks as ``count`` rows need.

    Bars are short until the windows add their columns, so a task sized by what
    it reads would hold many times that while it sorts.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, -(-count // TASK_BARS)), *keys)


def series_window(keys: Sequence[str], time: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(time)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The ``n`` rows ending at the current one."""
    return w.rowsBetween(-(n - 1), 0)


def cumulative(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, 0)


def full_window(fn, x: str | Column, w: WindowSpec, n: int) -> Column:
    """``fn`` over the trailing ``n`` rows, null unless all ``n`` values exist.

    Spark would aggregate a partial or null-holed window; rolling statistics
    here are defined only on complete ones.
    """
    frame = trailing(w, n)
    x = col_(x)
    return F.when(F.count(x).over(frame) == n, fn(x).over(frame))


def ema_ratio(span: float) -> float:
    if span < 1:
        raise ValueError("span must be >= 1")
    return 1.0 - 2.0 / (span + 1.0)


def ema_block_size(spans: Sequence[float]) -> int:
    """Rows per block so that a block-old weight falls below double precision.

    With ``r**B <= 1e-17`` everything older than the previous block weighs
    nothing in double arithmetic. One block size serves all spans as long as
    ``r**-B`` stays far from overflow for the fastest span.
    """
    need = 1
    for s in spans:
        r = ema_ratio(s)
        if r > 0:
            need = max(need, math.ceil(17.0 / -math.log10(r)))
    return need


def add_normalised_emas(df: DataFrame, specs: Sequence[tuple[str, str, float]], keys: Sequence[str],
                        position: str, block: int | None = None, block_col: str | None = None) -> DataFrame:
    """Add exponentially weighted means in the normalised form.

    ``specs`` holds ``(output, input, span)``. With ``r = 1 - 2/(span+1)`` and
    ``t`` the 0-based row position (column ``position``),
    ``ema(t) = sum_i r**i x(t-i) / sum_i r**i`` over the whole history.

    The running sum ``sum_k r**(t-k) x(k)`` would overflow if scaled to one
    origin, so rows are cut into blocks of ``B`` rows: within a block the sum
    is a cumulative window of ``x * r**-j`` (``j`` the position in the block),
    and the previous block enters through its total times ``r**B``. Older
    blocks weigh below double precision. Two window passes, no UDF. Inputs
    must be non-null.

    ``block`` and ``block_col`` let a caller supply a block column it already
    holds (``floor(position / block)``). When the rows are already sorted by
    (keys, block, position), as after windows ordered by ``(block_col,
    position)``, both passes reuse that order and add no sort.
    """
    fast = [s for s in specs if s[2] > 1]
    for out, src, span in specs:
        if span <= 1:
            df = df.withColumn(out, col_(src).cast("double"))
    if not fast:
        return df
    spans = [s[2] for s in fast]
    given = block is not None and block_col is not None
    if not given:
        block = ema_block_size(spans)
    elif block < ema_block_size(spans):
        raise ValueError(f"block {block} is too short for spans {spans}")
    r_min = min(ema_ratio(s) for s in spans)
    if block * -math.log10(r_min) > 250:
        if given:
            raise ValueError(f"block {block} overflows for spans {spans}")
        # Mixed spans too far apart for one block size: do them separately.
        for spec in fast:
            df = add_normalised_emas(df, [spec], keys, position)
        return df
    t = F.col(position)
    bcol, jcol = (block_col if given else f"_ema_b_{block}"), f"_ema_j_{block}"
    if not given:
        df = df.withColumn(bcol, F.floor(t / F.lit(block)).cast("long"))
    j = (t - F.col(bcol) * F.lit(block)).cast("double")
    # Scaled inputs, then both window sums, then the combination: three plan
    # steps whatever the number of spans, so a wide plan is analysed few times.
    df = df.withColumns({
        jcol: j,
        **{f"_ema_u{i}": col_(src) * F.pow(F.lit(ema_ratio(span)), -j) for i, (_, src, span) in enumerate(fast)},
    })
    in_block = Window.partitionBy(*keys, bcol).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    prev_block = Window.partitionBy(*keys).orderBy(bcol).rangeBetween(-1, -1)
    df = df.select(
        "*",
        *[F.sum(f"_ema_u{i}").over(in_block).alias(f"_ema_s{i}") for i in range(len(fast))],
        *[F.sum(f"_ema_u{i}").over(prev_block).alias(f"_ema_p{i}") for i in range(len(fast))],
    )
    outs = {}
    for i, (out, src, span) in enumerate(fast):
        r = ema_ratio(span)
        num = F.pow(F.lit(r), F.col(jcol)) * (
            F.col(f"_ema_s{i}") + F.lit(r ** block) * F.coalesce(F.col(f"_ema_p{i}"), F.lit(0.0))
        )
        den = (1.0 - F.pow(F.lit(r), t.cast("double") + 1.0)) / F.lit(1.0 - r)
        outs[out] = num / den
    df = df.withColumns(outs)
    drop = [f"_ema_{k}{i}" for k in ("u", "s", "p") for i in range(len(fast))]
    return df.drop(*drop, jcol) if given else df.drop(*drop, bcol, jcol)
