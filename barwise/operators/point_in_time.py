"""Indicator rows as they were known at the end of each delivery day.

Only the first line of a symbol and date counts, and a first line is never
replaced by a later one. So what is known of a symbol only ever grows, and it
grows in two ways: bars after the last one, which leave all earlier rows as they
were, and late bars for older dates, which don't. A stretch of delivery days
without late bars is a *phase*. One indicator table per phase serves all its
days: each day's newest row stands in it as it was known then.

A phase's table starts as far back as any indicator can look, not at the start
of the history. On-balance volume is the exception, as it adds up everything; its
running value is kept while bars arrive.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import is_weekday, utc_date
from ..functions.windows import deal_series, ema_block_size
from ..schema import CLEAN_COLUMNS, FEATURE_COLUMNS
from .cleaning import dedupe_first_per_date, fill_grid, valid_bars
from .indicators import engineer_features

# Bars after which the slowest mean (26 rows) and the signal line on top of it (9 rows) have forgotten an older one.
LOOKBACK = ema_block_size([26]) + ema_block_size([9])


def _sign(x: float) -> int:
    return (x > 0) - (x < 0)


class KnownBars:
    """A symbol's bars in date order as they arrive, with the on-balance volume of all of them."""

    def __init__(self) -> None:
        self.dates: list[date] = []
        self.bars: dict[date, tuple[float, float]] = {}
        self.volume_balance = 0.0

    def _step(self, before: date | None, after: date | None) -> float:
        """What the later of two neighbouring bars adds to the balance."""
        if before is None or after is None:
            return 0.0
        (old, _), (new, volume) = self.bars[before], self.bars[after]
        return _sign(new - old) * volume

    def add(self, day: date, close: float, volume: float) -> None:
        at = bisect_left(self.dates, day)
        before = self.dates[at - 1] if at else None
        after = self.dates[at] if at < len(self.dates) else None
        self.bars[day] = close, volume
        self.volume_balance += self._step(before, day) + self._step(day, after) - self._step(before, after)
        self.dates.insert(at, day)


DAYS = "symbol string, known_on date, phase int, date date, first_date date, balance double"


def _follow(table: pa.Table) -> pa.Table:
    """For each delivery day of a symbol: its phase, the newest row's date, where to start, and the volume balance."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("known_on", "date", "close", "volume", "weekday")), strict=True),
                  key=lambda r: (r[0], r[1] or date.min))
    known, phase, last, open_end, found = KnownBars(), 0, None, False, []
    for day, arrived in groupby(rows, key=itemgetter(0)):
        bars = [r for r in arrived if r[1] is not None]
        if bars:
            # Rows filled in after the last weekday bar get other prices once a later bar is known.
            phase += last is None or bars[0][1] < last or open_end
            last = max(last or date.min, bars[-1][1])
            open_end = last.weekday() > 4
            for _, bar, close, volume, weekday in bars:
                if weekday:
                    known.add(bar, close, volume)
        if known.dates:
            newest = date.fromordinal(last.toordinal() - max(0, last.weekday() - 4))
            found.append((day, phase, newest, known.dates[max(0, len(known.dates) - LOOKBACK)], known.volume_balance))
    columns = list(zip(*found, strict=True)) if found else [[]] * 5
    kinds = [pa.date32(), pa.int32(), pa.date32(), pa.date32(), pa.float64()]
    return pa.table([pa.array([table["symbol"][0].as_py()] * len(found), pa.string()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    names=[x.split()[0] for x in DAYS.split(", ")])


def point_in_time_features(lines: DataFrame) -> DataFrame:
    """Each symbol's newest indicator row as known at the end of every UTC day on which lines of it were received.

    ``lines`` are typed bar lines. ``known_on`` is the day of receipt; the other
    columns are those of the indicator table. Later lines don't show in a row,
    neither through filled gaps nor through late bars. Days before a symbol's
    first usable bar have no row. What one task holds of a symbol is one bar per
    date and one entry per delivery day.
    """
    received = utc_date("received_at").alias("known_on")
    bars = deal_series(valid_bars(dedupe_first_per_date(lines)).select(*CLEAN_COLUMNS, received), lines.count())
    deliveries = lines.select("symbol", received).distinct()
    arrivals = bars.select("symbol", "known_on", "date", "close", "volume", is_weekday("date").alias("weekday"))
    days = arrivals.unionByName(deliveries, allowMissingColumns=True).groupBy("symbol").applyInArrow(_follow, DAYS)

    phases = days.groupBy("symbol", "phase").agg(F.max("known_on").alias("_until"), F.min("first_date").alias("_from"))
    own = bars.join(phases, "symbol").where("known_on <= _until and date >= _from").drop("known_on", "_until", "_from")
    keys = ("symbol", "phase")
    rows = engineer_features(fill_grid(own, keys), keys)
    columns = [F.when(F.col("obv").isNotNull(), F.col("balance")).alias("obv") if c == "obv" else c for c in FEATURE_COLUMNS[1:]]
    return days.drop("first_date").join(rows, [*keys, "date"]).select("symbol", "known_on", *columns)
