"""Lasting shifts in the level of daily counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_cuts(counts: np.ndarray, shortest: int = 7, penalty: float = 3.0) -> list[int]:
    """Where the levels of a series begin: the cut into periods of at least ``shortest`` values with the least cost.

    The cost is the squared distance of all values from their period's mean, and
    for each period ``penalty`` * ln(n) times the variance that neighbouring
    values show. Of equal cuts the one with fewer periods counts, then the one with earlier cuts.
    """
    n = len(counts)
    noise = float(np.mean(np.diff(counts.astype(float)) ** 2)) / 2 if n > 1 else 0.0
    each = penalty * np.log(max(n, 1)) * noise
    sums, squares = (np.concatenate([[0], np.cumsum(counts.astype(float) ** k)]) for k in (1, 2))
    best: list[tuple | None] = [(0.0, 0, [])] + [None] * n
    for end in range(1, n + 1):
        starts = range(0, end - shortest + 1) if n >= 2 * shortest else ([0] if end == n else [])
        for start in starts:
            if best[start] is None:
                continue
            cost, periods, cuts = best[start]
            length, total = end - start, sums[end] - sums[start]
            cost += squares[end] - squares[start] - total * total / length + each
            now = best[end]
            near = now is not None and abs(cost - now[0]) <= 1e-9 * max(1.0, abs(cost))
            if now is None or (near and (periods + 1, cuts + [start]) < now[1:]) or (not near and cost < now[0]):
                best[end] = (cost, periods + 1, cuts + [start])
    return best[n][2]


def level_shifts(days: DataFrame, series: str, day: str, rows: str) -> DataFrame:
    """The periods of steady level of each series of daily counts: first_day, last_day, rows, avg_rows.

    ``days`` has one row per series and day; missing days between the first and
    the last count as 0. A task gets the days of one series, not the rows behind them.
    """
    def periods(counts: pd.DataFrame) -> pd.DataFrame:
        by_day = counts.set_index(pd.DatetimeIndex(counts[day]))[rows].sort_index().asfreq("D", fill_value=0)
        starts = level_cuts(by_day.to_numpy())
        out = []
        for start, end in zip(starts, [*starts[1:], len(by_day)]):
            total = int(by_day.iloc[start:end].sum())
            out.append((counts[series].iloc[0], by_day.index[start].date(), by_day.index[end - 1].date(), total, total / (end - start)))
        return pd.DataFrame(out, columns=[series, "first_day", "last_day", "rows", "avg_rows"])

    return days.select(series, day, F.col(rows).cast("long").alias(rows)).groupBy(series).applyInPandas(
        periods, f"{series} string, first_day date, last_day date, rows long, avg_rows double")
