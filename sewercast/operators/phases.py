"""Phases of steady growth or decline in each county's signals, and the turns between them.

A series becomes one unbroken line of straight pieces.  Every bend costs as
much as it has to explain, so noise makes none.  The best line is found
exactly: for each date, the cost of all lines that bend there is a set of
parabolas in the line's height, and only those that are lowest somewhere are
carried on (Fearnhead, Maidstone and Letchford 2019).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Standard deviation of a log level around its trend, and the price of a bend in units of ln(n).
NOISE = 0.44
BEND = 3.0
NO_SLOPE = 1e-9
PIECES = "county string, signal string, phase int, start_date date, end_date date, start_level double, growth_rate double, turn string"


def smoothed_signals(hosp_daily: DataFrame, ww: DataFrame) -> DataFrame:
    """Both signals per county as ``z`` on each of their dates: the median log level of the seven days around it."""
    counts = hosp_daily.where("hospitalizations >= 0").select(
        "county", F.lit("hosp").alias("signal"), "date", F.log1p(F.col("hospitalizations").cast("double")).alias("y"))
    levels = ww.where("log_conc is not null").select("county", F.lit("ww").alias("signal"), "date", F.col("log_conc").alias("y"))
    near = Window.partitionBy("county", "signal").orderBy(F.unix_date("date")).rangeBetween(-3, 3)
    return counts.unionByName(levels).select("county", "signal", "date", F.percentile("y", 0.5).over(near).alias("z"))


def _lowest(a: np.ndarray, b: np.ndarray, c: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes of the parabolas ``a x^2 + b x + c`` that are the lowest of all at some x, from the first x
    to the last at which any is at ``most``, and the first and last x at which each is.  All must reach ``most``."""
    reach, middle = np.sqrt(np.maximum(b * b - 4 * a * (c - most), 0)) / (2 * a), -b / (2 * a)
    at, end = (middle - reach).min(), (middle + reach).max()
    now = int((a * at * at + b * at + c).argmin())
    found, starts = [now], [at]
    while True:
        da, db, dc = a - a[now], b - b[now], c - c[now]
        with np.errstate(all="ignore"):
            # The next x at which another parabola dips below the lowest one so far.
            roots = 2 * dc / (np.sqrt(db * db - 4 * da * dc) - db)
        roots[~(roots > at)] = np.inf
        roots[now] = np.inf
        after = int(roots.argmin())
        if roots[after] > end or len(found) > 4 * len(a):
            break
        now, at = after, roots[after]
        found.append(now)
        starts.append(at)
    low, place = np.unique(found, return_inverse=True)
    first, last = np.full(len(low), np.inf), np.full(len(low), -np.inf)
    np.minimum.at(first, place, starts)
    np.maximum.at(last, place, [*starts[1:], end])
    return low, first, last


def best_bends(x: np.ndarray, z: np.ndarray, noise: float = NOISE, bend: float = BEND) -> list[int]:
    """Positions where the line through ``z`` at the rising ``x`` bends, ends left out, such that squared
    residuals over ``noise`` squared plus ``bend * ln(n)`` per bend are least."""
    n, price = len(x), bend * np.log(len(x))
    x = x - x[0]
    sums = {k: np.concatenate([[0.0], np.cumsum(v)]) for k, v in
            {"x": x, "xx": x * x, "z": z, "xz": x * z, "zz": z * z}.items()}
    # Lines up to a bend at ``at``: their cost is the parabola (a, b, c) in the height there, and each is the
    # cheapest only at heights from ``first`` to ``last``; ``before`` leads back.
    at, before = np.zeros(1, int), [-1]
    a, b, c = np.ones(1), np.array([-2 * z[0]]), np.array([z[0] ** 2])
    alive, places = np.zeros(1, int), [0]
    a, b, c = a / noise**2, b / noise**2, c / noise**2
    first, last = np.array([-np.inf]), np.array([np.inf])
    for t in range(1, n):
        # Sums over a new piece from each earlier date of w, w^2, zw for the weight w of the height at t, from 0 there to 1.
        s, m = x[:t], t - np.arange(t)
        span = x[t] - s
        part = {k: v[t + 1] - v[1:t + 1] for k, v in sums.items()}
        w = (part["x"] - m * s) / span
        ww = (part["xx"] - 2 * s * part["x"] + m * s**2) / span**2
        zw = (part["xz"] - s * part["z"]) / span
        # Each line takes those from its last bend.
        own, cross, lone, ww, zw, zz = (v[at] / noise**2 for v in (
            m - 2 * w + ww, 2 * (w - ww), -2 * (part["z"] - zw), ww, zw, part["zz"]))
        full, half = own + a, lone + b
        new_a = ww - cross**2 / (4 * full)
        new_b = -2 * zw - cross * half / (2 * full)
        new_c = zz + c - half**2 / (4 * full)
        least = new_c - new_b**2 / (4 * new_a)
        if t == n - 1:
            line, bends = int(alive[least.argmin()]), []
            while line > 0:
                bends.append(places[line])
                line = before[line]
            return bends[::-1]
        best = least.min() + 1e-6
        # If a line would have its last bend at a height where another is cheaper, only its cost with that
        # bend kept between ``first`` and ``last`` counts.
        height = (cross * new_b / (2 * new_a) - half) / (2 * full)
        least = least + (full - cross**2 / (4 * ww)) * (height - np.clip(height, first, last)) ** 2
        # Two more bends lead from the best line to any other, and one if that bends here anyway, so a
        # line that is worse by more never wins.
        keep, able = least <= best + 2 * price, np.flatnonzero(least <= best + price)
        low, low_first, low_last = _lowest(new_a[able], new_b[able], new_c[able], best + price)
        low = able[low]
        before += alive[low].tolist()
        alive = np.concatenate([alive[keep], np.arange(len(places), len(places) + len(low))])
        places += [t] * len(low)
        at = np.concatenate([at[keep], np.full(len(low), t)])
        first, last = np.concatenate([first[keep], low_first]), np.concatenate([last[keep], low_last])
        a = np.concatenate([a[keep], new_a[low]])
        b = np.concatenate([b[keep], new_b[low]])
        c = np.concatenate([c[keep], new_c[low] + price])
    return []


def _pieces(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    dates, z = series["date"].to_numpy(), series["z"].to_numpy()
    x = np.array([d.toordinal() for d in dates], float)
    knots = [0, *best_bends(x, z), len(x) - 1]
    hats = np.column_stack([np.interp(x, x[knots], row) for row in np.eye(len(knots))])
    heights = np.linalg.lstsq(hats, z, rcond=None)[0]
    slopes = np.diff(heights) / np.diff(x[knots])
    slopes[np.abs(slopes) < NO_SLOPE] = 0.0
    turns = [None] + ["peak" if p > 0 > s else "trough" if p < 0 < s else None for p, s in zip(slopes, slopes[1:])]
    return pd.DataFrame({"county": series["county"].iloc[0], "signal": series["signal"].iloc[0], "phase": range(1, len(knots)),
                         "start_date": dates[knots[:-1]], "end_date": dates[knots[1:]], "start_level": heights[:-1],
                         "growth_rate": slopes, "turn": turns})


def turning_points(signals: DataFrame) -> DataFrame:
    """The straight pieces of every county's signals in time order, with ``turn`` naming a peak or trough at
    their start.  A task holds one series, whose length the calendar bounds; series with one date are left out."""
    dates = F.count(F.lit(1)).over(Window.partitionBy("county", "signal"))
    many = signals.withColumn("dates", dates).where("dates > 1").drop("dates")
    # A fixed number of partitions, as series are small to Spark but slow to cut.
    tasks = 4 * signals.sparkSession.sparkContext.defaultParallelism
    return many.repartition(tasks, "county", "signal").groupBy("county", "signal").applyInPandas(_pieces, PIECES)
