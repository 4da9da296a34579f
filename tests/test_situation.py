"""Turning points, delays and launch data on made-up series, beside the reference SQL of other tests."""

import datetime as dt
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from sewercast.operators.delays import county_delays
from sewercast.operators.phases import BEND, NOISE, _lowest, best_bends, smoothed_signals, turning_points
from sewercast.operators.series import signal_lead_lag

START = dt.date(2024, 3, 1)


def _cost(x, z, bends):
    knots = [0, *bends, len(x) - 1]
    hats = np.column_stack([np.interp(x, x[knots], row) for row in np.eye(len(knots))])
    heights = np.linalg.lstsq(hats, z, rcond=None)[0]
    return ((z - hats @ heights) ** 2).sum() / NOISE**2 + BEND * math.log(len(x)) * len(bends)


def test_bends_are_the_best_of_all_choices():
    rng = np.random.default_rng(0)
    for n in list(range(2, 11)) * 12:
        x = np.sort(rng.choice(40, n, replace=False)).astype(float)
        z = rng.normal(size=n) * rng.choice([0.3, 2, 6])
        best = min(_cost(x, z, list(b)) for k in range(n - 1) for b in itertools.combinations(range(1, n - 1), k))
        assert _cost(x, z, best_bends(x, z)) <= best + 1e-7


def test_lines_are_kept_with_the_heights_at_which_they_are_cheapest():
    # x^2 is the lowest up to about 1.16, (x - 2)^2 / 2 + 1 from there on, and the third nowhere.
    low, first, last = _lowest(np.array([1.0, 0.5, 1.0]), np.array([0.0, -2.0, 0.0]), np.array([0.0, 3.0, 0.5]), 4.0)
    cross = math.sqrt(10) - 2
    assert low.tolist() == [0, 1]
    assert np.allclose(first, [-2, cross]) and np.allclose(last, [cross, 2 + math.sqrt(6)])


def test_series_without_a_county_is_cut_too(spark):
    levels = spark.createDataFrame([(None, "ww", START + dt.timedelta(days=i), float(i)) for i in (0, 1, 5)],
                                   "county string, signal string, date date, z double")
    assert [(r.county, r.phase, round(r.growth_rate, 9)) for r in turning_points(levels).collect()] == [(None, 1, 1.0)]


def test_turns_of_a_wave_are_found_within_three_days(spark):
    # A made-up wave that peaks on day 60 and ends on day 130.
    rng = np.random.default_rng(1)
    level = np.interp(range(200), [0, 60, 130, 199], [2, 6, 2.5, 5])
    day = [START + dt.timedelta(days=i) for i in range(200)]
    hosp = spark.createDataFrame([("Alpha", d, int(round(math.expm1(y)))) for d, y in zip(day, level)] + [("Once", START, 3), ("Lost", START, None)],
                                 "county string, date date, hospitalizations long")
    ww = spark.createDataFrame([("Alpha", d, float(y + rng.normal() * 0.1)) for d, y in zip(day, level)] + [("Flat", d, 1.0) for d in day[:9]],
                               "county string, date date, log_conc double")
    rows = turning_points(smoothed_signals(hosp, ww)).orderBy("county", "signal", "phase").collect()
    assert {(r.county, r.signal) for r in rows} == {("Alpha", "hosp"), ("Alpha", "ww"), ("Flat", "ww")}
    for signal in ("hosp", "ww"):
        pieces = [r for r in rows if (r.county, r.signal) == ("Alpha", signal)]
        turns = {r.turn: (r.start_date - START).days for r in pieces if r.turn}
        assert abs(turns["peak"] - 60) <= 3 and abs(turns["trough"] - 130) <= 3
        assert all(a.end_date == b.start_date for a, b in zip(pieces, pieces[1:]))
    flat = [r for r in rows if r.county == "Flat"]
    assert [(r.phase, r.growth_rate, r.turn) for r in flat] == [(1, 0.0, None)]


def test_a_known_delay_is_recovered(spark):
    # Made-up census that follows wastewater by nine days; one county has too few points and leans on the rest.
    wave = [3 + math.sin(i / 11) + 0.4 * math.sin(i / 5) for i in range(200)]
    points = [(c, "hosp", t, wave[t + 20 - 9]) for c in ("A", "B") for t in range(1, 121)] + [("Thin", "hosp", t, 1.0) for t in range(1, 121)]
    points += [(c, "ww", t, wave[t + 20]) for c in ("A", "B") for t in range(1, 121, 2)] + [("Thin", "ww", 5, 1.0)]
    spans = spark.createDataFrame([("A", 120), ("B", 120), ("Thin", 120)], "county string, last_t int")
    got = county_delays(spark.createDataFrame(points, "county string, signal string, t int, y double"), spans)
    assert {r.county: r.delay for r in got.collect()}.keys() == {"A", "B", "Thin"}
    assert got.where(F.abs(F.col("delay") - 9) > 2).isEmpty()


def test_a_signal_that_never_varies_has_no_correlation(spark):
    # A made-up county whose census stays at 4 while wastewater rises.
    points = [("Still", "hosp", t, 1.6) for t in range(1, 61)] + [("Still", "ww", t, t / 10) for t in range(1, 61)]
    spans = spark.createDataFrame([("Still", 60)], "county string, last_t int")
    got = county_delays(spark.createDataFrame(points, "county string, signal string, t int, y double"), spans)
    assert [tuple(r) for r in got.collect()] == [("Still", 0)]
    day = [START + dt.timedelta(days=i) for i in range(60)]
    hosp = spark.createDataFrame([("Still", d, 4) for d in day], "county string, date date, hospitalizations long")
    ww = spark.createDataFrame([("Still", d, i / 10) for i, d in enumerate(day)], "county string, date date, log_conc double")
    assert {r.correlation for r in signal_lead_lag(hosp, ww).collect()} == {None}
