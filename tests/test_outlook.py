"""Forecasts, what was known on past days, and releases as text."""

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratum import runs
from stratum.feeds import EPIDEMIOLOGY
from stratum.plans.forecast import case_forecast
from stratum.plans.vintages import case_count_vintages

CUTOFF = datetime.date(2022, 9, 3)


def day(n):
    return CUTOFF + datetime.timedelta(days=n)


def series(spark, rows):
    return spark.createDataFrame([(k, day(n), v) for k, n, v in rows], "location_key string, date date, new_confirmed bigint")


def test_forecast_carries_level_and_rate_on(spark):
    steady = [("A", n, 40) for n in range(-27, 1)]
    falling = [("B", n, round(1000 * 0.95 ** (n + 27))) for n in range(-27, 1)]
    soaring = [("C", n, 10 ** (n + 14)) for n in range(-13, 1)]
    corrected = [("D", n, -5) for n in range(-27, 1)]
    sparse = [("E", n, 7) for n in range(-12, 1)] + [("E", n, None) for n in range(-27, -12)] + [("E", -28, 7)]
    found = case_forecast(series(spark, steady + falling + soaring + corrected + sparse), CUTOFF).collect()
    by_key = defaultdict(dict)
    for r in found:
        by_key[r.location_key][(r.date - CUTOFF).days] = r.forecast
        assert r.actual is None
    assert set(by_key) == {"A", "B", "C", "D"} and all(set(days) == set(range(1, 15)) for days in by_key.values())
    assert all(v == pytest.approx(40) for v in by_key["A"].values())
    assert all(v == pytest.approx(1000 * 0.95 ** (n + 27), rel=0.02) for n, v in by_key["B"].items())
    assert by_key["C"][8] == pytest.approx(2 * by_key["C"][1])
    assert set(by_key["D"].values()) == {0.0}


def test_later_values_shape_no_forecast(spark):
    known = [("A", n, 20 + n % 5) for n in range(-27, 1)]
    one = case_forecast(series(spark, known), CUTOFF)
    other = case_forecast(series(spark, known + [("A", 1, 9000), ("A", 3, None), ("A", 15, 1)]), CUTOFF)
    assert {(r.date, r.forecast) for r in one.collect()} == {(r.date, r.forecast) for r in other.collect()}
    assert {r.date: r.actual for r in other.collect()}[day(1)] == 9000


def test_forecast_beats_last_week_repeated(spark, sf):
    counts = {(r.location_key, r.date): r.new_confirmed for r in runs._states(spark, sf, ["epidemiology"])["epidemiology"].collect()}
    ours, naive = [], []
    for r in runs.case_forecast(spark, sf, CUTOFF).collect():
        assert r.actual == counts.get((r.location_key, r.date)) and r.forecast >= 0
        ahead = (r.date - CUTOFF).days
        last = counts.get((r.location_key, r.date - datetime.timedelta(days=7 if ahead <= 7 else 14)))
        if r.actual is not None and last is not None:
            ours.append(abs(r.forecast - r.actual))
            naive.append(abs(last - r.actual))
    assert len(ours) > 50 and sum(ours) <= 0.75 * sum(naive)


def test_vintages_follow_corrections(spark):
    rows = [  # file, delivery day, location, cases, deaths
        (1, 1, "X_A", 5, None), (1, 1, "X_B", 7, None), (1, 1, "X", 12, 1),
        (2, 2, "X_A", 6, None), (2, 2, "X_B", 6, None),  # moved from one to the other: no total changes
        (3, 3, "X_A", 2, 0), (4, 3, "X_A", 3, 0),  # the later file of the day counts
        (5, 4, "X_A", 9, 9), (5, 4, "X_A", 8, 9),  # two different rows in one file: neither counts
        (6, 5, "X_A", None, None), (6, 5, "X_C", 1, None), (6, 5, None, 1, 1),
    ]
    others = [F.lit(None).cast("bigint").alias(c) for c in EPIDEMIOLOGY.measure_names if c not in ("new_confirmed", "new_deceased")]
    given = spark.createDataFrame(
        [(f, datetime.datetime(2022, 9, d, 12, f), k, c, x) for f, d, k, c, x in rows],
        "file_id bigint, delivered_at timestamp, location_key string, new_confirmed bigint, new_deceased bigint",
    ).select("*", F.lit("latest").alias("edition"), F.lit(CUTOFF).alias("date"), *others)
    found = {(r.country, r.level, r.known_on.day, r.locations, r.new_confirmed, r.new_deceased) for r in case_count_vintages(given).collect()}
    assert found == {
        ("X", 0, 1, 1, 12, 1),
        ("X", 1, 1, 2, 12, None), ("X", 1, 3, 2, 9, 0), ("X", 1, 5, 3, 7, None),
    }
