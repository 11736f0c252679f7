"""How demand moves over the years: lasting shifts, and forecasts tested on the past.

Trips are added up to one row per zone and day or week. A zone's history then has as
many rows as the calendar, whatever the number of trips, and is fitted in one task of its own.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.timeparts import week_start
from farebox.functions.workers import ship_package


def best_cuts(counts: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where to cut a series so that squared deviations from the periods' means, plus ``penalty`` per cut, are smallest.

    Periods have at least ``least`` entries. Of equally good answers the one with fewer cuts is taken,
    then the one whose cuts come earlier.
    """
    n = len(counts)
    series = counts - counts.mean()  # cuts don't depend on the level; small numbers keep sums exact
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (series, series**2))

    def deviation(a: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[a] - (sums[ends] - sums[a]) ** 2 / (ends - a)

    slack = 1e-9 * max(1.0, float(squares[-1]))
    # From the end: what the best division of the entries from ``a`` on costs, its cuts, and the first of them.
    cost, cuts, first = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for a in range(n - least, -1, -1):
        whole = deviation(a, np.array([n]))[0]
        options = [(whole, 0, n)]
        ends = np.arange(a + least, n - least + 1)
        if len(ends):
            total = deviation(a, ends) + penalty + cost[ends]
            near = ends[total <= total.min() + slack]
            fewest = near[cuts[near] == cuts[near].min()]
            options.append((total.min(), int(cuts[fewest[0]]) + 1, int(fewest[0])))
        best = min(c for c, *_ in options)
        cost[a], cuts[a], first[a] = min((o for o in options if o[0] <= best + slack), key=lambda o: o[1:])
    found, at = [], int(first[0])
    while at < n:
        found.append(at)
        at = int(first[at])
    return found


def demand_shifts(t: DataFrame, first: date, last: date, least_weeks: int = 8, strictness: float = 20.0) -> DataFrame:
    """Weeks in which a zone's weekly pickups moved to a new lasting level.

    ``zone_id, shift_date, mean_before, mean_after``. ``first`` is a Monday and ``last`` a Sunday; weeks without
    pickups count as 0, and zones with fewer pickups than weeks are left out. A cut must save
    ``strictness`` times the variance between neighbouring weeks.
    """
    ship_package()
    weeks = ((last - first).days + 1) // 7
    counts = (
        t.where((F.col("pu_zone") < 264) & F.to_date("pickup_ts").between(F.lit(first), F.lit(last)))
        .groupBy(F.col("pu_zone").alias("zone_id"), week_start("pickup_ts").alias("week")).agg(F.count("*").alias("n"))
    )

    def shifts(zone: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(weeks)
        series[[(w - first).days // 7 for w in zone["week"]]] = zone["n"]
        found = []
        if series.sum() >= weeks:
            noise = (np.diff(series) ** 2).mean() / 2
            cuts = [0, *best_cuts(series, least_weeks, strictness * noise), weeks]
            means = [series[a:z].mean() for a, z in zip(cuts, cuts[1:], strict=False)]
            found = [(zone["zone_id"].iloc[0], first + timedelta(weeks=c), *m) for c, m in zip(cuts[1:-1], zip(means, means[1:], strict=False), strict=True)]
        return pd.DataFrame(found, columns=["zone_id", "shift_date", "mean_before", "mean_after"])

    return counts.groupBy("zone_id").applyInPandas(shifts, "zone_id int, shift_date date, mean_before double, mean_after double")


def seasonal_rows(days: np.ndarray) -> np.ndarray:
    """What a day's demand may depend on: level, weekday, time of the year, and how the years go (days since 1970)."""
    weekday = np.eye(7)[(days + 3) % 7]
    turn = 2 * np.pi * days[:, None] / 365.25 * np.arange(1, 4)
    return np.column_stack([np.ones(len(days)), weekday, np.sin(turn), np.cos(turn), (days - 16_000) / 1000])


def seasonal_forecast(history: np.ndarray, start: int, ahead: int, damping: float = 30.0, half_life: float = 500.0) -> np.ndarray:
    """Expected daily counts of the ``ahead`` days after a history of daily counts that began on day ``start``.

    A damped least-squares fit in which old days count less. Quiet zones stay close to their mean.
    """
    days = np.arange(start, start + len(history) + ahead)
    rows = seasonal_rows(days)
    known, asked = rows[: len(history)], rows[len(history) :]
    weight = 0.5 ** (np.arange(len(history))[::-1] / half_life)
    mean = (weight * history).sum() / weight.sum()
    damp = np.full(rows.shape[1], damping)
    damp[0] = 1.0
    slope = np.linalg.solve((known.T * weight) @ known + np.diag(damp), (known.T * weight) @ (history - mean))
    return np.maximum(mean + asked @ slope, 0.0)


def backtest(t: DataFrame, first: date, cutoffs: list[date], ahead: int = 28) -> DataFrame:
    """Daily pickups per zone after each cutoff, with a ``prediction`` from the pickups before it.

    ``cutoff, zone_id, date, n_trips, prediction`` for every zone with pickups before the cutoff; days without pickups count as 0.
    """
    ship_package()
    counts = (
        t.where((F.col("pu_zone") < 264) & (F.to_date("pickup_ts") >= F.lit(first)))
        .groupBy(F.col("pu_zone").alias("zone_id"), F.to_date("pickup_ts").alias("date")).agg(F.count("*").alias("n"))
        .where(F.col("date") < F.lit(max(cutoffs) + timedelta(days=ahead)))
    )

    def test(zone: pd.DataFrame) -> pd.DataFrame:
        n_days = (max(cutoffs) - first).days + ahead
        series = np.zeros(n_days)
        series[[(d - first).days for d in zone["date"]]] = zone["n"]
        out = []
        for cutoff in cutoffs:
            at = (cutoff - first).days
            if series[:at].any():
                expected = seasonal_forecast(series[:at], (first - date(1970, 1, 1)).days, ahead)
                out += [(cutoff, zone["zone_id"].iloc[0], cutoff + timedelta(days=k), int(series[at + k]), expected[k]) for k in range(ahead)]
        return pd.DataFrame(out, columns=["cutoff", "zone_id", "date", "n_trips", "prediction"])

    return counts.groupBy("zone_id").applyInPandas(test, "cutoff date, zone_id int, date date, n_trips long, prediction double")
