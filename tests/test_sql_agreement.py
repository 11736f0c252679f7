"""Every job with an SQL statement of its result returns the same rows as that statement.

The statements are plain SQL over the three tables, run in DuckDB; the jobs
run on Spark. Both read the sf0.01 tables, and the odd tables with nulls,
repeats and malformed cells.
"""

from __future__ import annotations

import pytest

from farebox.plans import flows, payments, travel, trips
from tests.conftest import canon, duck


ZONE_SENSITIVE = [
    (trips.trip_duration_speed, trips.TRIP_DURATION_SPEED_SQL),
    (trips.trip_calendar_features, trips.TRIP_CALENDAR_FEATURES_SQL),
    (trips.conform_trip_extract, trips.CONFORM_TRIP_EXTRACT_SQL),
    (travel.speed_by_hour_midpoint, travel.SPEED_BY_HOUR_MIDPOINT_SQL),
    (flows.zone_flow_between, flows.ZONE_FLOW_BETWEEN_SQL),
]


@pytest.mark.parametrize("job, sql", ZONE_SENSITIVE, ids=[j.__name__ for j, _ in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, job, sql):
    path = f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = canon(job(spark, path).collect())
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == canon(duck(path).execute(sql).fetchall())


ANSI_SENSITIVE = [
    (trips.conform_trip_extract, trips.CONFORM_TRIP_EXTRACT_SQL),
    (trips.trip_duration_speed, trips.TRIP_DURATION_SPEED_SQL),
    (payments.tip_ratio_histogram_wide, payments.TIP_RATIO_HISTOGRAM_WIDE_SQL),
    (flows.hourly_zone_flow_report, flows.HOURLY_ZONE_FLOW_REPORT_SQL),
]


@pytest.mark.parametrize("job, sql", ANSI_SENSITIVE, ids=[j.__name__ for j, _ in ANSI_SENSITIVE])
def test_results_do_not_depend_on_ansi_mode(spark, data_root, job, sql):
    path = f"{data_root}/odd"
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = canon(job(spark, path).collect())
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == canon(duck(path).execute(sql).fetchall())
