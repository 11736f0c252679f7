"""Fleet planning figures on small hand-made trips."""

from datetime import date

from farebox.operators import clustering, planning
from farebox.sources.catalog import content_id, load_trips
from farebox.sources.tables import TRIP_EXTRACT_SCHEMA


def _trips(spark, *rows):
    cells = ", ".join(f"(TIMESTAMP_NTZ '{a}', TIMESTAMP_NTZ '{b}', {p}, {d}, {m}D, {f}D)" for a, b, p, d, m, f in rows)
    return spark.sql(f"SELECT * FROM VALUES {cells} AS t(pickup_ts, dropoff_ts, pu_zone, do_zone, trip_distance, fare_amount)")


def test_trips_under_way(spark):
    t = _trips(spark, ("2018-03-11 08:50:00", "2018-03-11 09:10:00", 1, 2, 3.0, 9.0),
               ("2018-03-11 09:10:00", "2018-03-11 09:40:00", 1, 2, 3.0, 9.0),
               ("2018-03-11 23:50:00", "2018-03-12 00:20:00", 1, 2, 3.0, 9.0),
               ("2018-03-11 10:50:00", "2018-03-11 10:10:00", 1, 2, 3.0, 9.0))
    got = {(str(r.date), r.hour): (r.peak_trips, round(r.mean_trips * 3600)) for r in planning.trips_under_way(t).collect()}
    assert got == {("2018-03-11", 8): (1, 600), ("2018-03-11", 9): (1, 2400), ("2018-03-11", 23): (1, 600), ("2018-03-12", 0): (1, 1200)}


def test_fare_guide(spark):
    t = _trips(spark, *[("2018-01-01 08:00:00", f"2018-01-01 08:0{k}:00", 5, 6, 1.0, fare) for k, fare in enumerate((5, 6, 8, 20), 1)],
               ("2018-01-01 08:00:00", "2018-01-01 08:05:00", 5, 264, 1.0, 7.0))
    assert [tuple(r) for r in planning.fare_guide(t).collect()] == [(5, 6, 4, 5.0, 6.0, 20.0, 120, 240)]


def test_demand_by_date_keeps_years_apart(spark):
    t = _trips(spark, *[(f"{day} 07:30:00", f"{day} 07:40:00", 4, 5, 1.0, 5.0) for day in ("2014-03-03", "2015-03-02", "2015-03-02")])
    got = {(str(r.date), r.week, r.split, r.n_trips) for r in planning.demand_by_date(t).collect()}
    assert got == {("2014-03-03", 10, "test", 1), ("2015-03-02", 10, "test", 2)}


def test_unusual_days_count_empty_days(spark):
    t = _trips(spark, ("2018-05-07 07:30:00", "2018-05-07 07:40:00", 4, 5, 1.0, 5.0))
    (row,) = planning.unusual_days(t).collect()
    assert (row.zone_id, str(row.date), row.weekday, row.n_trips, round(row.mean_trips * 53)) == (4, "2018-05-07", 2, 1, 1)


def test_no_price_cluster_is_empty(spark):
    prices = [10.0] * 50 + [11.0, 12.0, 13.0, 14.0, 60.0]
    zones = spark.createDataFrame(list(enumerate(prices)), "zone_id int, avg_total double")
    got = {r.avg_total: r.cluster for r in clustering.cluster_zones(zones).collect()}
    assert got == {10.0: 0, 11.0: 1, 12.0: 2, 13.0: 3, 14.0: 4, 60.0: 5}


def test_demand_forecast_covers_quiet_hours_and_ignores_the_period(spark):
    past = [(f"2017-01-{d:02} 08:05:00", f"2017-01-{d:02} 08:15:00", 4, 5, 1.0, 5.0) for d in range(2, 30)]
    ahead = [("2017-01-30 08:05:00", "2017-01-30 08:15:00", 4, 5, 1.0, 5.0)] * 9 + [("2017-01-30 08:05:00", "2017-01-30 08:15:00", 7, 5, 1.0, 5.0)]
    period = date(2017, 1, 2), date(2017, 1, 30), date(2017, 1, 31)
    got, without = ({(r.zone_id, r.date.day, r.hour): (r.n_trips, r.prediction) for r in planning.demand_forecast(t, *period).collect()}
                    for t in (_trips(spark, *past, *ahead), _trips(spark, *past)))
    assert set(got) == {(4, d, h) for d in (30, 31) for h in range(24)}
    assert got[4, 30, 8][0] == 9 and got[4, 31, 8][0] == 0 and got[4, 31, 9] == (0, 0)
    assert abs(got[4, 30, 8][1] - 1) < 1e-9  # one pickup every day at that hour
    assert {k: p for k, (_, p) in got.items()} == {k: p for k, (_, p) in without.items()}


def test_a_load_adds_each_extract_once(spark, tmp_path):
    # Rows made up for this test: a repeated trip, a header line among the rows, and a malformed zone.
    names = TRIP_EXTRACT_SCHEMA.names
    good = {"tpeppickupdatetime": "2018-01-02 03:04:05 UTC", "pulocationid": " 7 "}
    rows = [good, good, dict(zip(names, names, strict=True)), good | {"pulocationid": "x"}]
    extract = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TRIP_EXTRACT_SCHEMA)
    for _ in range(2):
        loaded = load_trips(extract, "loaded_twice", "loaded_twice_rejected", str(tmp_path / "tables"))
        assert sorted((str(r.pickup_date), r.pu_zone or 0) for r in loaded.collect()) == [("2018-01-02", 0), ("2018-01-02", 7), ("2018-01-02", 7)]
        assert spark.table("loaded_twice").count() == 3
        assert [r.tpeppickupdatetime for r in spark.table("loaded_twice_rejected").collect()] == ["tpeppickupdatetime"]


def test_extracts_that_differ_in_any_cell_are_different_loads(spark):
    # Cells made up for this test; each pair of rows holds the same values in other cells.
    extracts = [[("1", None), (None, "2")], [(None, "1"), ("2", None)], [("12", ""), (None, None)], [("1", "2"), (None, None)], [("", None), ("12", None)]]
    tables = [spark.createDataFrame(rows, "a string, b string") for rows in extracts]
    assert len({content_id(t) for t in tables}) == len(extracts)
    assert content_id(tables[0]) == content_id(tables[0].orderBy("b").repartition(3))
