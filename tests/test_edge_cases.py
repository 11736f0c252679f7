"""Inputs that are malformed, empty, or stored in another layout than usual."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from farebox.operators import demand
from farebox.operators.models import fit_forest
from farebox.operators.payments import independence_test
from farebox.sources import write_report
from farebox.sources.tables import read_trip_table
from farebox.streaming import jobs, store
from tests.conftest import canon


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path, sf001):
    trips = read_trip_table(spark, f"{sf001}/yellow_trips.parquet")
    trips.repartition(3).write.parquet(str(tmp_path / "in" / "yellow_trips.parquet"))
    rows = jobs.trip_rows(spark, str(tmp_path / "in"), files_per_batch=1)
    got = store.run_keyed(jobs.zone_flow_by_hour_updates(rows), str(tmp_path / "out"), ["hour", "location_id"])
    want = demand.zone_flow_by_hour(jobs.conform_trips(trips))
    assert canon(got.select(want.columns).collect()) == canon(want.collect())


def test_report_is_written_behind_a_parallel_scan(spark, tmp_path):
    scanned = spark.sparkContext.accumulator(0)
    rows = spark.range(0, 1000, 1, 6)
    rows.foreachPartition(lambda _: scanned.add(1))
    folder = write_report(rows.select(F.spark_partition_id().alias("part"), "id"), str(tmp_path / "r"), ["id"])
    back = spark.read.csv(folder, header=True, inferSchema=True)
    assert back.select("part").distinct().count() == scanned.value == 6
    assert [r.id for r in back.collect()] == list(range(1000))


def test_independence_of_nothing_and_of_very_many(spark):
    cells = "a string, b string, n long"
    assert independence_test(spark.createDataFrame([], cells), "a", "b").first()[:] == (0.0, 0, 1.0)
    big = 10**12
    even = [(a, b, big + (a == b == "x") * 10**6) for a in "xyz" for b in "xyz"]
    got = independence_test(spark.createDataFrame(even, cells), "a", "b").first()
    total = 9 * big + 10**6
    sums = {k: 3 * big + (k == "x") * 10**6 for k in "xyz"}
    want = sum((n * total - sums[a] * sums[b]) ** 2 / (sums[a] * sums[b] * total) for a, b, n in even)
    assert got.dof == 4 and got.statistic == pytest.approx(want, rel=1e-3)


def test_forest_does_not_depend_on_row_order(spark):
    rows = spark.range(2000).select((F.col("id") % 97).cast("double").alias("x"), (F.col("id") % 13).cast("double").alias("y"))
    rows = rows.withColumn("z", F.col("x") * F.col("y"))
    found = [fit_forest(r, ["x", "y"], "z").transform(rows).agg(F.sum("prediction")).first()[0]
             for r in (rows.repartition(2), rows.orderBy(F.rand(3)).repartition(5))]
    assert found[0] == pytest.approx(found[1], rel=1e-12)
