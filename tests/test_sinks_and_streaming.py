"""Round trips through the report writers, and streaming resume without loss or double counting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from farebox.operators.cleaning import conform_trips
from farebox.sources import compact_parts, read_csv, write_by_hour, write_parts, write_report
from farebox.sources.tables import TRIP_TABLE_SCHEMA, read_trip_extract, read_trip_table
from farebox.streaming import jobs
from farebox.streaming.store import current, start_keyed
from farebox.operators import demand
from tests.conftest import canon


def _csv_files(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".csv"))


def test_report_is_one_sorted_file_and_supersedes(spark, tmp_path):
    from farebox.sources.sinks import latest_version

    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, None)], "k int, v string").repartition(3)
    path = str(tmp_path / "report")
    first = write_report(df, path, ["k"])
    second = write_report(df.filter("k > 1"), path, ["k"])
    assert latest_version(spark, path) == second and first != second
    assert len(_csv_files(second)) == 1
    lines = open(os.path.join(second, _csv_files(second)[0])).read().splitlines()
    assert lines == ["k,v", "2,", "3,c"]
    # The earlier version is superseded, not deleted.
    assert os.path.isdir(first)


def test_parts_fail_if_folder_exists_and_keep_order(spark, tmp_path):
    df = spark.range(100).select(F.col("id").alias("n"), (F.col("id") % 7).alias("g")).repartition(4)
    path = str(tmp_path / "parts")
    write_parts(df, path, [F.col("n").desc()])
    with pytest.raises(AnalysisException):
        write_parts(df, path)
    text = []
    for f in _csv_files(path):
        text += open(os.path.join(path, f)).read().splitlines()
    assert [int(x.split(",")[0]) for x in text] == list(range(99, -1, -1))


def test_compact_parts_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(h, z, z + 1, (h * 7 + z) % 5 + 1) for h in range(3) for z in range(20)] + [(None, None, 4, 9)],
                               "hour int, pu_zone int, do_zone int, n_trips long")
    src, dst = str(tmp_path / "parts"), str(tmp_path / "merged")
    write_parts(df.repartition(5), src)
    merged = compact_parts(spark, src, dst, df.schema, [F.col("hour").desc_nulls_last(), F.col("n_trips").desc(), "pu_zone", "do_zone"])
    assert canon(merged.collect()) == canon(df.collect())
    from farebox.sources.sinks import latest_version

    assert len(_csv_files(latest_version(spark, dst))) == 1
    rows = merged.collect()
    keys = [(-(r.hour if r.hour is not None else -1), -r.n_trips, r.pu_zone if r.pu_zone is not None else 10**9) for r in rows]
    assert keys == sorted(keys)


def test_write_by_hour_one_file_per_hour(spark, tmp_path):
    flow = spark.createDataFrame([(h, z, (z * 3) % 11, z % 4) for h in range(24) for z in range(10)],
                                 "hour int, location_id int, pickup_count long, dropoff_count long")
    path = str(tmp_path / "by_hour")
    write_by_hour(flow, path, "pickup_count")
    hours = sorted(d for d in os.listdir(path) if d.startswith("hour="))
    assert len(hours) == 24
    for h in hours:
        files = _csv_files(os.path.join(path, h))
        assert len(files) == 1
        counts = [int(x.split(",")[1]) for x in open(os.path.join(path, h, files[0])).read().splitlines()[1:]]
        assert counts == sorted(counts, reverse=True)


def test_read_csv_with_declared_schema(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,x\n2,y\n")
    assert read_csv(spark, path, schema="a int, b string").collect()[1].a == 2
    assert read_csv(spark, path).schema["a"].dataType.simpleString() == "string"


def test_extract_reads_csv_as_text(spark, tmp_path, sf001):
    src = read_trip_extract(spark, f"{sf001}/trip_extract.parquet")
    path = str(tmp_path / "extract")
    src.write.csv(path, header=True)
    back = read_trip_extract(spark, path, fmt="csv")
    assert back.count() == src.count() and all(f.dataType.simpleString() == "string" for f in back.schema.fields)


def test_stream_resumes_without_loss_or_double_counting(spark, tmp_path, sf001):
    table = read_trip_table(spark, f"{sf001}/yellow_trips.parquet")
    src = tmp_path / "arriving"
    src.mkdir()
    # Deliver the table in six files; the stream sees three, stops, then sees the rest.
    pieces = table.randomSplit([1.0] * 6, seed=7)
    for i, piece in enumerate(pieces[:3]):
        piece.coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        for f in os.listdir(tmp_path / f"stage{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"stage{i}" / f, src / f"yellow_trips_{i}_{f}")
    folder = str(tmp_path / "result")
    keys = ["hour", "location_id"]
    rows = jobs.trip_rows(spark, str(src))
    start_keyed(jobs.zone_flow_by_hour_updates(rows), folder).awaitTermination()
    partial = current(spark, folder, keys, jobs.zone_flow_by_hour_updates(rows).schema)
    first_three = conform_trips(spark.read.schema(TRIP_TABLE_SCHEMA).parquet(str(src)))
    assert canon(partial.collect()) == canon(demand.zone_flow_by_hour(first_three).collect())
    for i, piece in enumerate(pieces[3:], start=3):
        piece.coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        for f in os.listdir(tmp_path / f"stage{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"stage{i}" / f, src / f"yellow_trips_{i}_{f}")
    rows = jobs.trip_rows(spark, str(src))
    start_keyed(jobs.zone_flow_by_hour_updates(rows), folder).awaitTermination()
    final = current(spark, folder, keys, jobs.zone_flow_by_hour_updates(rows).schema)
    assert canon(final.collect()) == canon(demand.zone_flow_by_hour(conform_trips(table)).collect())


def test_streaming_hourly_demand_counts_late_rows(spark, tmp_path):
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_TABLE_SCHEMA.fields)
    base = dict(vendorid=1, passenger_count=1, trip_distance=1.0, ratecodeid=1, store_and_fwd_flag="N",
                pulocationid=4, dolocationid=4, payment_type=1, fare_amount=5.0, extra=0.0, mta_tax=0.5,
                tip_amount=0.0, tolls_amount=0.0, improvement_surcharge=0.3, total_amount=5.8)
    import datetime as dt

    def row(day, hour):
        p = dt.datetime(2018, 1, day, hour, 10)
        return {**base, "tpep_pickup_datetime": p, "tpep_dropoff_datetime": p + dt.timedelta(minutes=5)}

    src = tmp_path / "in"
    folder = str(tmp_path / "state")
    batches = [[row(1, 8), row(1, 8)], [row(3, 8)], [row(3, 8)] * 3]
    for i, batch in enumerate(batches):
        spark.createDataFrame([tuple(r[f.name] for f in TRIP_TABLE_SCHEMA.fields) for r in batch], ddl).coalesce(1) \
            .write.parquet(str(src / f"b{i}"))
    # One stream over all three deliveries, one file per micro-batch; the last adds late rows to day 3.
    rows = conform_trips(spark.readStream.schema(TRIP_TABLE_SCHEMA).option("recursiveFileLookup", True)
                              .option("maxFilesPerTrigger", 1).parquet(str(src)))
    start_keyed(jobs.daily_pickup_counts_updates(rows), folder).awaitTermination()
    counts = current(spark, folder, ["zone_id", "day", "hour"], jobs.daily_pickup_counts_updates(rows).schema)
    row8 = jobs.hourly_demand_from_counts(counts).first()
    assert (row8.zone_id, row8.hour, row8.mean_trips) == (4, 8, 3.0)
    assert row8.sd_trips == pytest.approx(2 ** 0.5)


def test_snapshot_then_more_batches(spark, tmp_path, sf001):
    from farebox.streaming.store import snapshot

    table = read_trip_table(spark, f"{sf001}/yellow_trips.parquet")
    src = tmp_path / "arriving"
    pieces = table.randomSplit([1.0] * 4, seed=3)
    folder = str(tmp_path / "result")
    keys = ["hour", "location_id"]
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(str(src / f"p{i}"))
        rows = conform_trips(spark.readStream.schema(TRIP_TABLE_SCHEMA).option("recursiveFileLookup", True)
                             .option("maxFilesPerTrigger", 1).parquet(str(src)))
        updates = jobs.zone_flow_by_hour_updates(rows)
        start_keyed(updates, folder).awaitTermination()
        if i == 1:
            assert snapshot(spark, folder, keys, updates.schema) >= 1
    final = current(spark, folder, keys, updates.schema)
    assert canon(final.collect()) == canon(demand.zone_flow_by_hour(conform_trips(table)).collect())


def test_readers_match_column_names_without_case(spark, tmp_path, sf001):
    from farebox.sources.tables import TRIP_EXTRACT_SCHEMA

    trips_src = read_trip_table(spark, f"{sf001}/yellow_trips.parquet")
    shouty = trips_src.select(*[F.col(c).alias(c.upper() if i % 2 else c.title()) for i, c in enumerate(trips_src.columns)])
    path = str(tmp_path / "mixed_case_trips")
    shouty.write.parquet(path)
    back = conform_trips(read_trip_table(spark, path))
    assert canon(back.collect()) == canon(conform_trips(trips_src).collect())

    ext = read_trip_extract(spark, f"{sf001}/trip_extract.parquet")
    spelled = {"tpeppickupdatetime": "tpepPickupDateTime", "pulocationid": "puLocationId", "tripdistance": "tripDistance"}
    epath = str(tmp_path / "mixed_case_extract")
    ext.select(*[F.col(c).alias(spelled.get(c, c)) for c in ext.columns]).write.parquet(epath)
    again = read_trip_extract(spark, epath)
    assert [f.name for f in again.schema.fields] == [f.name for f in TRIP_EXTRACT_SCHEMA.fields]
    assert canon(again.collect()) == canon(ext.collect())


def test_empty_report_round_trip(spark):
    from farebox.plans.common import publish_report

    empty = spark.createDataFrame([], "zone_id int, avg_dist double")
    back = publish_report(spark, empty, "empty_report", ["zone_id"])
    assert back.count() == 0 and back.columns == ["zone_id", "avg_dist"]


def test_run_keyed_snapshots_after_enough_batches(spark, tmp_path, sf001):
    from farebox.streaming.store import batches_since_snapshot, run_keyed

    table = read_trip_table(spark, f"{sf001}/yellow_trips.parquet")
    src = tmp_path / "arriving"
    for i, piece in enumerate(table.randomSplit([1.0] * 3, seed=9)):
        piece.coalesce(1).write.parquet(str(src / f"p{i}"))
    rows = conform_trips(spark.readStream.schema(TRIP_TABLE_SCHEMA).option("recursiveFileLookup", True)
                         .option("maxFilesPerTrigger", 1).parquet(str(src)))
    folder = str(tmp_path / "result")
    result = run_keyed(jobs.zone_flow_by_hour_updates(rows), folder, ["hour", "location_id"], snapshot_every=2)
    assert batches_since_snapshot(spark, folder) == 0
    assert canon(result.collect()) == canon(demand.zone_flow_by_hour(conform_trips(table)).collect())


def test_half_written_snapshot_is_ignored(spark, tmp_path):
    from farebox.streaming.store import current, snapshot

    folder = str(tmp_path / "report")
    for batch, n in enumerate((5, 7)):
        spark.sql(f"SELECT 1 AS k, {n} AS n").write.parquet(f"{folder}/changes/_batch_id={batch}")
    spark.sql("SELECT 1 AS k, 99 AS n, 9L AS _batch_id").write.parquet(f"{folder}/snapshots/unfinished")
    schema = spark.sql("SELECT 1 AS k, 1 AS n").schema
    assert [tuple(r) for r in current(spark, folder, ["k"], schema).collect()] == [(1, 7)]
    assert snapshot(spark, folder, ["k"], schema) == 1
    assert [tuple(r) for r in current(spark, folder, ["k"], schema).collect()] == [(1, 7)]


def test_stream_takes_snapshots_while_it_runs(spark, tmp_path, sf001):
    from farebox.streaming.store import batches_since_snapshot

    table = read_trip_table(spark, f"{sf001}/yellow_trips.parquet")
    src, folder, keys = tmp_path / "arriving", str(tmp_path / "result"), ["hour", "location_id"]
    for i, piece in enumerate(table.randomSplit([1.0] * 3, seed=4)):
        piece.coalesce(1).write.parquet(str(src / f"p{i}"))
    rows = conform_trips(spark.readStream.schema(TRIP_TABLE_SCHEMA).option("recursiveFileLookup", True)
                         .option("maxFilesPerTrigger", 1).parquet(str(src)))
    updates = jobs.zone_flow_by_hour_updates(rows)
    start_keyed(updates, folder, keys=keys, snapshot_every=2).awaitTermination()
    assert batches_since_snapshot(spark, folder) == 1  # the third batch
    assert canon(current(spark, folder, keys, updates.schema).collect()) == canon(demand.zone_flow_by_hour(conform_trips(table)).collect())


def test_hours_close_once_and_late_rows_are_kept(spark, tmp_path):
    from farebox.streaming import closing

    # Pickups made up for this test, in the order of their arrival; the second batch closes 1 January.
    batches = [["01-01 10:05", "01-01 10:55", "01-02 09:00"], ["01-01 10:10", "01-03 11:00"], ["01-01 10:59", "01-01 12:00", "01-03 10:59"], ["01-05 11:59:59"]]
    folder, source = str(tmp_path / "live"), str(tmp_path / "arriving")
    schema = "pu_zone int, pickup_ts timestamp_ntz"

    def deliver(rows):
        table = spark.createDataFrame([(7, f"2018-{r}") for r in rows], "pu_zone int, at string").select("pu_zone", F.col("at").cast("timestamp_ntz").alias("pickup_ts"))
        table.coalesce(1).write.mode("append").parquet(source)
        closing.start_publishing(spark.readStream.schema(schema).parquet(source), folder).awaitTermination()  # a restart for every batch
        return {(str(r.hour_start)[5:13], r.n_trips) for r in closing.published(spark, folder).collect()}

    assert deliver(batches[0]) == set()
    assert deliver(batches[1]) == {("01-01 10", 3)}
    assert deliver(batches[2]) == {("01-01 10", 3)}
    assert {(str(r.hour_start)[5:13], r.n_trips) for r in closing.open_hours(spark, folder).collect()} == {
        ("01-01 12", 1), ("01-02 09", 1), ("01-03 10", 1), ("01-03 11", 1)}
    assert deliver(batches[3]) == {("01-01 10", 3), ("01-01 12", 1), ("01-02 09", 1), ("01-03 10", 1)}
    assert [str(r.pickup_ts) for r in closing.late_rows(spark, folder).collect()] == ["2018-01-01 10:59:00"]
    # A batch that comes again, as after a stop, changes nothing.
    closing.take_batch(spark.read.schema(schema).parquet(source), 3, folder, 48)
    got = {str(r.hour_start)[5:13]: (r.n_trips, r.n_late) for r in closing.accounts(spark, folder).collect()}
    assert got == {"01-01 10": (4, 1), "01-01 12": (1, 0), "01-02 09": (1, 0), "01-03 10": (1, 0), "01-03 11": (1, 0), "01-05 11": (1, 0)}
