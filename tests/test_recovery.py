"""Late and odd input, and going on after a job broke off."""

import datetime as dt
import os

from lodestar import fit
from lodestar.functions.numbers import with_parsed
from lodestar.jobs import clustering
from lodestar.plans.fit import resume
from lodestar.streaming import jobs as streaming


def test_odd_line_ends_are_bad_tokens(spark):
    # Lines made up for the test; only spaces, tabs and one final carriage return are no part of a token.
    lines = ["1 2 \u2028", "1 2 \u0085", " \r\r", "1 2\r", " \r", "1 2\n"]
    parsed = with_parsed(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string"))
    assert [r.parsed.status for r in parsed.orderBy("i").collect()] == ["bad_token"] * 3 + ["ok", "blank", "bad_token"]


def test_late_rows_count_in_whole_stored_hours(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [dt.datetime(2026, 6, 1, 0, 5), dt.datetime(2026, 6, 30, 0, 59), dt.datetime(2026, 3, 1, 0, 0), None]
    seeds = clustering.Centroids.from_vectors([[0.0, 0.0], [9.0, 9.0]])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        table = f"{scratch}/in/vectors.parquet"
        for i, t in enumerate(times):  # the March row lands after the June ones
            rows = spark.createDataFrame([(t, [1.0, 1.0])], "event_time timestamp_ntz, features array<double>")
            rows.coalesce(1).write.mode("append").parquet(table)
            streaming.hourly_counts(streaming.read_stream(spark, f"{scratch}/in", "vectors"), seeds, "euclidean",
                                    f"{scratch}/counts", f"{scratch}/checkpoint", None, "update")
        got = {(r.window_start, r.points) for r in streaming.latest_counts(spark, f"{scratch}/counts").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(t.replace(minute=0), 1) for t in times if t}


def test_table_folder_of_one_file_is_streamed(spark, scratch):
    spark.range(5).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    os.unlink(f"{scratch}/t.parquet/_SUCCESS")
    stream = streaming.read_stream(spark, scratch, "t")
    streaming._run_to_end(stream, lambda b, i: b.write.parquet(f"{scratch}/out/{i}"), f"{scratch}/checkpoint")
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/out").count() == 5


def test_run_stopped_between_its_files_goes_on_in_place(spark, scratch):
    points = spark.createDataFrame([([float(i % 7), float(i * i % 11)],) for i in range(60)], "features array<double>")
    seeds = clustering.Centroids.from_vectors([[0.0, 0.0], [5.0, 9.0]])
    whole = fit(points, seeds, "euclidean", iterations=5)
    fit(points, seeds, "euclidean", iterations=3, output=f"{scratch}/run")
    for name in ("part-00000.txt", ".part-00000.txt.crc", "_SUCCESS", "._SUCCESS.crc"):
        os.unlink(f"{scratch}/run/2/cost/{name}")
    earlier = os.stat(f"{scratch}/run/1/cent/part-00000.txt").st_mtime_ns
    rest = resume(points, f"{scratch}/run", None, "euclidean", iterations=5, k=2)
    assert rest.first_iteration == 2 and rest.cost_rows() == whole.cost_rows()[2:]
    assert os.stat(f"{scratch}/run/1/cent/part-00000.txt").st_mtime_ns == earlier
    assert all(os.path.exists(f"{scratch}/run/{i}/cost/_SUCCESS") for i in range(5))


def test_appended_rows_are_seen(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t.parquet")
    before = clustering.workspace(spark, scratch)
    assert clustering.workspace(spark, scratch) is before
    spark.range(3).write.mode("append").parquet(f"{scratch}/t.parquet")
    assert clustering.workspace(spark, scratch) is not before
