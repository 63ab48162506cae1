"""Clauses of requested, resumed and grouped runs, and of hourly windows, on small made-up tables."""

import datetime as dt

import pytest

from lodestar import Centroids
from lodestar.operators.model import MAX_MODEL_BYTES_CONF
from lodestar.plans.fit import fit_groups
from lodestar.streaming import jobs as streaming

WIDTH = 58
REQUESTS = ("run_id long, metric string, seed_set string, k int, iterations int, output_root string, "
            "requested_at timestamp, resume_run string, resume_after int")


def line(x):
    return " ".join([str(x)] * WIDTH)


@pytest.fixture()
def tables(spark, scratch):
    now = dt.datetime(2026, 1, 1)

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    save("vectors", [(i, [float(i % 7)] * WIDTH, now) for i in range(40)], "point_id long, features array<double>, ingested_at timestamp")
    save("seed_files", [("two", 1, line(0)), ("two", 2, line(5)), ("far", 1, line("1e200"))], "set_name string, line_no int, line string")
    saved = [("old", i, "cent", n + 1, "\t" + line(x)) for i in (0, 1) for n, x in enumerate((0.5, 5.5))]
    save("run_files", [*saved, ("old", 0, "cost", 1, "9.0\t")], "run_name string, iteration int, kind string, line_no int, line string")
    save("run_requests", [
        (1, "euclidean", "two", 2, 3, "a", now, "old", 1),  # its iteration 1 has no cost line
        (2, "cosine", "two", 2, 3, "b", now, "old", 0),
        (3, " Euclidean", "unknown", 0, 3, "c", now, "old", 0),
        (4, "euclidean", "two", 2, 3, "d", now, "lost", 0),
        (5, "euclidean", "two", 2, 2, "e", now, None, None),
        (6, "manhattan", "two", 0, 2, "f", now, None, None),
        (7, "euclidean", "far", 1, 2, "g", now, None, None),
    ], REQUESTS)
    return scratch


def test_groups_run_in_lots_when_their_models_are_too_large_together(spark):
    rows = [(g, [float(i)]) for g in ("a", "b", None, "d", "e") for i in range(8)]
    points, seeds = spark.createDataFrame(rows, "g string, features array<double>"), Centroids.from_vectors([[0.0], [9.0]])
    whole = fit_groups(points, "g", seeds, "euclidean", 3)
    spark.conf.set(MAX_MODEL_BYTES_CONF, str(2 * seeds.nbytes))
    try:
        lots = fit_groups(points, "g", seeds, "euclidean", 3)
    finally:
        spark.conf.unset(MAX_MODEL_BYTES_CONF)
    assert set(lots) == {"a", "b", None, "d", "e"}
    assert {g: r.cost_rows() for g, r in lots.items()} == {g: r.cost_rows() for g, r in whole.items()}


def test_hours_stand_as_stored_where_the_session_has_summer_time(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [(dt.datetime(2026, 3, 8, 2, 30), [1.0]), (dt.datetime(2026, 3, 8, 3, 30), [1.0])]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        schema = "event_time timestamp_ntz, features array<double>"
        spark.createDataFrame(times, schema).write.parquet(f"{scratch}/in")
        streaming.hourly_counts(spark.readStream.schema(schema).parquet(f"{scratch}/in"), Centroids.from_vectors([[0.0]]),
                                "euclidean", f"{scratch}/out", f"{scratch}/checkpoint", None, "update")
        rows = streaming.latest_counts(spark, f"{scratch}/out").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r.window_start.hour, r.points) for r in rows) == [(2, 1), (3, 1)]
