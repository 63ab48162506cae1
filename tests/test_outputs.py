"""Jobs that write: refusal of existing outputs, idempotent reruns, written layouts."""

import os

import pytest

from helpers import assert_same_rows
from lodestar import Centroids, fit
from lodestar.jobs import clustering, reports, text_jobs
from lodestar.sources.seeds import read_seed_file


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_text_run_quarantines_bad_lines_and_equals_a_run_on_the_ingested_points(spark, sf0001, scratch, metric):
    root = f"{scratch}/run"
    job = text_jobs.kmeans_text_run_euclidean if metric == "euclidean" else text_jobs.kmeans_text_run_manhattan
    got = job(spark, sf0001, output_root=root).collect()
    points = text_jobs.ingest_point_lines(spark, sf0001, output_root=f"{scratch}/ingest")
    want = fit(points, clustering.workspace(spark, sf0001).seeds("close"), metric).history(spark).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert sorted(os.listdir(root)) == sorted([*map(str, range(20)), "quarantine", "unassigned"])
    quarantines = [spark.read.parquet(f"{p}/quarantine").select("file_name", "line_no", "line", "reason").collect()
                   for p in (root, f"{scratch}/ingest")]
    assert quarantines[0] and sorted(quarantines[0]) == sorted(quarantines[1])
    last = {r.cluster_id: r.centroid for r in got if r.iteration == 19}
    assert read_seed_file(spark, f"{root}/19/cent").centers.tolist() == [last[c] for c in sorted(last)]


@pytest.mark.parametrize("seed_set", ["bad_token", "short_row"])
def test_text_run_fails_on_a_bad_seed_and_writes_nothing(spark, sf0001, scratch, seed_set):
    root = f"{scratch}/run"
    with pytest.raises(ValueError, match=seed_set):
        text_jobs.kmeans_text_run_euclidean(spark, sf0001, seed_set, output_root=root)
    assert not os.path.exists(root)


def test_text_run_refuses_seeds_of_another_width_than_the_points(spark, scratch):
    lines = spark.createDataFrame([("a", 1, "1 2")], "file_name string, line_no long, line string")
    with pytest.raises(ValueError, match="width"):
        text_jobs.text_run(spark, lines, Centroids.from_vectors([[0.0]]), "euclidean", 1, f"{scratch}/run", width=2)
    assert not os.path.exists(f"{scratch}/run")


def test_run_job_refuses_existing_root(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/taken")
    with pytest.raises(FileExistsError):
        clustering.kmeans_run_manhattan(spark, sf0001, output_root=f"{scratch}/taken")


def test_incremental_labels_rerun_adds_nothing(spark, sf0001, scratch):
    path = f"{scratch}/labels"
    first = reports.incremental_label_new_points(spark, sf0001, labels_path=path).count()
    again = reports.incremental_label_new_points(spark, sf0001, labels_path=path).count()
    assert first == again > 0


def test_labels_written_by_cluster_with_model(spark, sf0001, scratch):
    got = reports.label_points_with_model(spark, sf0001, output_root=f"{scratch}/out")
    assert got.count() == clustering.workspace(spark, sf0001).table("vectors").count()
    assert spark.read.parquet(f"{scratch}/out/model").count() >= 1
    assert any(name.startswith("cluster_id=") for name in os.listdir(f"{scratch}/out/labels"))


def test_centroid_lines_written_per_set(spark, sf0001, scratch):
    rows = text_jobs.format_centroid_lines(spark, sf0001, output_root=scratch).collect()
    close = [r.line for r in sorted(rows, key=lambda r: r.cluster_id) if r.set_name == "close"]
    model = read_seed_file(spark, f"{scratch}/close")
    assert model.k == len(close) == 10
    assert all(line.startswith("\t") for line in close)
