"""Number parsing, Java-style rendering and the text layouts of runs."""

import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodestar import Centroids, fit
from lodestar.functions.javafmt import centroid_line, cost_line, java_double
from lodestar.functions.numbers import parse_line
from lodestar.sinks.text import read_run_text, write_centroids
from lodestar.sources.seeds import read_seed_file, read_seed_sets
from lodestar.sources.text import points_from_lines, read_points


def parse(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    return [tuple(r.p) for r in df.select("i", parse_line(df.line).alias("p")).orderBy("i").collect()]


def test_mixed_separators_and_line_end(spark):
    assert parse(spark, ["\t1  2.5E-4\t3 \r"]) == [("ok", 3, [1.0, 0.00025, 3.0])]


@pytest.mark.parametrize("line", ["1 abc", "1,25 2", "n/a", "O.42", "1  1.5", "inf", "1d", "+Infinity",
                                  "1\r2"])
def test_bad_tokens(spark, line):
    assert parse(spark, [line])[0][0] == "bad_token"


def test_specials_and_blank(spark):
    got = parse(spark, ["NaN Infinity -Infinity +1.5 .5 5. -2e3", "   \t ", ""])
    assert got[0][0] == "ok" and math.isnan(got[0][2][0])
    assert got[0][2][1:] == [math.inf, -math.inf, 1.5, 0.5, 5.0, -2000.0]
    assert got[1] == ("blank", 0, None) and got[2] == ("blank", 0, None)


def test_long_decimal_reads_nearest_double(spark):
    assert parse(spark, ["0.12345678901234567890"])[0][2] == [0.12345678901234567890]


@pytest.mark.parametrize("value,text", [(1.0, "1.0"), (0.0005, "5.0E-4"), (1e7, "1.0E7"), (0.001, "0.001"),
                                        (0.0, "0.0"), (-0.0, "-0.0"), (123.5, "123.5"),
                                        (9999999.0, "9999999.0"), (1.5e-10, "1.5E-10"),
                                        (2.82879384806159e17, "2.82879384806159E17"),
                                        (math.nan, "NaN"), (math.inf, "Infinity"), (-math.inf, "-Infinity"),
                                        (-12.25, "-12.25"), (100.0, "100.0"), (1e21, "1.0E21")])
def test_java_rendering(value, text):
    assert java_double(value) == text


def test_line_layouts():
    assert centroid_line([1.0, 0.0005, 1e7]) == "\t1.0 5.0E-4 1.0E7"
    assert cost_line(8.0) == "8.0\t"


@settings(max_examples=300, deadline=None)
@given(st.floats(allow_nan=False))
def test_rendering_round_trips(x):
    assert struct.pack("d", float(java_double(x))) == struct.pack("d", x)


def test_written_centroids_read_back_bit_for_bit(spark, scratch):
    vecs = [[0.1 + 0.2, 1e-300, 123456789.123, -0.0], [math.pi, 1e7, 9.99e-4, 5e-324]]
    model = Centroids.from_vectors(vecs)
    path = f"{scratch}/cent"
    write_centroids(spark, model, path)
    back = read_seed_file(spark, path)
    assert [struct.pack("4d", *v) for _, v in back.rows()] == [struct.pack("4d", *v) for v in vecs]
    with pytest.raises(Exception):
        write_centroids(spark, model, path)


def test_seed_scan_rules(spark):
    rows = [("s", 1, "1 2"), ("s", 2, ""), ("s", 3, "\t3 4\r"), ("s", 4, "5 6"), ("bad", 1, "1 x"),
            ("few", 1, "7 8")]
    lines = spark.createDataFrame(rows, "set_name string, line_no int, line string")
    sets = read_seed_sets(lines, k=2)
    assert sets.sets["s"].rows() == [(0, [1.0, 2.0]), (1, [3.0, 4.0])]
    assert sets.sets["few"].rows() == [(0, [7.0, 8.0])]
    assert "bad" in sets.errors and "bad" not in sets.sets
    assert any("'s'" in w for w in sets.warnings)


def test_point_scan_skips_blank_lines_and_fails_on_bad_token(spark, scratch):
    path = f"{scratch}/points.txt"
    with open(path, "w") as fh:
        fh.write("1 2\n\n3 4")
    assert sorted(r.features for r in read_points(spark, path).collect()) == [[1.0, 2.0], [3.0, 4.0]]
    bad = spark.createDataFrame([("1 2",), ("1,2 3",)], "line string")
    with pytest.raises(Exception, match="not a number"):
        points_from_lines(bad).collect()


def test_run_written_per_iteration_and_refused_twice(spark, scratch):
    pts = spark.createDataFrame([([0.0, 0.0],), ([0.0, 2.0],), ([10.0, 0.0],), ([10.0, 2.0],)],
                                "features array<double>")
    root = f"{scratch}/run"
    run = fit(pts, Centroids.from_vectors([[0.0, 0.0], [10.0, 0.0]]), "euclidean", iterations=2, output=root)
    lines = {(r.iteration, r.kind, r.line_no): r.line for r in read_run_text(spark, root).collect()}
    assert lines[(0, "cost", 1)] == "8.0\t" and lines[(1, "cost", 1)] == "4.0\t"
    assert lines[(0, "cent", 1)] == "\t0.0 1.0" and lines[(0, "cent", 2)] == "\t10.0 1.0"
    assert run.last_iteration == 1
    with pytest.raises(FileExistsError):
        fit(pts, Centroids.from_vectors([[0.0, 0.0]]), "euclidean", iterations=1, output=root)


def test_very_long_lines_parse(spark):
    long_line = " ".join(["1.5"] * 20000)
    bad_line = long_line + " x"
    got = parse(spark, [long_line, bad_line])
    assert got[0][0] == "ok" and got[0][1] == 20000 and got[0][2][-1] == 1.5
    assert got[1][0] == "bad_token" and got[1][1] == 20001


def test_run_from_files_to_files(spark, scratch):
    from lodestar.sources.seeds import read_seed_file
    from lodestar.sources.text import read_points
    with open(f"{scratch}/points.txt", "w") as fh:
        fh.write("0 0\n0 2\n\n10 0\n10\t2\n")
    with open(f"{scratch}/seeds.txt", "w") as fh:
        fh.write("0 0\n10 0")
    fit(read_points(spark, f"{scratch}/points.txt"), read_seed_file(spark, f"{scratch}/seeds.txt"), "euclidean",
        iterations=2, output=f"{scratch}/out", cent_dir="centroids", cost_dir="costs")
    lines = {(r.iteration, r.kind, r.line_no): r.line for r in read_run_text(spark, f"{scratch}/out").collect()}
    assert lines[(1, "costs", 1)] == "4.0\t" and lines[(1, "centroids", 2)] == "\t10.0 1.0"
