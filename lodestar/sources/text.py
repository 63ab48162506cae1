"""Point scan: text lines of numbers into typed vectors.

Two entry points share one parser (:mod:`lodestar.functions.numbers`):

* :func:`parse_lines` works on a table of lines (``file_name, line_no,
  line``) such as landed text files loaded into a table;
* :func:`read_points` reads text files directly with ``spark.read.text``.

Both are narrow projections (no shuffle); files are split across tasks by
Spark's file source as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import STATUS_BAD_TOKEN, STATUS_BAD_WIDTH, STATUS_BLANK, STATUS_OK, with_parsed


def parse_lines(lines: DataFrame, line_col: str = "line", keep=("file_name", "line_no")) -> DataFrame:
    """One row per line: the ``keep`` columns, status, width and features.

    status: 'blank' (no token), 'bad_token' (a token is not a number) or
    'ok'; features only for 'ok' lines; no width is enforced.
    """
    parsed = with_parsed(lines.select(*keep, line_col), line_col)
    return parsed.select(*keep, F.col("parsed.status").alias("status"), F.col("parsed.width").alias("width"),
                         F.col("parsed.features").alias("features"))


def classify_lines(lines: DataFrame, width: int, line_col: str = "line", keep=("file_name", "line_no")) -> DataFrame:
    """As :func:`parse_lines`, plus status 'bad_width' for parsed lines of another width
    and the original line (for quarantines) and a carriage-return flag."""
    parsed = with_parsed(lines.select(*keep, line_col), line_col)
    status = (F.when((F.col("parsed.status") == STATUS_OK) & (F.col("parsed.width") != width),
                     F.lit(STATUS_BAD_WIDTH)).otherwise(F.col("parsed.status")))
    return parsed.select(*keep, line_col, status.alias("status"), F.col("parsed.width").alias("width"),
                         F.col("parsed.features").alias("features"),
                         F.col(line_col).endswith("\r").alias("crlf"))


def points_from_lines(lines: DataFrame, line_col: str = "line", keep=()) -> DataFrame:
    """Non-blank lines as points (``keep`` columns + features); a bad token fails the job."""
    parsed = with_parsed(lines.select(*keep, line_col), line_col)
    checked = parsed.where(F.col("parsed.status") != STATUS_BLANK).select(
        *keep,
        F.when(F.col("parsed.status") == STATUS_BAD_TOKEN,
               F.raise_error(F.concat(F.lit("not a number in point line: "), F.col(line_col))))
        .otherwise(F.col("parsed.features")).alias("features"))
    return checked


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Points from text files: one vector per non-blank line; a bad token fails the job."""
    return points_from_lines(spark.read.text(path).withColumnRenamed("value", "line"))
