"""Render doubles the way the project's text files hold them.

Centroid and cost files use Java's rendering of a double: the shortest
digits that read back to the same double, written plainly with at least one
fraction digit when 1e-3 <= |x| < 1e7 (``1.0``, ``0.001``, ``123.5``) and as
``d.dddE<exp>`` otherwise (``5.0E-4``, ``1.0E7``).  Zero is ``0.0``; the
specials are ``NaN``, ``Infinity`` and ``-Infinity``.

Spark's double-to-string cast follows the running JVM, and older JVMs do not
always produce the shortest digits, so the rendering is done here from
Python's shortest round-trip ``repr``.  It is only ever applied to small
outputs (k centroid lines, one cost per iteration).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def java_double(x: float) -> str:
    """Java-style shortest rendering of one double."""
    if x is None:
        return "null"
    x = float(x)
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mant, _, exp_txt = repr(abs(x)).partition("e")
    exp = int(exp_txt) if exp_txt else 0
    int_part, _, frac_part = mant.partition(".")
    digits = int_part + frac_part
    # value = 0.<digits> * 10**point before stripping leading zeros
    point = len(int_part) + exp
    stripped = digits.lstrip("0")
    point -= len(digits) - len(stripped)
    digits = stripped.rstrip("0") or "0"
    sci_exp = point - 1
    if -3 <= sci_exp < 7:
        if point <= 0:
            return f"{sign}0.{'0' * (-point)}{digits}"
        whole = digits[:point].ljust(point, "0")
        frac = digits[point:] or "0"
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{sci_exp}"


def centroid_line(values) -> str:
    """A centroid file line: a tab, then the values joined by single spaces."""
    return "\t" + " ".join(java_double(v) for v in values)


def cost_line(cost: float) -> str:
    """A cost file line: the cost, then a tab."""
    return java_double(cost) + "\t"


@F.pandas_udf(StringType())
def _java_double_udf(s: pd.Series) -> pd.Series:
    return s.map(java_double)


@F.pandas_udf(StringType())
def _centroid_line_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda arr: None if arr is None else centroid_line(arr))


def java_double_col(col: Column) -> Column:
    """Column form of :func:`java_double` (for small outputs)."""
    return _java_double_udf(col)


def centroid_line_col(col: Column) -> Column:
    """Column form of :func:`centroid_line` over an array<double> column."""
    return _centroid_line_udf(col)


def cost_line_col(col: Column) -> Column:
    """Column form of :func:`cost_line`."""
    return F.concat(_java_double_udf(col), F.lit("\t"))
