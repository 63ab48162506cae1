"""Column expressions that turn a text line of numbers into a vector.

A line holds numbers separated by runs of spaces and/or tabs.  A carriage
return at the very end of the line is a line ending, not part of a token;
anything else that is not a space or a tab belongs to a token (so a
no-break space makes its token invalid).

A token is a number when it is a decimal or E-notation literal with an
optional sign, or exactly ``NaN``, ``Infinity`` or ``-Infinity``.  Spark's
own string-to-double cast is more lenient (it accepts ``1d``, ``inf``,
surrounding blanks), so each token is checked against the grammar first and
only then cast; the cast yields the nearest double.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of one number token.
NUMBER = r"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)"
NUMBER_PATTERN = f"^{NUMBER}\\z"
# One whole number token: a number bounded by the line's ends or separators.
# Removing every match leaves only separators exactly when all tokens are
# numbers; each match is found on its own, so long lines cost no recursion.
NUMBER_TOKEN_PATTERN = f"(?<![^ \\t]){NUMBER}(?![^ \\t])"
BLANK_LINE_PATTERN = r"^[ \t]*\z"

STATUS_OK = "ok"
STATUS_BLANK = "blank"
STATUS_BAD_TOKEN = "bad_token"
STATUS_BAD_WIDTH = "bad_width"


def strip_line_end(line: Column) -> Column:
    """Drop one carriage return at the very end of the line."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_line(line: Column) -> Column:
    """struct<status string, width int, features array<double>> for one line.

    status is 'blank' (no token), 'bad_token' (some token is not a number)
    or 'ok'; features is null unless status is 'ok'; width is the token count.
    The line is checked with one regular expression and split once; the
    array cast then reads every token (all valid numbers by then).
    """
    text = strip_line_end(line)
    blank = text.rlike(BLANK_LINE_PATTERN)
    toks = F.split(F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", ""), r"[ \t]+")
    width = F.when(blank, F.lit(0)).otherwise(F.size(toks))
    good = F.regexp_replace(text, NUMBER_TOKEN_PATTERN, "").rlike(BLANK_LINE_PATTERN)
    status = (
        F.when(blank, F.lit(STATUS_BLANK))
        .when(~good, F.lit(STATUS_BAD_TOKEN))
        .otherwise(F.lit(STATUS_OK))
    )
    feats = F.when(~blank & good, toks.try_cast("array<double>"))
    return F.struct(status.alias("status"), width.cast("int").alias("width"), feats.alias("features"))


def with_parsed(df, line_col: str = "line", out: str = "parsed"):
    """Add the parsed struct of ``line_col`` as ``out``, evaluated once per row.

    The struct is produced behind a generator so the optimizer cannot copy the
    parsing expression into each later use of its fields.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_line(F.col(line_col)).alias(out)))))
