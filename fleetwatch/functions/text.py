"""Text helpers: white-space trimming and strict number reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.settings import WHITESPACE

# The third ';' field of a reading line, as a number padded by white space:
# optional sign, digits (single underscores allowed between digits), optional
# fraction and exponent, or inf / infinity / nan in any case.
_WS_CLASS = r"[ \t\r\n\f\x0B]*"
_DIGITS = r"[0-9](?:_?[0-9])*"
_NUMBER_BODY = (
    r"[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")(?:[eE][+-]?" + _DIGITS + r")?"
    r"|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?|[nN][aA][nN])"
)
THIRD_FIELD_NUMBER = "^[^;]*;[^;]*;" + _WS_CLASS + "(" + _NUMBER_BODY + ")" + _WS_CLASS + "(?:;|$)"
FIRST_FIELD_TS = "^" + _WS_CLASS + r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})" + _WS_CLASS + "(?:;|$)"


def third_field_text(line: Column) -> Column:
    """The line's third ``;`` field when it is a plain number (white space dropped), else ''."""
    return F.regexp_extract(line, THIRD_FIELD_NUMBER, 1)


def number_of_text(text: Column) -> Column:
    """Read a text accepted by :func:`third_field_text` as a double ('' gives null).

    Digit-group underscores are removed before the cast; a signed ``nan``
    becomes NaN like an unsigned one.
    """
    is_nan = F.right(text, F.lit(1)).isin("n", "N")
    return F.when(text == "", F.lit(None).cast("double")).when(is_nan, F.lit(float("nan"))).otherwise(
        F.replace(text, F.lit("_"), F.lit("")).try_cast("double")
    )


# Characters of plain decimal text; a field made only of these reads the same
# under Spark's cast as under decimal-text rules, so it needs no pattern match.
PLAIN_NUMBER_CHARS = "0123456789+-.eE \t\r\n\f\u000b"


def is_plain_number_text(field: Column) -> Column:
    """True when ``field`` holds only digits, signs, points, exponents and white space."""
    return F.translate(field, PLAIN_NUMBER_CHARS, "") == ""


def third_field_number(line: Column) -> Column:
    """The line's third ``;`` field read as a number, null when missing or unreadable.

    One anchored regular expression locates the field, checks that it is a
    plain decimal number (white space around it ignored) and captures it.
    """
    return number_of_text(third_field_text(line))


def first_field_ts(line: Column) -> Column:
    """The line's first ``;`` field as a ``yyyy-MM-dd HH:mm:ss.SSS`` timestamp, else null."""
    return F.nullif(F.regexp_extract(line, FIRST_FIELD_TS, 1), F.lit("")).try_cast("timestamp_ntz")


def strip_ws(col: Column) -> Column:
    """Remove white space (including CR) from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))
