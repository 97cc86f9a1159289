"""Text tidying and strict casts for landed claim text.

Spark's own casts are lenient ("2024" is a date, "1d" a double), so each
strict cast first checks the exact text shape with a regular expression and
only then lets ``try_cast`` validate the calendar or number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes: ISO calendar date, plain signed decimal, and a date
# and time of day separated by a space or a "T".
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
AMOUNT_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tidy(c: str | Column) -> Column:
    """Strip leading and trailing white space; null stays null, '' stays ''."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def date_or_null(c: str | Column) -> Column:
    """A DATE when the text is a valid YYYY-MM-DD calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def amount_or_null(c: str | Column) -> Column:
    """A DOUBLE when the text is a plain signed decimal, else null."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast("double"))


def timestamp_or_null(c: str | Column) -> Column:
    """A TIMESTAMP_NTZ for 'YYYY-MM-DD HH:MM:SS' (space or T), else null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def bad_value(text: str | Column, typed: Column) -> Column:
    """True when a present text value fails its cast; a missing value is not bad."""
    return _col(text).isNotNull() & typed.isNull()


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(c: str | Column) -> Column:
    """True when the text is exactly one complete JSON object (RFC 8259).

    The text is wrapped in brackets and parsed as a JSON array of raw values,
    which rejects truncation, trailing text and a second top-level value;
    the array must then hold exactly one element.  As the parser is lenient
    with raw text inside arrays, the text must also start with a brace and
    parse as a field of an object whose next field is still found.
    Surrounding white space is allowed.  Null input gives null.
    """
    c = _col(c)
    wrapped = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", _STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"v":'), c, F.lit(',"end":1}')), "v string, end int", _STRICT_JSON)
    ok = (F.size(wrapped) == 1) & c.rlike(r"^\s*\{") & (field["end"] == 1)
    return F.when(c.isNotNull(), F.coalesce(ok, F.lit(False)))
