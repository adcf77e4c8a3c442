"""Column expressions that parse and round numbers.

Staged records carry grades, age and absences as free text. These helpers turn
that text into numbers without leaving the JVM, so they fuse into whole-stage
code generation like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# Decimal notation: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else, including NaN and Infinity, is
# not a number.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Characters decimal notation is made of. Text of only these characters that
# Spark's cast accepts is exactly text matching DECIMAL_PATTERN, so a cheap
# character test plus ``try_cast`` replaces the regular expression.
DECIMAL_CHARACTERS = "0123456789+-.eE"
INTEGER_CHARACTERS = "0123456789+-"
# The largest double that fits in a long.
LARGEST_LONG = float((1 << 63) - 1024)
# White space removed around values: all of Unicode's, no-break spaces included.
WHITESPACE = (
    " \t\n\u000b\f\r\u001c\u001d\u001e\u001f\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# The same white space around a value, as a DuckDB regular expression.
OUTER_WHITESPACE_SQL = r"^[\s\v\pZ\x{1C}-\x{1F}\x{85}]+|[\s\v\pZ\x{1C}-\x{1F}\x{85}]+$"


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, no-break spaces included.

    ``trim`` without a character set removes only spaces.
    """
    return F.trim(_col(c), F.lit(WHITESPACE))


def _only(text: Column, characters: str) -> Column:
    return (F.length(text) > 0) & (F.length(F.translate(text, characters, "")) == 0)


def parse_number(c: Column | str, data_type: DataType | None = None) -> Column:
    """Text in decimal notation to a double; any other text, NaN or null to null.

    Numeric input is widened to double and NaN becomes null.
    """
    col = _col(c)
    if data_type is not None and isinstance(data_type, NumericType):
        d = col.cast("double")
        return F.when(~F.isnan(d), d)
    text = strip_outer_whitespace(col.cast("string"))
    return F.when(_only(text, DECIMAL_CHARACTERS), text.try_cast("double"))


def parse_integer(c: Column | str, data_type: DataType | None = None) -> Column:
    """Text in integer notation to a long; any other text or null to null."""
    col = _col(c)
    if data_type is not None and isinstance(data_type, NumericType):
        return col.cast("long")
    text = strip_outer_whitespace(col.cast("string"))
    return F.when(_only(text, INTEGER_CHARACTERS), text.try_cast("long"))


def whole_number(c: Column | str, name: str) -> Column:
    """A parsed double narrowed to long; a fractional value raises an error.

    Whole numbers beyond 64 bits become the nearest long, so that range checks still see them.
    """
    col = _col(c)
    fitting = F.greatest(F.lit(-LARGEST_LONG), F.least(F.lit(LARGEST_LONG), col))
    return F.when(F.coalesce(col == F.rint(col), F.lit(True)), F.when(col.isNotNull(), fitting).cast("long")).otherwise(
        F.raise_error(F.lit(f"{name} holds a number that is not whole")).cast("long")
    )


def round_half_up(c: Column | str, places: int) -> Column:
    """Round the binary value half away from zero, as SQL engines do.

    ``round(x, n)`` in Spark rounds the decimal text of a double; scaling first
    rounds the binary value, which is what SQL KPI tables show.
    """
    scale = float(10**places)
    return F.round(_col(c) * scale) / scale


def round_half_even(c: Column | str, places: int) -> Column:
    """Round the binary value with ties to even, as array libraries do."""
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
