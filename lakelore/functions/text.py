"""Text measurement, trimming and formatting. Lengths are in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_string,
    isnull,
    lit,
    regexp_count,
    substring,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The file, group, record and unit separators.
INFORMATION_SEPARATORS = "\x1c\x1d\x1e\x1f"
# Line terminator characters.
LINE_BREAKS = "\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, most of which ``trim`` does not remove."""
    return btrim(text, lit(WHITE_SPACE))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str, extra_separators: str = "") -> Column:
    """Count words delimited by Unicode whitespace or any of ``extra_separators``."""
    return regexp_count(text, lit(rf"[^\p{{IsWhite_Space}}{extra_separators}]+"))


def line_count(text: Column | str) -> Column:
    """Count lines, including empty ones. CRLF is one break, and a trailing break adds no line."""
    return regexp_count(text, lit(rf"\r\n|[{LINE_BREAKS}]|(?s:.)\z"))


def preview(text: Column | str, width: int) -> Column:
    """Return the first ``width`` characters, always followed by an ellipsis."""
    return concat(substring(text, 1, width), lit("..."))


def zero_pad(number: Column, digits: int) -> Column:
    """Zero-pad a number to a width of ``digits``. Unlike ``lpad``, this never truncates."""
    return format_string(f"%0{digits}d", number)


def format_two_decimals(number: Column | str) -> Column:
    """Format a number to two decimals, rounding half away from zero. Null becomes ``"null"``."""
    return when(isnull(number), "null").otherwise(
        format_string("%.2f", F.round(number, 2))
    )
