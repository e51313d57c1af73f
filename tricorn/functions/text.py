"""Column expressions for parsing and formatting line-based text files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text file syntax. Only space, tab, LF, CR and form feed delimit tokens; any other whitespace is
# part of a token. An integer is a sequence of ASCII digits with an optional sign.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
LINE_BREAK_PATTERN = r"\r\n|\n|\r"
FIELD_SEPARATOR = "\t"
PAIR_SEPARATOR = ","
BYTE_ORDER_MARK = "\ufeff"


def tokens(line: Column | str) -> Column:
    """Split a line into an array of non-empty tokens."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def parse_integer(token: Column) -> Column:
    """Parse a token as a signed 64-bit integer, returning null if it is invalid.

    A cast alone would also accept control characters around the digits.
    """
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def format_tsv_line(*fields: Column | str) -> Column:
    """Concatenate the fields into one tab-separated line."""
    return F.concat_ws(FIELD_SEPARATOR, *fields)


def escape_leading_bom(line: Column | str) -> Column:
    """Prepend a blank line to any line that starts with a byte-order mark (BOM).

    Readers strip a BOM at the start of a file, so this lets the line round-trip at any position.
    """
    has_bom = F.startswith(line, F.lit(BYTE_ORDER_MARK))
    return F.concat(F.when(has_bom, "\n").otherwise(""), line).alias("line")


def format_pair_key(u: Column | str, v: Column | str) -> Column:
    """Format two vertex ids as the string key ``u,v``."""
    return F.concat_ws(PAIR_SEPARATOR, u, v)


def parse_pair_key(key: Column | str) -> tuple[Column, Column]:
    """Parse the integers before and after a key's first comma; null if missing or invalid."""
    parts = F.split(key, PAIR_SEPARATOR, 2)
    return F.when(F.size(parts) == 2, parse_integer(parts[0])), parse_integer(
        F.get(parts, 1)
    )


def percent_encode(name: Column | str) -> Column:
    """Percent-encode a name as ASCII text that is safe in a path on any file system."""
    return F.replace(F.url_encode(name), F.lit("+"), F.lit("%20"))


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name. Plus signs are treated literally, as in a URL path."""
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(name.contains("%"), decoded), name)
