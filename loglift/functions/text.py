"""Column expressions for delimited log text.

Every function here returns a built-in Spark ``Column`` expression, so the
work stays inside the JVM and whole-stage code generation; nothing runs
row-at-a-time in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """Epoch origin as a wall-clock timestamp; adding seconds to it gives UTC
    wall-clock time without consulting the session time zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Timestamps count microseconds in 64 bits; these epoch seconds fit on either side.
_MAX_EPOCH_SECONDS = 9_223_372_036_853

# An "integer" in log text: optional minus sign plus ASCII digits, nothing else.
STRICT_INTEGER_PATTERN = r"\A-?[0-9]+\z"
DIGITS_ONLY_PATTERN = r"\A[0-9]+\z"

# Leading white space as Python's str.lstrip() removes it: Unicode white
# space plus the four ASCII information separators.
_LEADING_SPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove exactly one carriage return at the end of a line, if present."""
    return F.regexp_replace(col_of(c), r"\r\z", "")


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on every separator; no quoting, no trimming, empty fields kept."""
    return F.split(col_of(c), _regex_quote(sep), -1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def field(fields: Column, i: int) -> Column:
    """Zero-based element ``i`` of an array, NULL when the array is shorter."""
    return F.get(fields, i)


def is_strict_integer(c: Column | str) -> Column:
    return col_of(c).rlike(STRICT_INTEGER_PATTERN)


def strict_long(c: Column | str) -> Column:
    """Text to BIGINT when it is an optional minus sign plus digits, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(STRICT_INTEGER_PATTERN), c.try_cast("long"))


def epoch_seconds_to_ntz(seconds: Column | str) -> Column:
    """Epoch seconds (BIGINT) to a UTC wall-clock TIMESTAMP_NTZ.

    Values outside the representable calendar give NULL instead of failing.
    """
    s = col_of(seconds)
    return F.when(
        s.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.timestamp_add("SECOND", s, epoch_ntz()),
    )


def epoch_text_to_ntz(c: Column | str, zone: str = "UTC") -> Column:
    """Strict-integer epoch-second text to wall-clock time in ``zone`` (default
    UTC), NULL otherwise.  The session time zone plays no part."""
    utc = epoch_seconds_to_ntz(strict_long(c))
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def ntz_to_epoch_seconds(ts: Column | str) -> Column:
    return F.timestamp_diff("SECOND", epoch_ntz(), col_of(ts))


def lstrip_whitespace(c: Column | str) -> Column:
    """Remove leading white space the way Python's ``str.lstrip()`` does.

    The Unicode-aware replacement only runs when the first character is not
    a visible ASCII character.
    """
    c = col_of(c)
    code = F.ascii(c)
    plain = (code > 32) & (code < 127)
    return F.when(plain, c).otherwise(F.regexp_replace(c, _LEADING_SPACE_PATTERN, ""))


def ymd_prefix_date(c: Column | str) -> Column:
    """Date in the first ten characters when they are a valid yyyy-MM-dd, else NULL."""
    head = F.substring(col_of(c), 1, 10)
    return F.when(
        head.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.try_to_date(head, "yyyy-MM-dd"),
    )


def nz(c: Column | str) -> Column:
    """NULL as zero, for sums that count a missing number as nothing."""
    return F.coalesce(col_of(c), F.lit(0))


def compute_once(df, **columns: Column):
    """Add ``columns`` computed exactly once per row.

    The optimizer otherwise inlines a column's expression into every place
    that references it, including filters it pushes down, so an expensive
    parse (JSON, CSV, split) can run many times per row.  Generating the
    columns through a one-row ``inline`` keeps them as a boundary: later
    expressions read the generated values.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(packed))
