"""Coercions of wire text into typed columns.

Everything the service sends arrives as text: times, flags and dates are parsed here with
built-in Column expressions so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim() removes every character from U+0000 to U+0020 at both ends.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"

# An ISO-8601 date-time with an offset: seconds optional, any fraction, 'Z' or +hh:mm / -hh:mm.
_ISO_INSTANT = r"\A(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})\z"
_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def java_trim(c: Column) -> Column:
    """Strip control characters and spaces (U+0000 to U+0020) from both ends."""
    return F.regexp_replace(c, _JAVA_TRIM, "")


def col_or_lit(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str, allow_date: bool = True) -> Column:
    """Parse a wire time to a UTC timestamp.

    A trimmed ISO-8601 date-time with 'Z' or a +hh:mm/-hh:mm offset becomes that instant
    (digits past microseconds are dropped); a bare YYYY-MM-DD is midnight UTC; anything
    else, including a time without an offset, a space for 'T' or an impossible date, is null.
    With ``allow_date=False`` a bare date is null too.
    """
    t = java_trim(col_or_lit(c))
    date_part = F.regexp_extract(t, _ISO_INSTANT, 1)
    hm = F.regexp_extract(t, _ISO_INSTANT, 2)
    secs = F.regexp_extract(t, _ISO_INSTANT, 3)
    off = F.regexp_extract(t, _ISO_INSTANT, 5)
    norm = F.concat(
        date_part,
        F.lit("T"),
        hm,
        F.when(secs == "", F.lit(":00")).otherwise(secs),
        F.when(off == "Z", F.lit("+00:00")).otherwise(off),
    )
    instant = F.when(t.rlike(_ISO_INSTANT), norm.try_cast("timestamp"))
    if not allow_date:
        return instant
    return instant.when(t.rlike(_ISO_DATE), F.concat(t, F.lit("T00:00:00+00:00")).try_cast("timestamp"))


def parse_date_prefix(c: Column | str) -> Column:
    """The first 10 characters after a Java trim, read as a real YYYY-MM-DD date, else null."""
    t = java_trim(col_or_lit(c))
    head = F.substring(t, 1, 10)
    return F.when(head.rlike(_ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def parse_strict_date(c: Column | str) -> Column:
    """Exactly YYYY-MM-DD in ASCII digits, untrimmed, as a real Gregorian date, else null."""
    v = col_or_lit(c)
    return F.when(v.rlike(_ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))


def flag(c: Column | str) -> Column:
    """Loader flag: true when the trimmed, lower-cased text is 'true' or '1'; false otherwise and for null."""
    t = F.lower(java_trim(col_or_lit(c)))
    return F.coalesce(t.isin("true", "1"), F.lit(False))


def flag_or_null(c: Column | str) -> Column:
    """Like :func:`flag`, but an absent (null) value stays null."""
    v = col_or_lit(c)
    return F.when(v.isNotNull(), F.lower(java_trim(v)).isin("true", "1"))


def first_non_empty(*cols: Column | str) -> Column:
    """The first argument that is neither null nor the empty string."""
    return F.coalesce(*[F.nullif(col_or_lit(c), F.lit("")) for c in cols])


def change_person(prefix: str = "") -> Column:
    """Person of a change event: person_user_id, else person_id."""
    return F.coalesce(F.col(prefix + "person_user_id"), F.col(prefix + "person_id"))


def connection_person(prefix: str = "") -> Column:
    """Person of a connection: user_id, else person_id, else person_user_id."""
    return F.coalesce(
        F.col(prefix + "user_id"), F.col(prefix + "person_id"), F.col(prefix + "person_user_id")
    )


def connection_key(prefix: str = "") -> Column:
    """Id of a connection: connection_id, else the older alias id."""
    return F.coalesce(F.col(prefix + "connection_id"), F.col(prefix + "id"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
