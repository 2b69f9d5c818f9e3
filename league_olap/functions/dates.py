"""Calendar dates read from feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a time part after a space or 'T'; white space
# around the value is ignored.
_DAY_TEXT = r"(?s)^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T].*)?$"


def calendar_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to DATE; impossible dates and other text give NULL.

    Spark's own string-to-date cast also accepts ``2025``, ``2025-2`` and ``2025-2-3``;
    the feed contract does not, so the shape is checked first.
    """
    day = F.regexp_extract(text, _DAY_TEXT, 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")


def birth_date(text: Column | str) -> Column:
    """A birthday written as ``calendar_date`` reads it, or as ``dd/MM/yyyy``, to DATE."""
    day = F.regexp_extract(text, r"^\s*([0-9]{2}/[0-9]{2}/[0-9]{4})\s*$", 1)
    return F.coalesce(calendar_date(text), F.try_to_date(F.nullif(day, F.lit("")), "dd/MM/yyyy"))


def season_label(day: Column | str) -> Column:
    """The July-to-June season of a DATE, labelled ``2024/2025``; NULL for a NULL date."""
    d = F.col(day) if isinstance(day, str) else day
    start = F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1)
    return F.concat(start.cast("string"), F.lit("/"), (start + 1).cast("string"))


# Birthdays in the players feed: yyyy-MM-dd, optionally with a HH:mm:ss time, or
# dd/MM/yyyy.
_ISO_BIRTHDAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_DAY_FIRST_BIRTHDAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def feed_birthday(text: Column | str) -> Column:
    """Birthday text of the players feed as a DATE; other shapes and impossible dates or
    times give NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return (
        F.when(t.rlike(_ISO_BIRTHDAY) & (F.length(t) == 10), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_ISO_BIRTHDAY), F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(t.rlike(_DAY_FIRST_BIRTHDAY), F.try_to_date(t, "dd/MM/yyyy"))
    )
