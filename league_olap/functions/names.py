"""Team-name keys used by the resolvers, and numbers found in labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """Join key of a name: full Unicode upper-casing, no trimming or normalization."""
    return F.upper(name)


def strip_suffix(name: Column | str, suffix: str = " FC") -> Column:
    """Remove one trailing ``suffix``, case-sensitive, only at the very end of the text.

    ``\\z`` anchors at the absolute end; ``$`` would also match before a final newline.
    """
    return F.regexp_replace(name, re.escape(suffix) + r"\z", "")


def first_number(label: Column | str) -> Column:
    """First run of ASCII digits as INT; NULL without digits or beyond the INT range."""
    digits = F.regexp_extract(label, "[0-9]+", 0)
    return F.nullif(digits, F.lit("")).try_cast("int")
