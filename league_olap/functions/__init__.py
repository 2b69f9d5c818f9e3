"""Column expressions shared by the operators: dates, names, numbers and JSON."""

from league_olap.functions.dates import birth_date, calendar_date, feed_birthday, season_label
from league_olap.functions.names import first_number, name_key, strip_suffix

__all__ = ["birth_date", "calendar_date", "feed_birthday", "first_number", "name_key", "season_label", "strip_suffix"]
