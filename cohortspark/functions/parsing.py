"""Parsers for the raw text columns of the claims and inpatient tables.

Each returns a Column built from native functions; none depends on the session
time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time form: local date-time, then Z or an offset +hh, +hhmm or +hh:mm.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"

# Leading US-format number: digits with thousands commas, optional fraction, and an
# exponent that only an upper-case E starts.
US_NUMBER_REGEX = r"^-?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)(E-?[0-9]+)?"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: str | Column) -> Column:
    """ISO-8601 text with a zone offset -> TIMESTAMP instant; null if malformed.

    The text always names its offset, so the instant never depends on the session time zone. The cast
    rejects dates that do not exist and times outside 00:00:00-23:59:59.
    """
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_REGEX), t.try_cast("timestamp"))


def time_by_pattern(text: str | Column, pattern: str) -> Column:
    """Text in a datetime pattern of Spark's -> TIMESTAMP instant; null if it doesn't fit.

    Without a zone in the pattern, times are UTC.
    """
    t = _col(text)
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        t, pattern = F.concat(t, F.lit("+00:00")), pattern + "XXX"
    return F.try_to_timestamp(t, F.lit(pattern))


def us_number(text: str | Column) -> Column:
    """Leading US-format number of a result text as DOUBLE; null when none matches."""
    matched = F.regexp_extract(_col(text), US_NUMBER_REGEX, 0)
    return F.regexp_replace(matched, ",", "").try_cast("double")


def icd9_category(code: str | Column) -> Column:
    """Undotted ICD-9 code -> category: 4 characters for E codes, else 3 (shorter kept whole)."""
    c = _col(code)
    return F.when(c.startswith("E"), F.substring(c, 1, 4)).otherwise(F.substring(c, 1, 3))
