"""Reading the export's date text.

A date text is *valid* when it reads ``YYYY-MM-DD``, optionally followed by
``T`` and ``HH:MM:SS`` with an optional fraction, and the day exists in the
calendar (so ``2019-02-30`` and ``0000-00-00`` are not valid).  The clock
time is never interpreted, so no time-zone shift can move a row across a
year boundary.  Anything else -- null, ``''``, ``N/A``, ``31/12/2019 10:00``
-- has no year and no day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted date text; ``\z`` anchors at the very end, so a
# trailing line break is not accepted.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(text: Column | str) -> Column:
    """The calendar day of a valid date text as a ``date``, else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN),
                  F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def date_year(text: Column | str) -> Column:
    """Four-digit year of a valid date text, as text; null otherwise."""
    t = _col(text)
    return F.when(valid_date(t).isNotNull(), F.substring(t, 1, 4))


def date_day(text: Column | str) -> Column:
    """``YYYY-MM-DD`` of a valid date text, as text; null otherwise."""
    t = _col(text)
    return F.when(valid_date(t).isNotNull(), F.substring(t, 1, 10))


def text_prefix(text: Column | str, start: int, stop: int) -> Column:
    """1-based substring from ``start`` to ``stop`` inclusive, in characters.

    Shorter text gives what there is, ``''`` gives ``''`` and null gives null.
    """
    return F.substring(_col(text), start, stop - start + 1)


# The end of a date text whose clock time, if any, exists.
REAL_CLOCK = r"^.{10}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?\z"


def moment_text(text: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.fff`` of a valid date text with a real clock time.

    A day alone is midnight, and digits beyond milliseconds are cut off.  Such
    texts sort in the order of time.
    """
    t = _col(text)
    whole = (F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00.000")))
             .when(F.length(t) == 19, F.concat(t, F.lit(".000")))
             .otherwise(F.rpad(F.substring(t, 1, 23), 23, "0")))
    return F.when(valid_date(t).isNotNull() & t.rlike(REAL_CLOCK), whole)


def moment_millis(text: Column | str) -> Column:
    """Milliseconds from 1970-01-01 to that moment, read without a time zone."""
    t = moment_text(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("long")

    return (F.unix_date(F.to_date(F.substring(t, 1, 10))).cast("long") * 86_400_000
            + part(12, 2) * 3_600_000 + part(15, 2) * 60_000 + part(18, 2) * 1000 + part(21, 3))
