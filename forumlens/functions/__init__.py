"""Column expressions shared by the queries; all are built-in Spark
expressions, so they run inside whole-stage generated code."""

from forumlens.functions.dates import date_day, date_year, valid_date
from forumlens.functions.periods import (
    AFTER_YEARS,
    DURING_YEARS,
    NEGATIVE_VOTE_TYPES,
    vote_period,
)

__all__ = [
    "AFTER_YEARS",
    "DURING_YEARS",
    "NEGATIVE_VOTE_TYPES",
    "date_day",
    "date_year",
    "valid_date",
    "vote_period",
]
