"""Vote periods around the 2019-2021 window.

A vote is *during* when the year of its valid date is in the during years,
*after* when it is in the after years, and *before* otherwise -- which
includes later years, null dates and unreadable text.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlens.functions.dates import date_year

# Vote types that count as negative: 3 down vote, 4 offensive flag, 12 spam flag.
NEGATIVE_VOTE_TYPES = (3, 4, 12)
# The default window: during 2019, 2020 and 2021; after is 2022.
DURING_YEARS = (2019, 2020, 2021)
AFTER_YEARS = (2022,)

BEFORE, DURING, AFTER = "before", "during", "after"


def _years(years: Iterable[int]) -> list[str]:
    return [f"{int(y):04d}" for y in years]


def vote_period(text: Column | str,
                during_years: Iterable[int] = DURING_YEARS,
                after_years: Iterable[int] = AFTER_YEARS) -> Column:
    """Label a date text 'before', 'during' or 'after'."""
    year = date_year(text)
    return (F.when(year.isin(_years(during_years)), F.lit(DURING))
            .when(year.isin(_years(after_years)), F.lit(AFTER))
            .otherwise(F.lit(BEFORE)))
