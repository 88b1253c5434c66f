"""Default reporting dates and cutoffs for the jobs."""

from datetime import date

BOOKS_OPENED = date(2023, 1, 1)
YEAR_START = date(2024, 1, 1)
YEAR_END = date(2024, 12, 31)
LAST_QUARTER_CUTOFF = date(2024, 9, 30)
LAST_FOUR_WEEKS_CUTOFF = date(2024, 12, 3)
