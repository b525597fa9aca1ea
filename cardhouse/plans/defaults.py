"""Default run dates for jobs that take a date parameter."""

from datetime import date

BATCH_DATE = date(2024, 2, 27)
REPORT_DATE = date(2024, 2, 14)
RESTORE_DATE = date(2024, 1, 15)
SCORING_START = date(2024, 2, 12)
FORECAST_START = date(2024, 2, 20)
