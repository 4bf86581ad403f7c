"""Default dates for analyses and jobs. Each can be overridden per call, and none depends on the system clock."""

from datetime import date

MONITORING_START = date(2024, 2, 5)
FIRST_EXPERIMENT_START = date(2024, 2, 19)
LAST_MONTH_START = date(2024, 3, 1)
MARKET_CHANGE_DAY = date(2024, 3, 2)
LAST_TWO_WEEKS_START = date(2024, 3, 18)
LAST_WEEK_START = date(2024, 3, 25)
REPORT_DATE = date(2024, 4, 1)

# Earliest day of raw events retained by each of the two runs of the event retention job.
RETENTION_START_DATES = (date(2024, 2, 19), date(2024, 3, 4))
