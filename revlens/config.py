"""Default parameters of the reports.

Every operator takes these as keyword arguments; the defaults describe the reporting calendar of the
warehouse: fiscal years are calendar years, the report date is the last day of 2024 and the usage panel's
week 0 starts on Monday 2023-01-02. Nothing in the library reads the clock.
"""

from datetime import date

YEARS = (2023, 2024)
YEAR = 2024
AS_OF = date(2024, 12, 31)
ANCHOR = date(2023, 1, 2)

# Open-deal age bucket upper edges (inclusive, days) and the freshness horizon of open pipeline.
AGE_EDGES = (90, 180)
FRESH_DAYS = 180

# Days ahead for which bookings of open deals are forecast.
FORECAST_DAYS = 90

# Exit-ARR plan of the year and the next quarter's bookings target.
PLAN_EXIT = 70_000_000
BOOKINGS_TARGET = 15_000_000

# Renewal window: subscriptions ending from the first day up to, not including, the second.
RENEWAL_WINDOW = (date(2025, 1, 1), date(2025, 4, 1))
NPS_BELOW = 6
MIN_TICKETS = 2
TICKETS_SINCE = date(2024, 12, 1)

# Churn deep-dive slice: region (case-sensitive) and half-open period, and how many reasons to keep.
CHURN_REGION = "South"
CHURN_PERIOD = (date(2024, 7, 1), date(2024, 10, 1))
TOP_REASONS = 3
