"""Default periods and thresholds for jobs."""

from datetime import date

from stopwise.functions.times import Period

YEAR = 2024
TIMETABLE_WEEK = Period.week_from(date(2024, 7, 1))

# Start of the holdout set for a chronological 80/20 split of the year.
FIRST_HELD_OUT_DAY = date(2024, 10, 20)

LATE_AFTER_SEC = 300
RAIN_THRESHOLD_MM = 0.1
SEED = 42
