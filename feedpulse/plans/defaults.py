"""Default parameters of the standard jobs.

The logs cover March 2025, so the nightly jobs default to its last day and
the reports to the morning after; the experiment windows match the calendar.
"""

import datetime as dt

CUBE_DAY = dt.date(2025, 3, 28)
REPORT_TODAY = dt.date(2025, 3, 29)
ALERT_NOW = dt.datetime(2025, 3, 22, 19, 20, 0, tzinfo=dt.timezone.utc)

AB_START, AB_END = dt.date(2025, 3, 10), dt.date(2025, 3, 16)
AB_ARM_A, AB_ARM_B, AB_CONTROL = 1, 2, 1

AA_START, AA_END = dt.date(2025, 3, 2), dt.date(2025, 3, 8)
AA_ARM_A, AA_ARM_B = 2, 3

AA_EXPERIMENT = 101
AB_EXPERIMENT = 102
LINEARIZATION_EXPERIMENTS = (102, 103)

BACKFILL_START, BACKFILL_END = dt.date(2025, 3, 1), dt.date(2025, 3, 28)

SEED = 42
