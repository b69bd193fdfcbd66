"""Default parameters for the predefined queries, taken from the April 2026 analysis."""

import datetime as dt

from loadcurve.functions.times import MONDAY

REPORT_DATE = dt.date(2026, 5, 8)
HOLIDAYS = (dt.date(2026, 4, 29),)
AUDIT_DAY = dt.date(2026, 4, 20)
SLICE_PERIOD = "2026-04-01"
WEEKDAY = MONDAY
TRAINING_CUTOFF = dt.date(2026, 4, 24)

PEAK_MW = 3500
NEAR_PEAK_MW = 3400
FEED_TOLERANCE_MW = 0.05
BALANCE_TOLERANCE_MW = 1.0
BAND_WIDTH_C = 2
LARGE_PLANT_MW = 500
