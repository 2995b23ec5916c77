"""Default parameters of the reporting jobs.

Reports are evaluated at a fixed cut-off rather than the wall clock so that a
re-run gives the same answer; callers pass their own ``as_of`` in production.
"""

# Reporting cut-off used when a job is not given one (UTC).
REPORT_AS_OF = "2025-03-31 00:00:00"
# Cut-off of the rush-hour congestion report (a weekday morning, UTC).
RUSH_REPORT_AS_OF = "2025-03-28 08:00:00"
# Instant at which the event-impact map is drawn (UTC).
EVENT_MAP_AS_OF = "2025-03-15 18:00:00"
# Start of the held-out period for fitted scalers and models (UTC).
TRAIN_SPLIT_AT = "2025-03-25 00:00:00"
# Cut-off of the baseline-forecast back-test (UTC).
BACKTEST_AS_OF = "2025-03-30 00:00:00"
# Instant that live arrival boards show (a weekday afternoon, UTC).
BOARD_AS_OF = "2025-03-28 17:15:00"
