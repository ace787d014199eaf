"""Default parameters of the packaged jobs.

Every job takes these as keyword arguments; the defaults only make the jobs
runnable against a folder of tables without further configuration. The
clock is never read: as-of and report dates are always parameters.
"""

import datetime as dt

AS_OF = dt.date(2016, 6, 30)            # as-of date of a single report
REPORT_DATE = dt.date(2016, 7, 1)       # date the report is published
WEEKS = 53                              # weekly as-of dates of a backfill
FIRST_MONTH = dt.date(2012, 1, 1)       # monthly backfill span
LAST_MONTH = dt.date(2016, 12, 1)
HORIZONS = tuple(range(30, 361, 30))    # days in which entered deals may move on
FISCAL_QUARTERS = ("2014Q1", "2016Q4")  # first and last quarter of a migration report
SNAPSHOT_TS = dt.datetime(2016, 1, 1)   # moment of a stage snapshot
STALL_DATE = dt.date(2016, 12, 31)      # date idle deals are measured against
STALL_DAYS = 90
SWEEP_AS_OF = dt.date(2016, 6, 30)
SWEEP_LENGTHS = (90, 180, 360, 720)
SWEEP_KS = (1, 2)
FISCAL_YEARS = (2014, 2015, 2016)
RANGE_RUN_DATE = dt.date(2016, 7, 13)   # run date of the range table
RANGE_OFFSETS = (9, 1)                  # 30-day months back: start, end
ORDER_LINES_AS_OF = dt.date(2000, 6, 30)
