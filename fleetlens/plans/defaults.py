"""Reporting parameters of the monthly fleet run.

The report jobs in :mod:`fleetlens.plans` read one month of exports and
report as of the close of that month.  Every job takes these as keyword
arguments, so any other reporting point or window can be passed instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Close of the exported month: reports look back from this instant (UTC).
REPORT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)

# The exported month itself, for the interval reports.
REPORT_START = datetime(2026, 11, 1, tzinfo=timezone.utc)
REPORT_END = datetime(2026, 12, 1, tzinfo=timezone.utc)
