"""Default job parameters. These match the sample data; scheduled runs pass their own.

No job's output depends on the wall clock, so past runs are reproducible.
"""

from datetime import UTC, date, datetime

AS_OF = datetime(2025, 6, 30, 18, tzinfo=UTC)
TODAY = AS_OF.date()
REPORTING_DATE = date(2025, 12, 31)

# Delivery deadlines are agreed in Gulf Standard Time, which has no daylight saving.
LOCAL_UTC_OFFSET_HOURS = 4
