"""Run parameters shared by the feeds, checks and reports.

Library code never reads the clock: every job takes its window, ``as_of`` and ``epoch`` as
arguments. The defaults below describe one example run over the school year that starts on
1 March 2020, so that every job can be called with just ``(spark, root)``.
"""

from __future__ import annotations

import datetime as dt

# Lower bound of the feeds: nothing effective before it is sent to payroll.
EPOCH = dt.date(2019, 3, 1)

# Example run: a four-month window and the day the run happens.
WINDOW_START = dt.datetime(2020, 3, 1)
WINDOW_END = dt.datetime(2020, 7, 1)
AS_OF = dt.date(2020, 7, 15)

# Leave causes after which the holder's post is reserved, and the reservation status sent.
RESERVATION_STATUS = {6: 2, 16: 4, 17: 3, 39: 5, 40: 7, 41: 6, 43: 9}

# Leave causes that split a classroom job into paid segments, and those paid while on leave.
SPLITTING_CAUSES = (6, 7, 15, 16, 17, 39, 42, 43, 162)
PAID_LEAVE_CAUSES = (16, 17, 162)

# Function id of an hours extension, and the post function the feeds leave out.
EXTENSION_FUNCTION = 100006
EXCLUDED_POST_FUNCTION = 100

# Open-end sentinel used by the payroll layout.
SENTINEL = dt.date(1000, 1, 1)


def sql_ts(value) -> str:
    """A timestamp literal for the DuckDB statements kept beside each job."""
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    return f"TIMESTAMP '{value.isoformat()} 00:00:00'"


def sql_date(value) -> str:
    if isinstance(value, dt.datetime):
        value = value.date()
    return f"DATE '{value.isoformat()}'"
