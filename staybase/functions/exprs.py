"""Column expressions shared by the reports and checks.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A booking earns money when its status is exactly one of these.
EARNING_STATUSES = ("Confirmed", "Completed")
# A listing is shown (active) when its status is exactly this.
ACTIVE_STATUS = "Available"


def is_earning(status: Column | str = "booking_status") -> Column:
    return F.col(status).isin(*EARNING_STATUSES) if isinstance(status, str) else status.isin(
        *EARNING_STATUSES
    )


def is_active(status: Column | str = "availability_status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return c == F.lit(ACTIVE_STATUS)


def ratio2(num: Column, den: Column, dtype: str = "decimal(12,2)") -> Column:
    """``num / den`` rounded half away from zero to two places, exactly.

    ``num`` may be an integer or a decimal with at most two fraction digits;
    ``den`` is a positive count. The division is done on integers,
    ``floor((2n + d) / (2d))`` with ``n = 100 * |num|``, so no intermediate
    rounding (as in a decimal ``avg``, which keeps six places, or a double)
    can move a value across a half-cent. NULL when ``den`` is 0 or NULL.
    """
    n = (F.abs(num) * F.lit(100)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = n * F.lit(2) + d
    b = d * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    value = (q / F.lit(100)).cast(dtype)
    signed = F.when(num < 0, -value).otherwise(value)
    return F.when(d > 0, signed).cast(dtype)


def timestamp_ntz(value: dt.date | dt.datetime) -> Column:
    """A zoneless timestamp literal, independent of session and process time zones.

    ``F.lit`` of a Python datetime is a zoned timestamp; comparing it with a
    zoneless column would shift it by the session's offset.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(c.cast("date"), "month")


def month_start_ts(c: Column) -> Column:
    """First instant of the calendar month, as a zoneless timestamp."""
    return month_start(c).cast("timestamp_ntz")


def nights(check_in: str = "check_in_date", check_out: str = "check_out_date") -> Column:
    """Days between check-in and check-out, as stored (may be zero or negative)."""
    return F.datediff(F.col(check_out), F.col(check_in))


def key_text(cols: Iterable[str]) -> Column:
    """A primary key as decimal text, parts joined by '|', a NULL part written NULL."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
