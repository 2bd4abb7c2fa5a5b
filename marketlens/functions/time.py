"""Time features of an order.

Timestamps are ``TIMESTAMP_NTZ`` wall-clock values, so durations are plain
differences with no time zone or daylight-saving shift, whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELAYED = "delayed"
ON_TIME = "on time"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def order_date(purchase: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(_col(purchase))


def delay_flag(carrier_date: Column | str, shipping_limit: Column | str) -> Column:
    """``delayed`` when the handover to the carrier came after the limit.

    Equality counts as on time; arrival at the customer plays no part.
    """
    return F.when(_col(carrier_date) > _col(shipping_limit), F.lit(DELAYED)).otherwise(
        F.lit(ON_TIME)
    )
