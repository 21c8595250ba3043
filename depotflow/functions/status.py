"""Business classifications.  Branches are tried in order and a NULL
comparison falls through to the next branch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions.columns import ColumnOrName, _col

OUT_OF_STOCK, LOW_STOCK, HEALTHY = "OUT_OF_STOCK", "LOW_STOCK", "HEALTHY"
HIGH_VALUE, MEDIUM_VALUE, STANDARD_VALUE = "HIGH_VALUE", "MEDIUM_VALUE", "STANDARD_VALUE"
IN_TRANSIT, ON_TIME, LATE = "IN_TRANSIT", "ON_TIME", "LATE"
CRITICAL, URGENT, WARNING, STABLE = "CRITICAL", "URGENT", "WARNING", "STABLE"

# Price segment boundaries, applied to the price rounded to cents.
HIGH_VALUE_ABOVE = 500
MEDIUM_VALUE_ABOVE = 100


def stock_status(quantity: ColumnOrName, threshold: ColumnOrName) -> Column:
    """OUT_OF_STOCK at zero, LOW_STOCK at or below the threshold (negatives too), else HEALTHY."""
    q, t = _col(quantity), _col(threshold)
    return F.when(q == 0, F.lit(OUT_OF_STOCK)).when(q <= t, F.lit(LOW_STOCK)).otherwise(F.lit(HEALTHY))


def price_segment(price: ColumnOrName) -> Column:
    """HIGH_VALUE above 500, MEDIUM_VALUE above 100, else STANDARD_VALUE (NULL price too)."""
    p = _col(price)
    return (
        F.when(p > HIGH_VALUE_ABOVE, F.lit(HIGH_VALUE))
        .when(p > MEDIUM_VALUE_ABOVE, F.lit(MEDIUM_VALUE))
        .otherwise(F.lit(STANDARD_VALUE))
    )


def delivery_status(expected_date: ColumnOrName, actual_date: ColumnOrName) -> Column:
    """IN_TRANSIT without an actual date, ON_TIME when not after the expected
    date, else LATE (also when the expected date is missing)."""
    e, a = _col(expected_date), _col(actual_date)
    return F.when(a.isNull(), F.lit(IN_TRANSIT)).when(a <= e, F.lit(ON_TIME)).otherwise(F.lit(LATE))


def replenishment_priority(status: ColumnOrName, segment: ColumnOrName) -> Column:
    s, g = _col(status), _col(segment)
    return (
        F.when((s == OUT_OF_STOCK) & (g == HIGH_VALUE), F.lit(CRITICAL))
        .when(s == OUT_OF_STOCK, F.lit(URGENT))
        .when(s == LOW_STOCK, F.lit(WARNING))
        .otherwise(F.lit(STABLE))
    )


def flag(status: ColumnOrName, value: str) -> Column:
    """1 when the status equals ``value``, else 0 (NULL status gives 0)."""
    return F.when(_col(status) == value, F.lit(1)).otherwise(F.lit(0))
