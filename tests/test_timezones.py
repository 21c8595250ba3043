"""Results do not depend on the session time zone."""

import pytest

from depotflow.plans import delivery, intermediate, quality
from depotflow.streaming.jobs import hourly_of

from conftest import rows_of_spark


@pytest.mark.parametrize("job", [
    quality.epoch_nanos_conversion,
    intermediate.int_shipments,
    intermediate.int_stores_sales,
    delivery.carrier_weekly_trend,
    lambda spark, root: hourly_of(intermediate.int_stores_sales(spark, root)),
])
def test_same_rows_in_another_time_zone(spark, sf0001, job):
    drop = ("_transformed_at",)
    utc = rows_of_spark(job(spark, sf0001), drop)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = rows_of_spark(job(spark, sf0001), drop)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
