"""A small hand-built case that pins boundaries, NULLs and orphans.

All rows are made up for the test.  Dates are in March 2026.
"""

import datetime as dt
from decimal import Decimal

import pytest

from depotflow.plans import intermediate as I
from depotflow.plans import staging

D = dt.date
T = dt.datetime
AT = T(2026, 3, 10, 1, 0, 0)

LINEAGE = "_file string, _line bigint, _ingested_at timestamp"


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, f"{schema}, {LINEAGE}")


@pytest.fixture(scope="module")
def case(spark):
    suppliers = _df(spark, [("S1", "Acme", "Food", "US", "suppliers/suppliers.csv", 1, AT)],
                    "supplier_id string, supplier_name string, category string, country string")
    products = _df(spark, [
        ("P1", " Kettle ", "Home", "A", "S1", 500.01, "products/products.csv", 1, AT),
        ("P2", "Mug", "Home", "A", "S1", 500.004, "products/products.csv", 2, AT),
        ("P3", "Tea", "Food", "B", "S9", 100.00, "products/products.csv", 3, AT),
    ], "product_id string, product_name string, category string, brand string, supplier_id string, unit_price double")
    warehouses = _df(spark, [
        ("W1", "Austin", "TX", "warehouses/00/warehouses.csv", 1, AT),
        ("W2", "Reno", "NV", "warehouses/00/warehouses.csv", 2, AT),
    ], "warehouse_id string, city string, state string")
    stores = _df(spark, [("T1", "Main", "Austin", "TX", "South", D(2020, 3, 5), "stores_details/00/stores_details.csv", 1, AT)],
                 "store_id string, store_name string, city string, state string, region string, store_open_date date")
    inv_file = "inventory/00/inventory_2026-03-10.csv"
    inventory = _df(spark, [
        (" w1 ", "p1", 0, 10, D(2026, 3, 10), inv_file, 1, AT),
        ("W1", "P2", 0, 20, D(2026, 3, 10), inv_file, 2, AT),
        ("W1", "P3", 30, 30, D(2026, 3, 10), inv_file, 3, AT),
        ("W1", "P9", 41, 40, D(2026, 3, 10), inv_file, 4, AT),
    ], "warehouse_id string, product_id string, quantity_available bigint, reorder_threshold bigint, snapshot_date date")
    sent = T(2026, 3, 10, 8, 0)

    def ship(sid, pid, expected, actual, day, line):
        return (sid, "W1", "T1", pid, 1, sent, expected, actual, "Fast", f"shipments/00/shipments_2026-03-{day:02d}.json", line, AT)

    shipments = _df(spark, [
        ship("H1", "P1", T(2026, 3, 12, 9), None, 10, 1),
        ship("H1", "P1", T(2026, 3, 12, 9), T(2026, 3, 12, 23), 12, 1),
        ship("H2", "P2", T(2026, 3, 12, 23), T(2026, 3, 13, 1), 13, 1),
        ship("H3", "P3", T(2026, 3, 12, 9), None, 10, 2),
        ship("H4", "P1", None, T(2026, 3, 11, 9), 11, 1),
        ship("H5", "P1", T(2026, 3, 12, 9), T(2026, 3, 11, 9), 11, 2),
    ], "shipment_id string, warehouse_id string, store_id string, product_id string, quantity_shipped bigint, "
       "shipment_date timestamp_ntz, expected_delivery_date timestamp_ntz, actual_delivery_date timestamp_ntz, carrier string")
    noon = T(2026, 3, 10, 12, 0)
    sales = _df(spark, [
        ("X1", "T1", "P1", 1, 100.00, None, 100.00, noon, "stores_sales/00/sales_2026-03-10.csv", 1, AT),
        ("X1", "T1", "P1", 2, 100.00, 0.125, 200.00, noon, "stores_sales/00/sales_2026-03-11.csv", 1, AT),
        ("X2", "T1", "P2", 1, 50.00, None, 50.00, noon, "stores_sales/00/sales_2026-03-10.csv", 2, AT),
        ("X3", "T9", "P3", 3, 3.35, 0.1, 10.05, noon, "stores_sales/00/sales_2026-03-10.csv", 3, AT),
    ], "transaction_id string, store_id string, product_id string, quantity_sold bigint, unit_price double, "
       "discount_pct double, sale_amount double, transaction_timestamp timestamp_ntz")
    return {
        "suppliers": I.clean_suppliers(staging.stg_suppliers(suppliers)),
        "products": I.clean_products(staging.stg_products(products)),
        "warehouses": I.clean_warehouses(staging.stg_warehouses(warehouses)),
        "stores": I.clean_stores_details(staging.stg_stores_details(stores)),
        "inventory": I.clean_inventory(staging.stg_inventory(inventory)),
        "shipments": I.clean_shipments(staging.stg_shipments(shipments)),
        "sales": I.clean_stores_sales(staging.stg_stores_sales(sales)),
    }


def test_products(case):
    got = {r.product_id: (r.product_name, r.unit_price, r.price_segment) for r in case["products"].collect()}
    assert got["P1"] == ("Kettle", Decimal("500.01"), "HIGH_VALUE")
    assert got["P2"] == ("Mug", Decimal("500.00"), "MEDIUM_VALUE")
    assert got["P3"][2] == "STANDARD_VALUE"


def test_surrogate_key_with_null_part(spark):
    from pyspark.sql import functions as F

    from depotflow.functions.columns import surrogate_key

    row = spark.range(1).select(surrogate_key(F.lit("W1"), F.lit(None).cast("string"), F.lit("2026-03-10").cast("date")).alias("k")).first()
    assert row.k == "0595decef97ad0dc3d4c9560519f1d11"


def test_epoch_nanos(spark):
    from depotflow.functions.columns import epoch_nanos_to_date, epoch_nanos_to_timestamp

    row = spark.createDataFrame([(1773100800123456789,)], "n bigint").select(
        epoch_nanos_to_timestamp("n").alias("t"), epoch_nanos_to_date("n").alias("d")).first()
    assert row.t == T(2026, 3, 10, 0, 0, 0, 123456) and row.d == D(2026, 3, 10)


def test_large_amounts_and_long_discounts(spark):
    """Invented sales: 13 digits before the point, and a discount of 12 decimals."""
    from depotflow.functions.columns import net_sale_amount

    df = spark.createDataFrame([(1234567890123.0, 0.5), (1000000.0, 0.123456789012), (10.0, None)], "a double, d double")
    assert [str(r[0]) for r in df.select(net_sale_amount("a", "d")).collect()] == ["617283945061.50", "876543.21", "10.00"]
