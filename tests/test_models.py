"""Full builds of the clean tables and marts against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from depotflow.plans import intermediate as I

from conftest import assert_same, duck

CLEAN_JOBS = [
    ("int_suppliers", I.int_suppliers),
    ("int_products", I.int_products),
    ("int_warehouses", I.int_warehouses),
    ("int_stores_details", I.int_stores_details),
    ("int_inventory", I.int_inventory),
    ("int_shipments", I.int_shipments),
    ("int_stores_sales", I.int_stores_sales),
]


@pytest.mark.parametrize("name,job", CLEAN_JOBS)
def test_clean_tables_match_reference(spark, sf001, odd, name, job):
    for root in (sf001, odd):
        df = job(spark, root)
        assert df.columns[-1] in ("_transformed_at", "_file_date")
        assert_same(df, duck(root), I.CLEAN_TABLES_SQL[name], drop=("_transformed_at",))


def test_clean_tables_have_one_row_per_key(spark, odd):
    keys = {
        "int_products": ["product_id"],
        "int_stores_sales": ["transaction_id"],
        "int_shipments": ["shipment_id"],
        "int_inventory": ["warehouse_id", "product_id", "snapshot_date"],
    }
    for name, job in CLEAN_JOBS:
        if name in keys:
            df = job(spark, odd)
            assert df.count() == df.select(*keys[name]).distinct().count()


def test_repartitioning_the_input_changes_nothing(spark, odd):
    from depotflow.plans import staging

    from conftest import rows_of_spark

    raw = spark.read.parquet(f"{odd}/stores_sales.parquet")
    shuffled = raw.repartition(7, "_line").sortWithinPartitions(F.rand(seed=3))
    a = I.clean_stores_sales(staging.stg_stores_sales(raw))
    b = I.clean_stores_sales(staging.stg_stores_sales(shuffled))
    assert rows_of_spark(a, ("_transformed_at",)) == rows_of_spark(b, ("_transformed_at",))
