"""Staging: project each raw table onto its contract and tag its lineage.

Staging never filters or casts; it is a lazy projection that Catalyst inlines
into whatever reads it.  Daily facts (sales, shipments) also expose the date
written in their landing file's name as ``file_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow import contracts as C
from depotflow.functions.columns import file_date
from depotflow.sources.tables import materialize_view, read_table

SOURCE_TAG = "_source_table"


def stage(raw: DataFrame, contract: C.Contract) -> DataFrame:
    cols = [F.col(c) for c in contract.names]
    if contract.dated_files:
        cols.append(file_date("_file").alias("file_date"))
    cols += [F.col(c) for c in C.LINEAGE_COLUMNS]
    cols.append(F.lit(f"raw.{contract.name}").alias(SOURCE_TAG))
    return raw.select(*cols)


def stg_suppliers(raw: DataFrame) -> DataFrame:
    return stage(raw, C.SUPPLIERS)


def stg_products(raw: DataFrame) -> DataFrame:
    return stage(raw, C.PRODUCTS)


def stg_warehouses(raw: DataFrame) -> DataFrame:
    return stage(raw, C.WAREHOUSES)


def stg_stores_details(raw: DataFrame) -> DataFrame:
    return stage(raw, C.STORES_DETAILS)


def stg_inventory(raw: DataFrame) -> DataFrame:
    return stage(raw, C.INVENTORY)


def stg_shipments(raw: DataFrame) -> DataFrame:
    return stage(raw, C.SHIPMENTS)


def stg_stores_sales(raw: DataFrame) -> DataFrame:
    return stage(raw, C.STORES_SALES)


STAGERS = {
    "suppliers": stg_suppliers,
    "products": stg_products,
    "warehouses": stg_warehouses,
    "stores_details": stg_stores_details,
    "inventory": stg_inventory,
    "shipments": stg_shipments,
    "stores_sales": stg_stores_sales,
}


def publish_staging_views(spark, root: str) -> list[str]:
    """Register every staging model over the raw tables under ``root`` as a
    temporary view named ``stg_<entity>``, for SQL users."""
    names = []
    for entity, stager in STAGERS.items():
        materialize_view(stager(read_table(spark, root, entity)), f"stg_{entity}")
        names.append(f"stg_{entity}")
    return names
