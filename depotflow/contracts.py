"""One contract per entity: ordered columns, key, duplicate rule and file layout.

Column order is part of the contract: a landing file whose names differ in
spelling, case or order is rejected.  Raw tables carry the contract columns
followed by three lineage columns: ``_file`` (landing path), ``_line``
(1-based record position) and ``_ingested_at`` (load time of that copy).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LINEAGE_COLUMNS = ("_file", "_line", "_ingested_at")


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    # "first_by_key": keep the first record per key in a file;
    # "identical_rows": collapse records equal in every column.
    duplicate_rule: str
    prefix: str
    file_format: str = "csv"
    # Text patterns of temporal columns inside landing files.
    temporal_formats: dict[str, str] = field(default_factory=dict)
    # True when the file name carries the file date (sales_2026-03-10.csv).
    dated_files: bool = False
    # Strict-mode limits: text length per column and decimal sizes of money.
    text_limits: dict[str, int] = field(default_factory=dict)
    money_types: dict[str, tuple[int, int]] = field(default_factory=dict)
    int32_columns: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c, _ in self.columns])


S, L, D, DT, TS = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampNTZType()

# Strict-mode text limits: ids and *_name columns hold 200 characters, other text 100.
ID_OR_NAME_LIMIT = 200
OTHER_TEXT_LIMIT = 100


def _limits(*cols: str) -> dict[str, int]:
    return {c: ID_OR_NAME_LIMIT if (c.endswith("_id") or c.endswith("_name")) else OTHER_TEXT_LIMIT for c in cols}


SUPPLIERS = Contract(
    name="suppliers",
    columns=(("supplier_id", S), ("supplier_name", S), ("category", S), ("country", S)),
    key=("supplier_id",),
    duplicate_rule="first_by_key",
    prefix="suppliers",
    text_limits=_limits("supplier_id", "supplier_name", "category", "country"),
)

PRODUCTS = Contract(
    name="products",
    columns=(("product_id", S), ("product_name", S), ("category", S), ("brand", S), ("supplier_id", S), ("unit_price", D)),
    key=("product_id",),
    duplicate_rule="first_by_key",
    prefix="products",
    text_limits=_limits("product_id", "product_name", "category", "brand", "supplier_id"),
    money_types={"unit_price": (15, 2)},
)

WAREHOUSES = Contract(
    name="warehouses",
    columns=(("warehouse_id", S), ("city", S), ("state", S)),
    key=("warehouse_id",),
    duplicate_rule="first_by_key",
    prefix="warehouses",
    text_limits=_limits("warehouse_id", "city", "state"),
)

STORES_DETAILS = Contract(
    name="stores_details",
    columns=(("store_id", S), ("store_name", S), ("city", S), ("state", S), ("region", S), ("store_open_date", DT)),
    key=("store_id",),
    duplicate_rule="first_by_key",
    prefix="stores_details",
    temporal_formats={"store_open_date": "d/M/yyyy"},
    text_limits=_limits("store_id", "store_name", "city", "state", "region"),
)

INVENTORY = Contract(
    name="inventory",
    columns=(("warehouse_id", S), ("product_id", S), ("quantity_available", L), ("reorder_threshold", L), ("snapshot_date", DT)),
    key=("warehouse_id", "product_id", "snapshot_date"),
    duplicate_rule="identical_rows",
    prefix="inventory_",
    temporal_formats={"snapshot_date": "yyyy-MM-dd"},
    text_limits=_limits("warehouse_id", "product_id"),
    int32_columns=("quantity_available", "reorder_threshold"),
)

SHIPMENTS = Contract(
    name="shipments",
    columns=(
        ("shipment_id", S), ("warehouse_id", S), ("store_id", S), ("product_id", S), ("quantity_shipped", L),
        ("shipment_date", TS), ("expected_delivery_date", TS), ("actual_delivery_date", TS), ("carrier", S),
    ),
    key=("shipment_id",),
    duplicate_rule="identical_rows",
    prefix="shipments",
    file_format="json",
    temporal_formats={
        "shipment_date": "yyyy-MM-dd'T'HH:mm:ss",
        "expected_delivery_date": "yyyy-MM-dd'T'HH:mm:ss",
        "actual_delivery_date": "yyyy-MM-dd'T'HH:mm:ss",
    },
    dated_files=True,
    text_limits=_limits("shipment_id", "warehouse_id", "store_id", "product_id", "carrier"),
    int32_columns=("quantity_shipped",),
)

STORES_SALES = Contract(
    name="stores_sales",
    columns=(
        ("transaction_id", S), ("store_id", S), ("product_id", S), ("quantity_sold", L), ("unit_price", D),
        ("discount_pct", D), ("sale_amount", D), ("transaction_timestamp", TS),
    ),
    key=("transaction_id",),
    duplicate_rule="first_by_key",
    prefix="sales_",
    temporal_formats={"transaction_timestamp": "yyyy-MM-dd HH:mm:ss"},
    dated_files=True,
    text_limits=_limits("transaction_id", "store_id", "product_id"),
    money_types={"unit_price": (10, 2), "discount_pct": (5, 2), "sale_amount": (15, 2)},
    int32_columns=("quantity_sold",),
)

ALL = (SUPPLIERS, PRODUCTS, WAREHOUSES, STORES_DETAILS, INVENTORY, SHIPMENTS, STORES_SALES)
BY_NAME = {c.name: c for c in ALL}
FACTS = (INVENTORY, SHIPMENTS, STORES_SALES)
KEYED = (SUPPLIERS, PRODUCTS, WAREHOUSES, STORES_DETAILS, SHIPMENTS, STORES_SALES)

# Declared relationships: (child table, child column, parent table); the parent
# key is the column of the same name.
RELATIONSHIPS = (
    ("products", "supplier_id", "suppliers"),
    ("inventory", "warehouse_id", "warehouses"),
    ("inventory", "product_id", "products"),
    ("stores_sales", "store_id", "stores_details"),
    ("stores_sales", "product_id", "products"),
    ("shipments", "warehouse_id", "warehouses"),
    ("shipments", "store_id", "stores_details"),
    ("shipments", "product_id", "products"),
)


def contract(name: str) -> Contract:
    return BY_NAME[name]
