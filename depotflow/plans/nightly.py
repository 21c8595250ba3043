"""The daily load and the whole nightly run.

A run moves landing files through every layer:

    landing files and new daily sales tables of a database
        -> lake (per source file or table) -> raw tables (per delivery)
        -> staged views -> intermediate tables (upserted) -> marts (rebuilt)
        -> quality checks

Every write is repeatable: the lake replaces each source file's output, raw
tables replace each delivery's partition, fact tables gain the rows of each finished
run, and dimensions and marts are written as new versions.  The ingest ledger is written only after the lake
and raw writes, so a run stopped in between is resumed by running it again:
the unfinished files are picked again and their writes replace themselves.  An entity that
nothing has been delivered for counts as an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow import contracts as C
from depotflow.plans import ingest, intermediate, marts, quality, staging
from depotflow.plans.incremental import (
    INVENTORY_TABLE,
    SALES_TABLE,
    SHIPMENTS_TABLE,
    after_mark,
    fact_table,
    inventory_daily_merge,
    sales_daily_merge,
    shipments_daily_merge,
    upsert_by_key,
)
from depotflow.session import in_parallel
from depotflow.sources import lake, landing
from depotflow.sources.jdbc import SalesDatabase
from depotflow.sources.runs import RunTable
from depotflow.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Layout:
    """Folders of one deployment, all under a shared root."""

    root: str

    @property
    def lake(self) -> str:
        return f"{self.root}/lake"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger/ingest"

    def table(self, layer: str, name: str) -> VersionedTable:
        return VersionedTable(SparkSession.builder.getOrCreate(), f"{self.root}/{layer}/{name}")

    def fact_table(self, name: str, spec) -> RunTable:
        return fact_table(SparkSession.builder.getOrCreate(), f"{self.root}/intermediate/{name}", spec)


class StoppedBeforeLedger(RuntimeError):
    """Raised by a run asked to stop after its data writes (used to rehearse restarts)."""


def land_and_load(spark: SparkSession, landing_root: str, layout: Layout, stop_before_ledger: bool = False,
                  database: SalesDatabase | None = None) -> DataFrame:
    """New or changed landing files and new database tables to lake to raw; the ledger last."""
    chosen = ingest.plan_ingest(spark, landing_root, layout.ledger)
    sources = [lambda: ingest.ingest_files(spark, chosen, layout.lake)]
    if database:
        sources.append(lambda: ingest.ingest_shards(spark, database, layout.lake, layout.ledger))
    _, *tables = in_parallel(spark, lambda take_in: take_in(), sources)
    processed = reduce(DataFrame.unionByName, tables, ingest.processed_files(spark, chosen))
    entities = sorted(r.entity for r in processed.select("entity").distinct().collect())
    in_parallel(spark, lambda e: lake.load_deliveries(spark, layout.lake, layout.raw, e, processed, C.contract(e).names), entities)
    if stop_before_ledger:
        raise StoppedBeforeLedger("stopped after the lake and raw writes, before the ledger")
    if entities:
        landing.record_in_ledger(processed, layout.ledger)
    return processed


def _next_version(table: VersionedTable) -> int:
    versions = table.committed_versions()
    return versions[-1] + 1 if versions else 0


def daily_sales_run(spark: SparkSession, landing_root: str, layout: Layout, stop_before_ledger: bool = False) -> DataFrame:
    """One day of the sales load: new landing files to lake and raw, then the
    clean sales table upserted from the raw rows after its mark."""
    land_and_load(spark, landing_root, layout, stop_before_ledger)
    table = layout.fact_table("int_stores_sales", SALES_TABLE)
    raw = lake.read_raw(spark, layout.raw, "stores_sales")
    sales_daily_merge(table, staging.stg_stores_sales(after_mark(raw, lake.DAY, table.mark())))
    return table.read()


FACT_RUNS = {
    "stores_sales": ("int_stores_sales", sales_daily_merge, staging.stg_stores_sales, SALES_TABLE),
    "shipments": ("int_shipments", shipments_daily_merge, staging.stg_shipments, SHIPMENTS_TABLE),
    "inventory": ("int_inventory", inventory_daily_merge, staging.stg_inventory, INVENTORY_TABLE),
}

DIMENSIONS = {
    "suppliers": ("int_suppliers", intermediate.clean_suppliers, ["supplier_id"]),
    "products": ("int_products", intermediate.clean_products, ["product_id"]),
    "warehouses": ("int_warehouses", intermediate.clean_warehouses, ["warehouse_id"]),
    "stores_details": ("int_stores_details", intermediate.clean_stores_details, ["store_id"]),
}


def refresh_intermediate(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Upsert every intermediate table from the raw tables: facts take rows
    after their mark, dimensions take their latest deliveries."""
    def fact(name: str) -> tuple[str, DataFrame]:
        table_name, merge, stager, spec = FACT_RUNS[name]
        table = layout.fact_table(table_name, spec)
        merge(table, stager(after_mark(lake.read_raw(spark, layout.raw, name), lake.DAY, table.mark())))
        return table_name, table.read()

    def dimension(name: str) -> tuple[str, DataFrame]:
        table_name, clean, keys = DIMENSIONS[name]
        table = layout.table("intermediate", table_name)
        table.write(upsert_by_key(table.read(), clean(staging.STAGERS[name](lake.read_raw(spark, layout.raw, name))), keys), _next_version(table))
        return table_name, table.read()

    return dict(in_parallel(spark, lambda name: fact(name) if name in FACT_RUNS else dimension(name), [*FACT_RUNS, *DIMENSIONS]))


def rebuild_marts(spark: SparkSession, layout: Layout, clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    built = {
        "mart_products_stockout": marts.products_stockout(clean["int_inventory"], clean["int_products"]),
        "mart_regional_products_demand": marts.regional_products_demand(
            clean["int_stores_sales"], clean["int_stores_details"], clean["int_products"]),
        "mart_suppliers_performance": marts.suppliers_performance(
            clean["int_shipments"], clean["int_products"], clean["int_suppliers"]),
        "mart_warehouse_performance": marts.warehouse_performance(clean["int_warehouses"], clean["int_inventory"]),
    }
    def build(name: str) -> tuple[str, DataFrame]:
        table = layout.table("marts", name)
        table.write(built[name], _next_version(table))
        return name, table.read()

    return dict(in_parallel(spark, build, built))


def nightly_run(spark: SparkSession, landing_root: str, layout: Layout, database: SalesDatabase | None = None) -> DataFrame:
    """The whole nightly run.  Returns a report: one row per step and table
    with the rows it holds after the run (quality checks: failures)."""
    processed = land_and_load(spark, landing_root, layout, database=database)
    clean = refresh_intermediate(spark, layout)
    built = rebuild_marts(spark, layout, clean)
    checks = quality.quality_report_of({c.name: lake.read_raw(spark, layout.raw, c.name) for c in C.ALL}.get)
    checks_table = layout.table("quality", "quality_report")
    checks_table.write(checks, _next_version(checks_table))
    held = [("landing", "files_processed", processed)]
    held += [("intermediate", name, df) for name, df in clean.items()] + [("mart", name, df) for name, df in built.items()]
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(step).alias("step"), F.lit(name).alias("table_name"), "row_count")
              for step, name, df in held]
    failures = checks_table.read().select(F.lit("quality").alias("step"), F.col("check_name").alias("table_name"),
                                          F.col("failures").alias("row_count"))
    return reduce(DataFrame.unionByName, [*counts, failures])


CLEANERS = {
    "stores_sales": intermediate.clean_stores_sales,
    "shipments": intermediate.clean_shipments,
    "inventory": intermediate.clean_inventory,
} | {name: clean for name, (_, clean, _) in DIMENSIONS.items()}


def account_for_records(spark: SparkSession, layout: Layout) -> DataFrame:
    """What became of every record ever delivered, one row per entity.

    delivered_rows were read from landing files and database tables.  Of them, dropped_rows were duplicates within their
    file or table, and raw_rows are in the raw table.  clean_rows is what a full build of the clean table keeps.
    """
    delivered = ingest.read_report(spark, layout.lake, ingest.DELIVERIES).groupBy("entity").agg(
        F.sum("delivered_rows").alias("delivered_rows"), F.sum("dropped_rows").alias("dropped_rows"))
    held = []
    for contract in C.ALL:
        raw = lake.read_raw(spark, layout.raw, contract.name)
        clean = CLEANERS[contract.name](staging.STAGERS[contract.name](raw))
        counts = raw.agg(F.count("*").alias("raw_rows")).join(clean.agg(F.count("*").alias("clean_rows")))
        held.append(counts.select(F.lit(contract.name).alias("entity"), "raw_rows", "clean_rows"))
    return reduce(DataFrame.unionByName, held).join(delivered, "entity", "left").select(
        "entity", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("delivered_rows", "dropped_rows")], "raw_rows", "clean_rows")
