"""Command line: run the nightly job, or one job over a folder of raw tables.

    python -m depotflow nightly --landing /data/landing --root /data/deploy
    python -m depotflow job mart_regional_products_demand --raw /data/raw --out /data/out/demand
    python -m depotflow list

Uses the active Spark configuration (``spark-submit`` options or defaults);
without a master setting it runs locally.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from depotflow.plans import delivery, demand, forecast, history, incremental, intermediate, marts, nightly, quality, replenishment, stock, value
from depotflow.sources.jdbc import SalesDatabase
from depotflow.streaming import jobs as streams

JOB_MODULES = (intermediate, marts, quality, stock, delivery, demand, forecast, history, replenishment, value, incremental, streams)

# Jobs that take (spark, folder of raw tables) and return a DataFrame.
JOB_NAMES = (
    "int_suppliers", "int_products", "int_warehouses", "int_stores_details", "int_inventory", "int_shipments",
    "int_stores_sales", "mart_products_stockout", "mart_regional_products_demand", "mart_suppliers_performance",
    "mart_warehouse_performance", "quality_report", "duplicate_key_check", "null_key_check",
    "orphan_reference_check", "row_count_audit", "high_water_marks", "sales_arrival_lag", "epoch_nanos_conversion",
    "ingest_duplicate_report", "strict_ingest_validation", "top_stockout_products", "warehouse_stock_health",
    "days_of_cover", "stockout_streaks", "open_replenishment_needs", "supplier_stockout_exposure",
    "price_segment_mix", "approx_unique_products_per_warehouse", "warehouse_daily_trend", "product_price_changes",
    "supplier_delivery_scorecard", "carrier_delivery_performance", "delivery_delay_quantiles",
    "daily_delivery_status_counts", "carrier_weekly_trend", "lane_delivery_performance", "regional_daily_demand",
    "top_products_per_region", "daily_stock_vs_demand", "store_sell_through", "namesake_stores",
    "weekly_category_demand", "approx_distinct_products_sold", "net_sale_amount_quantiles",
    "regional_demand_rollup", "demand_forecast", "demand_forecast_backtest", "store_demand_anomalies", "store_history",
    "sales_restatements", "stock_transfer_plan", "stockout_risk_forecast", "stock_movement_reconciliation", "overdue_shipments",
    "open_shipment_arrival_forecast", "list_price_realisation", "slow_moving_overstock", "stockout_cost_estimate",
    "stores_sales_daily_upsert", "shipments_daily_upsert",
    "inventory_daily_upsert", "late_inventory_rows", "store_list_refresh", "stream_sales_upsert",
    "stream_shipment_tracking", "stream_stockout_alerts", "stream_hourly_store_sales",
)

JOBS = {name: getattr(m, name) for name in JOB_NAMES for m in JOB_MODULES if hasattr(m, name)}


def _session() -> SparkSession:
    return SparkSession.builder.appName("depotflow").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="depotflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("nightly", help="landing files to lake, raw, clean tables, marts and checks")
    run.add_argument("--landing", required=True)
    run.add_argument("--root", required=True, help="deployment folder for lake, raw, clean tables and marts")
    run.add_argument("--sales-url", help="JDBC address of a database with one sales table per day")
    run.add_argument("--sales-tables", help="query that returns the names of its tables")
    run.add_argument("--sales-driver", help="JDBC driver class")
    account = sub.add_parser("account", help="what became of every record that nightly runs took in")
    account.add_argument("--root", required=True)
    job = sub.add_parser("job", help="run one job over a folder of raw tables")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("--raw", required=True)
    job.add_argument("--out", help="write the result as Parquet here; without it, show it")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = _session()
    if args.command == "nightly":
        properties = {"driver": args.sales_driver} if args.sales_driver else {}
        database = SalesDatabase(args.sales_url, args.sales_tables, properties) if args.sales_url else None
        nightly.nightly_run(spark, args.landing, nightly.Layout(args.root), database).show(200, truncate=False)
        return 0
    if args.command == "account":
        nightly.account_for_records(spark, nightly.Layout(args.root)).show(truncate=False)
        return 0
    result = JOBS[args.name](spark, args.raw)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
