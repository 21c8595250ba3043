"""depotflow: retail supply-chain ELT on Spark.

Landing files (CSV, JSON, JDBC shards) are checked against per-entity
contracts, written to a Parquet lake, loaded into append-only raw tables,
cleaned into keyed intermediate tables and published as four marts:
product stockouts, supplier delivery performance, warehouse efficiency and
regional demand.  Everything is expressed with the DataFrame API so that
Catalyst plans the joins, shuffles and aggregations.
"""

__all__ = ["contracts", "session"]
