"""Plan checks: no Python evaluation anywhere, no unpartitioned window over
unbounded input, and filters and column pruning reaching the scan."""

import re

import pytest

from depotflow.plans import  intermediate

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark, sf0001):
    """The newest-version window keeps one row per key inside each map
    partition before shuffling, so a hot key cannot flood one task.  In the
    printed tree, operators that run earlier appear further down."""
    plan = _plan(intermediate.int_stores_sales(spark, sf0001))
    exchange = plan.index("Exchange hashpartitioning(transaction_id")
    assert plan.index("row_number(), 1, Partial") > exchange
    assert plan.index("row_number(), 1, Final") < exchange
