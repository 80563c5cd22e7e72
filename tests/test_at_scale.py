"""Tests for cluster-scale behavior: predicate pushdown, partition pruning and recovery from executor loss."""

import re
import threading

import pytest

from tests.support import REFERENCE_SQL, assert_matches_sql, physical_plan
from tillstar import Snapshot, Warehouse
from tillstar.catalog import JOBS
from tillstar.plans.loading.batch import BatchLoad

LOSSES = 8


def test_outlier_filters_are_pushed_down(spark, sample_shop):
    plan = physical_plan(JOBS["outlier_facts"](spark, sample_shop))
    assert re.findall(r"PushedFilters: \[Or\(LessThan\w*\((\w+)", plan) == [
        "price",
        "quantity",
    ]


def test_batch_load_prunes_fact_partitions_by_month(spark, tricky_shop, output):
    JOBS["daily_warehouse_load"](spark, tricky_shop, output)
    may_feed_df = Snapshot(spark, tricky_shop).feed.filter(
        "invoice_date = '5/5/2022 5:05'"
    )
    existing_df = BatchLoad(Warehouse(spark, output), may_feed_df).earlier_facts
    assert re.search(
        r"PartitionFilters: \[[^\]]*year_month#\d+ = 202205", physical_plan(existing_df)
    )
    assert {fact.datetime_id for fact in existing_df.collect()} == {"202205050505"}


@pytest.mark.parametrize("name", ["load_fact_invoices", "load_restart_after_stop"])
def test_jobs_recover_from_lost_shuffle_output(
    spark, tricky_shop, like_a_cluster, name
):
    spark_env = spark._jsc.sc().env()
    finished = threading.Event()

    def drop_shuffle_output():
        for _ in range(LOSSES):
            if not finished.wait(0.6):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        assert_matches_sql(
            JOBS[name](spark, tricky_shop), tricky_shop, REFERENCE_SQL[name]
        )
    finally:
        finished.set()
        fault_injector.join()
