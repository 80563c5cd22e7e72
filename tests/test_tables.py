"""Test atomic table commits and the shared scratch directory used for intermediate results."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import crash_at_commit, collect_tuples
from tillstar.schemas import FACT_INVOICES, TableSpec
from tillstar.sources import scratch
from tillstar.sources.frames import create_small_df
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.table import COMPACTION_THRESHOLD, Table

STOCK = TableSpec("stock", {"code": "string", "units": "bigint"}, key=("code",))


def make_stock_df(spark, *rows):
    return create_small_df(spark, rows, STOCK.ddl)


def test_missing_table_raises_and_created_table_has_schema(spark, output):
    with pytest.raises(FileNotFoundError, match="stock"):
        Table(spark, output, STOCK).read()
    assert Table(spark, output, STOCK).create().read().dtypes == list(
        STOCK.columns.items()
    )


def test_append_is_idempotent_per_label(spark, output):
    table = Table(spark, output, STOCK)
    assert table.append(make_stock_df(spark, ("a", 1)), "monday") == 1
    assert table.append(make_stock_df(spark, ("b", 2), ("c", 3)), "monday") == 1
    assert collect_tuples(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(make_stock_df(spark), "../elsewhere")


def test_reads_have_snapshot_isolation(spark, output):
    table = Table(spark, output, STOCK)
    table.append(make_stock_df(spark, ("a", 1)))
    snapshot_df = table.read()
    original_paths = table.paths()
    table.replace(snapshot_df.selectExpr("code", "units + 1 AS units"), "recount")
    assert (
        collect_tuples(snapshot_df)
        == collect_tuples(table.read(before="recount"))
        == [("a", 1)]
    )
    assert collect_tuples(table.read()) == [("a", 2)]
    assert table.unused_paths() == original_paths


def test_failed_write_leaves_table_unchanged(spark, output):
    table = Table(spark, output, STOCK).create()
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "string(id) AS code", "100 div (99 - id) AS units"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(failing_df, "monday")
    with crash_at_commit("stock"):
        table.append(make_stock_df(spark, ("a", 1)), "monday")
    assert table.read().isEmpty()
    table.append(make_stock_df(spark, ("b", 2)), "monday")
    assert collect_tuples(table.read()) == [("b", 2)]


def test_conflicting_concurrent_write_is_rejected(spark, output, monkeypatch):
    table = Table(spark, output, STOCK)
    original_parquet = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, *args, **kwargs):
        monkeypatch.undo()
        table.append(make_stock_df(spark, ("a", 1)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another writer"):
        table.insert_absent(make_stock_df(spark, ("a", 2)))
    assert collect_tuples(table.read()) == [("a", 1)]


def test_branch_and_source_writes_are_isolated(spark, tmp_path):
    source = Table(spark, str(tmp_path / "source folder"), STOCK)
    source.append(make_stock_df(spark, ("a", 1)))
    branch = Table(spark, str(tmp_path / "branch"), STOCK).branch_from(source)
    source.append(make_stock_df(spark, ("b", 2)))
    branch.insert_absent(make_stock_df(spark, ("a", 9), ("c", 3)))
    assert dict(collect_tuples(source.read())) == {"a": 1, "b": 2}
    assert dict(collect_tuples(branch.branch_from(source).read())) == {"a": 1, "c": 3}


def test_read_by_month_prunes_partitions(spark, output):
    datetime_ids = ["202301010000", "202302010000", None, "odd/=%"]
    facts = [
        (key, "1", datetime_id, "A", 1, 1, Decimal(1), Decimal(1))
        for key, datetime_id in enumerate(datetime_ids)
    ]
    table = Table(spark, output, FACT_INVOICES)
    table.append(create_small_df(spark, facts, FACT_INVOICES.ddl))
    february_df = table.read(parts=["202302"])
    assert sorted(collect_tuples(table.read())) == facts
    assert collect_tuples(february_df) == [facts[1]]
    assert (
        "PartitionFilters: [isnotnull(year_month"
        in february_df._jdf.queryExecution().executedPlan().toString()
    )


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, output):
    table, expected, rng = (
        KeyedTable(spark, output, STOCK).create(),
        {},
        random.Random(1),
    )
    for step in range(12):
        changes = {
            code: rng.randrange(-1, 3) for code in rng.sample([None, *"abcdef"], 3)
        }
        previous_state = dict(expected)
        table.merge(
            make_stock_df(spark, *changes.items()),
            f"step-{step}",
            delete_when="units < 0",
        )
        expected = {
            code: units for code, units in {**expected, **changes}.items() if units >= 0
        }
        assert dict(collect_tuples(table.read())) == expected
        assert dict(collect_tuples(table.read(before=f"step-{step}"))) == previous_state
    assert len(table.log.paths()) < COMPACTION_THRESHOLD


def test_small_merges_are_compacted_without_rewriting_base_data(spark, output):
    table, (key_col, _) = KeyedTable(spark, output, STOCK), STOCK.columns
    table.replace(
        spark.range(100_000).selectExpr(f"string(id) AS {key_col}", "1 AS units")
    )
    [base_path] = table.log.paths()
    for step in range(50):
        table.merge(
            make_stock_df(spark, (str(step), -1), ("latest", step)),
            delete_when="units < 0",
        )
        assert (
            len(table.log.paths()) <= COMPACTION_THRESHOLD
            and table.log.paths()[0] == base_path
        )
    assert table.read().selectExpr("count(*)", "sum(units)").first() == (
        99_951,
        99_950 + 49,
    )


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.tillstar.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_scratch_root(spark)
