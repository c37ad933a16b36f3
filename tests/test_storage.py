"""Tests for table storage: schema validation, partial overwrites, interrupted writes and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from periodburn.operators import joins
from periodburn.plans import reports
from periodburn.sources import folders, tables
from periodburn.sources.history_store import HistoryStore
from periodburn.sources.keyed import KeyedTable
from periodburn.sources.partitioned import PartitionedTable, make_upsert_merge
from periodburn.sources.schemas import HISTORY_SCHEMA, STRING, LONG, make_schema
from tests.building import (
    at,
    list_data_files,
    day,
    make_df,
    history_row,
    make_sources,
    proposal,
    values,
)
from tests.comparing import assert_same_rows

KEY_VALUE_SCHEMA = make_schema(key=LONG, value=STRING)
OLD_ROWS = [(key, "old") for key in range(40)]


def make_partitioned_table(spark, path) -> PartitionedTable:
    return PartitionedTable(spark, str(path), KEY_VALUE_SCHEMA, "third", col("key") % 3)


@pytest.fixture
def keyed(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, OLD_ROWS), make_upsert_merge("key"))
    return table


def test_upsert_rewrites_only_affected_partition(spark, keyed):
    files_before = list_data_files(keyed.path)
    keyed.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [(0, "new")]), make_upsert_merge("key")
    )
    assert_same_rows(keyed.read(), [(0, "new"), *OLD_ROWS[1:]])
    assert (
        len(files_before) > 1 and len(files_before - list_data_files(keyed.path)) == 1
    )


def test_failed_upsert_leaves_table_unchanged(spark, keyed):
    def failing_merge(existing_df, updates_df):
        return existing_df.withColumn(
            "value", when(col("key") == 7, raise_error("lost")).otherwise("")
        )

    with pytest.raises(Exception, match="lost"):
        keyed.upsert(make_df(spark, KEY_VALUE_SCHEMA, OLD_ROWS), failing_merge)
    assert_same_rows(keyed.read(), OLD_ROWS)


def test_next_write_completes_interrupted_partition_swap(spark, tmp_path):
    # Simulate a job that staged three complete partitions but was killed after moving only the first into place.
    df = make_df(spark, KEY_VALUE_SCHEMA, OLD_ROWS).withColumn("third", col("key") % 3)
    for predicate, subdir in [
        ("third = 0", ""),
        ("third > 0", ".spark-staging-killed"),
    ]:
        df.filter(predicate).write.partitionBy("third").parquet(
            str(tmp_path / subdir), "append"
        )
    table = make_partitioned_table(spark, tmp_path)
    updates = [(key, "new") for key in range(20)]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, updates), make_upsert_merge("key"))
    assert table.partitions() == ["0", "1", "2"]
    assert_same_rows(table.read(), updates + OLD_ROWS[20:])


def test_load_appends_only_its_own_rows_regardless_of_key_distribution(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    table.add(make_df(spark, KEY_VALUE_SCHEMA, OLD_ROWS))
    files_before = list_data_files(tmp_path)
    updates = [(key, "new") for key in range(0, 44, 2)]
    table.add(make_df(spark, KEY_VALUE_SCHEMA, updates))
    assert files_before < list_data_files(tmp_path)
    assert spark.read.parquet(
        *map(str, list_data_files(tmp_path) - files_before)
    ).count() == len(updates)
    assert_same_rows(table.read(), updates + OLD_ROWS[1::2])


def test_uncommitted_load_is_never_read(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    table.add(make_df(spark, KEY_VALUE_SCHEMA, OLD_ROWS))
    spark.sql("SELECT 0L AS key, 'half' AS value, 2L AS part").write.parquet(
        f"{tmp_path}/000000002-changes"
    )
    table.add(make_df(spark, KEY_VALUE_SCHEMA, [(40, "new")]))
    assert_same_rows(table.read(), [*OLD_ROWS, (40, "new")])


def test_compaction_keeps_one_version_per_key_and_later_loads_take_precedence(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", compact_after=2)
    for rows in (OLD_ROWS, [(0, "second")], [(0, "third"), (1, None)]):
        table.add(make_df(spark, KEY_VALUE_SCHEMA, rows))
    assert table.versions().count() == len(OLD_ROWS)
    table.add(make_df(spark, KEY_VALUE_SCHEMA, [(2, "fourth")]))
    assert_same_rows(
        table.read(), [(0, "third"), (1, None), (2, "fourth"), *OLD_ROWS[3:]]
    )


def test_lookup_pushes_down_key_filters(spark, tmp_path, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    table.add(make_df(spark, KEY_VALUE_SCHEMA, OLD_ROWS))
    matched_df = table.look_up(
        make_df(spark, KEY_VALUE_SCHEMA, [(3, None), (38, None), (None, None)])
    )
    matched_df.explain()
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(key,3)" in plan and "GreaterThanOrEqual(key,38)" in plan
    assert_same_rows(matched_df, [(3, "old"), (38, "old")])


def test_history_store_rejects_unpartitioned_directory(spark, tmp_path):
    make_df(spark, HISTORY_SCHEMA, [history_row("06-14 10:00")]).write.parquet(
        str(tmp_path), "append"
    )
    with pytest.raises(ValueError, match="not partitioned"):
        HistoryStore(spark, str(tmp_path))


@pytest.mark.parametrize("in_catalog", [False, True])
def test_replace_table_overwrites_schema(spark, tmp_path, in_catalog):
    location = "replaced_pairs" if in_catalog else str(tmp_path)
    original_df = tables.replace_table(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), location
    )
    replaced_df = tables.replace_table(
        original_df.selectExpr("key + 1 AS other"), location
    )
    assert replaced_df.columns == ["other"] and values(replaced_df, "other") == [2]


def test_insert_resolves_columns_by_name_and_fills_missing_with_nulls(spark, tmp_path):
    tables.create_table(
        spark, "padded_pairs", KEY_VALUE_SCHEMA, str(tmp_path / "pairs")
    )
    tables.insert_rows(spark.sql("SELECT 'a' AS value, 1 AS key"), "padded_pairs")
    stored_df = tables.insert_rows(spark.sql("SELECT 'b' AS value"), "padded_pairs")
    assert_same_rows(stored_df, [(1, "a"), (None, "b")])
    with pytest.raises(tables.SchemaMismatchError, match="no column surplus"):
        tables.insert_rows(spark.sql("SELECT 1 AS surplus"), "padded_pairs")


def test_conform_to_schema_widens_numeric_types_and_drops_extra_columns(spark):
    input_df = spark.sql("SELECT 'x' AS extra, 'a' AS value, 1 AS key")
    assert tables.conform_to_schema(input_df, KEY_VALUE_SCHEMA, "pairs").dtypes == [
        ("key", "bigint"),
        ("value", "string"),
    ]


def test_backfill_overwrites_only_days_in_range(spark, tmp_path):
    initial_sources = make_sources(spark, proposals=[proposal("A", arrived="05-30")])
    updated_sources = make_sources(
        spark, proposals=[proposal("A", arrived="06-01")] * 2
    )
    reports.backfill_backlog(initial_sources, day("05-29"), day("06-02"), str(tmp_path))
    stored_df = reports.backfill_backlog(
        updated_sources, day("05-31"), day("06-01"), str(tmp_path)
    )
    assert_same_rows(
        stored_df.select("report_day", "volume"),
        [(day("05-30"), 1), (day("06-01"), 2), (day("06-02"), 1)],
    )


def test_scratch_space_uses_shared_dir_and_cleans_up_only_its_own_files(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({folders.SHARED_DIR_CONFIG_KEY: str(tmp_path)})
    retained_df = folders.materialize(spark.range(3))
    with folders.scratch_space(spark) as scratch_dir:
        folders.materialize(spark.range(5))
        assert Path(scratch_dir).parent == tmp_path and list_data_files(scratch_dir)
    assert not Path(scratch_dir).exists() and retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("keys", [[3, 3, None, 38, 99], [None], []])
def test_small_lookup_does_not_materialize_keys(spark, tmp_path, monkeypatch, keys):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    materialize_calls = []
    table.add(make_df(spark, KEY_VALUE_SCHEMA, [*OLD_ROWS, (None, "old")]))

    def spy_materialize(df):
        materialize_calls.append(df.columns)
        return folders.materialize(df)

    monkeypatch.setattr(joins, "materialize", spy_materialize)
    matched_df = table.look_up(
        make_df(spark, KEY_VALUE_SCHEMA, [(key, None) for key in keys])
    )
    assert_same_rows(matched_df, [row for row in OLD_ROWS if row[0] in keys])
    assert materialize_calls == []
