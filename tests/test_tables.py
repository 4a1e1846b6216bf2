import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, values
from tillhouse.execution import (
    run_concurrently,
    scratch_folder,
    scratch_scope,
    get_shared_dir,
)
from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.session import overridden
from tillhouse.sources import compaction
from tillhouse.sources.compaction import compact
from tillhouse.sources.csv_files import read_lines, read_records
from tillhouse.sources.merge import merge_into

SCHEMA = {"key": "int", "text": "string", "part": "int"}
UNPARTITIONED_SPEC = TableSpec("gold", "plain", SCHEMA)
PARTITIONED_SPEC = TableSpec("gold", "partitioned", SCHEMA, "part")
ROWS = [(1, "a", 1), (2, "b", 2), (3, "c", 3)]


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def read_and_verify_rows(table):
    """Return the table's rows, asserting that the SQL catalog and the library read the same data."""
    assert values(table.spark.table(table.name)) == values(table.read())
    return values(table.read())


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC])
def test_table_can_be_replaced_from_itself_without_affecting_readers(
    spark, warehouse, spec
):
    table = warehouse.table(spec)
    assert read_and_verify_rows(table) == []
    table.replace(make_df(spark, SCHEMA, ROWS))
    original_df = table.read()
    table.replace(original_df.filter("key = 2"))
    assert read_and_verify_rows(table) == [(2, "b", 2)]
    assert values(original_df) == ROWS


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC])
def test_failed_and_unpublished_writes_leave_table_unchanged(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.replace(make_df(spark, SCHEMA, ROWS))
    with pytest.raises(Exception, match="broken"):
        table.replace(table.read().withColumn("text", F.raise_error("broken")))
    table.draft(table.read().limit(1))
    assert (
        read_and_verify_rows(
            Warehouse(spark, warehouse.name, warehouse.root).table(spec)
        )
        == ROWS
    )


def test_new_catalog_recovers_replaced_emptied_and_appended_partitions(
    spark, warehouse
):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(make_df(spark, SCHEMA, ROWS))
    table.replace(make_df(spark, SCHEMA, [(9, "z", 2)]), partitions=[2, 3])
    table.append(make_df(spark, SCHEMA, [(5, "e", None)]))
    expected = [(1, "a", 1), (5, "e", 3), (9, "z", 2)]
    assert read_and_verify_rows(table) == expected

    spark.sql(f"DROP TABLE {table.name}")
    assert (
        read_and_verify_rows(
            Warehouse(spark, warehouse.name, warehouse.root).table(PARTITIONED_SPEC)
        )
        == expected
    )


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC])
def test_warehouse_root_supports_special_characters(spark, warehouse, tmp_path, spec):
    table = Warehouse(spark, warehouse.name, str(tmp_path / "o'neil's données")).table(
        spec
    )
    for rows in (ROWS, ROWS[:1]):
        table.replace(make_df(spark, SCHEMA, rows))
        assert read_and_verify_rows(table) == rows


def test_opening_table_syncs_missed_commits_to_catalog(spark, warehouse, monkeypatch):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(make_df(spark, SCHEMA, ROWS))
    monkeypatch.setattr(table, "_update_catalog", lambda: None)
    table.replace(make_df(spark, SCHEMA, [(7, "g", 1), (8, "h", 8)]))
    table.append(make_df(spark, SCHEMA, [(9, "i", None)]))
    reopened_table = Warehouse(spark, warehouse.name, warehouse.root).table(
        PARTITIONED_SPEC
    )
    assert read_and_verify_rows(reopened_table) == [
        (7, "g", 1),
        (8, "h", 8),
        (9, "i", 9),
    ]


def test_opening_existing_table_from_different_root_fails(spark, warehouse, tmp_path):
    warehouse.table(UNPARTITIONED_SPEC)
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, warehouse.name, str(tmp_path)).table(UNPARTITIONED_SPEC)


def test_recreate_returns_empty_table_with_new_schema(spark, warehouse):
    warehouse.table(PARTITIONED_SPEC).replace(make_df(spark, SCHEMA, ROWS))
    recreated_table = warehouse.recreate(
        replace(PARTITIONED_SPEC, schema={"day": "date", "part": "int"})
    )
    assert spark.table(recreated_table.name).columns == ["day", "part"]
    assert read_and_verify_rows(recreated_table) == []


def test_replace_rejects_rows_outside_target_partitions(spark, warehouse):
    with pytest.raises(ValueError, match=r"\[2, 3\]"):
        warehouse.table(PARTITIONED_SPEC).replace(
            make_df(spark, SCHEMA, ROWS), partitions=[1]
        )


def test_retired_folders_can_be_deleted_without_data_loss(spark, warehouse):
    partitioned_table = warehouse.table(PARTITIONED_SPEC)
    unpartitioned_table = warehouse.table(UNPARTITIONED_SPEC)
    partitioned_table.replace(make_df(spark, SCHEMA, ROWS))
    for text in "xy":
        partitioned_table.replace(
            make_df(spark, SCHEMA, [(1, text, 1)]), partitions=[1]
        )
        unpartitioned_table.replace(partitioned_table.read())
        unpartitioned_table.draft(partitioned_table.read())

    retired_paths = warehouse.retired_folders()
    assert [path.split("/gold/")[1] for path in retired_paths] == [
        "partitioned/write=1/part=1",
        "partitioned/write=2",
        "plain/write=1",
        "plain/write=2",
    ]
    for path in retired_paths:
        shutil.rmtree(to_local_path(path))
    assert (
        read_and_verify_rows(partitioned_table)
        == read_and_verify_rows(unpartitioned_table)
        == [(1, "y", 1), *ROWS[1:]]
    )


def test_merge_rewrites_only_changed_partitions(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(make_df(spark, SCHEMA, [*ROWS, (4, None, 4)]))
    unchanged_files = {
        file
        for file in table.read().inputFiles()
        if "part=3" in file or "part=4" in file
    }
    changes_df = make_df(
        spark,
        SCHEMA,
        [(1, "a", 5), (2, "gone", 2), (4, None, 4), (6, "f", 5), (7, "gone", 3)],
    )
    delete_condition = F.col("text") == "gone"

    actions_df = merge_into(table, changes_df, ["key"], delete_when=delete_condition)
    assert values(actions_df) == [(1, "updated"), (2, "deleted"), (6, "inserted")]
    assert read_and_verify_rows(table) == [
        (1, "a", 5),
        (3, "c", 3),
        (4, None, 4),
        (6, "f", 5),
    ]
    assert unchanged_files < set(table.read().inputFiles())
    assert (
        values(merge_into(table, changes_df, ["key"], delete_when=delete_condition))
        == []
    )


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    body = "".join(f"{line_no},x\r\n" for line_no in range(2, 3000))
    (tmp_path / "long.csv").write_text(f"\r\n{body}cut\r\n  \r\n3002,x", newline="")
    (tmp_path / "short.csv").write_text("\ufeff1,x\n2,x\n", encoding="utf-8")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        records = read_records(
            read_lines(spark.read, str(tmp_path)), ["a", "b"]
        ).collect()

    assert len(records) == 3001
    assert all(int(row.a) == row.line_no for row in records if not row.reason)
    assert [(row.line_no, row.line_text) for row in records if row.reason] == [
        (3000, "cut")
    ]


def test_crlf_separator_preserves_bare_cr_and_lf_in_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'header\r\n"two\nlines",x\r\r\n1,2\r\n')
    records_df = read_records(read_lines(spark.read, str(tmp_path), "\r\n"), ["a", "b"])
    assert values(records_df, "a", "b") == [("1", "2"), ("two\nlines", "x\r")]


def test_scratch_scope_removes_only_its_own_folders(spark):
    dir_before = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_dir = run_concurrently(spark, [lambda: scratch_folder(spark, "test")])[0]
        assert to_local_path(scoped_dir).is_dir() and scoped_dir.startswith(
            get_shared_dir(spark)
        )
    dir_after = scratch_folder(spark, "test")
    assert [
        to_local_path(path).exists() for path in (dir_before, scoped_dir, dir_after)
    ] == [True, False, True]


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_warehouse_name_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="snake_case"):
        Warehouse(spark, "sales; --", str(tmp_path))


def test_multipart_file_has_one_header_and_continuous_line_numbers(spark, tmp_path):
    (tmp_path / "week.parts").mkdir()
    for part, text in enumerate(["header\n2,x\n", "3,x\n4,x\n", "cut\n6,x"]):
        (tmp_path / "week.parts" / f"{part:02}.csv").write_text(text)
    records_df = read_records(read_lines(spark.read, str(tmp_path)), ["a", "b"])
    assert values(records_df, "line_no", "a") == [
        (2, "2"),
        (3, "3"),
        (4, "4"),
        (5, "cut"),
        (6, "6"),
    ]
    assert all(file.endswith("week.parts") for (file,) in values(records_df, "file"))


def test_compaction_merges_adjacent_small_partitions_and_skips_large_ones(
    spark, warehouse
):
    table = warehouse.table(PARTITIONED_SPEC)
    for row_count in (3, 4, 5000, 2, 2):
        keys_df = spark.range(row_count, numPartitions=1)
        table.append(keys_df.selectExpr("id AS key", "md5(string(id)) AS text"))
    rows_before = values(table.read().drop("part"))
    large_partition_path = table.partitions()[3].path
    for _ in range(2):
        compact(table, ["key"], target_bytes=50_000)
        assert list(table.partitions()) == [2, 3, 5] and table.last_write() == 6
    assert table.partitions()[3].path == large_partition_path
    assert [row[:2] for row in read_and_verify_rows(table)] == rows_before


def test_compaction_is_not_published_if_it_would_lose_rows(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(PARTITIONED_SPEC)
    original_as_one = compaction._as_one
    table.replace(make_df(spark, SCHEMA, ROWS))
    monkeypatch.setattr(
        compaction, "_as_one", lambda *args: original_as_one(*args).filter("key > 1")
    )
    with pytest.raises(RuntimeError, match="would change"):
        compact(table, ["key"])
    assert read_and_verify_rows(table) == ROWS


def test_local_default_root_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="local to one machine"):
        Warehouse(spark, "sales")
