"""Tests for table reads, scratch storage and versioned output commits."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize, scratch_scope, shared_folder
from tablewright.sources.tables import (
    SchemaError,
    load_table,
    require_schema,
    stream_table,
)
from tests.helpers import executed_plan, to_sorted_rows, table, values


@pytest.mark.parametrize("read", [load_table, stream_table])
def test_schema_error_reports_both_missing_and_mistyped_columns(spark, tmp_path, read):
    table(spark, "movieid int, title string").write.parquet(
        str(tmp_path / "movies.parquet")
    )
    with pytest.raises(
        SchemaError, match="movieid is int, expected bigint; genres is missing"
    ):
        read(spark, str(tmp_path), "movies")


def test_require_schema_is_case_insensitive_and_keeps_extra_columns(spark):
    validated_df = require_schema(
        table(spark, "Extra int, CITY string"), "city string", "homes"
    )
    assert validated_df.columns == ["Extra", "city"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    with scratch_scope():
        outer_dir = get_data_dir(materialize(spark.range(1)))
        with scratch_scope():
            inner_dir = get_data_dir(materialize(spark.range(1)))
        assert outer_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert outer_dir.exists() and not inner_dir.exists()
    assert not outer_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_transaction_rolls_back_without_orphan_files(spark, output_dir):
    with OutputFolder(spark, output_dir).edition() as txn:
        txn.write("numbers", values(spark, "int", 1))
        txn.note(step=1)
    with pytest.raises(KeyboardInterrupt), OutputFolder(
        spark, output_dir
    ).edition() as txn:
        txn.write("numbers", values(spark, "int", 2))
        txn.note(step=2)
        assert to_sorted_rows(OutputFolder(spark, output_dir).read("numbers")) == [(1,)]
        raise KeyboardInterrupt
    output = OutputFolder(spark, output_dir)
    assert (to_sorted_rows(output.read("numbers")), output.notes) == (
        [(1,)],
        {"step": 1},
    )
    assert output.unused_folders() == []


def test_commit_retains_previous_version(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("not the library's")
    output = OutputFolder(spark, str(tmp_path))
    with output.edition() as txn:
        previous_df = txn.write("numbers", values(spark, "int", 1))
    with output.edition() as txn:
        txn.write("numbers", values(spark, "int", 2))
    assert (to_sorted_rows(previous_df), to_sorted_rows(output.read("numbers"))) == (
        [(1,)],
        [(2,)],
    )
    assert (tmp_path / "mine.txt").exists()
    (superseded_dir,) = output.unused_folders()
    assert to_sorted_rows(spark.read.parquet(superseded_dir)) == [(1,)]


def test_latest_version_is_found_after_each_commit(spark, output_dir):
    for version in range(1, 20):
        with OutputFolder(spark, output_dir).edition() as txn:
            assert txn.number == version


def test_commit_from_stale_snapshot_is_rejected(spark, output_dir):
    first_writer = OutputFolder(spark, output_dir)
    stale_writer = OutputFolder(spark, output_dir)
    with first_writer.edition() as txn:
        txn.note(writer=1)
    with pytest.raises(FileExistsError), stale_writer.edition() as txn:
        txn.note(writer=2)
    assert OutputFolder(spark, output_dir).notes == {"writer": 1}


@pytest.mark.parametrize(("order_by", "winner"), [((), 1), (["version"], 8)])
def test_small_upserts_do_not_rewrite_large_part(spark, output_dir, order_by, winner):
    output = OutputFolder(spark, output_dir)
    with output.edition() as txn:
        txn.write("rows", spark.range(50_000).selectExpr("id", "0 AS version"))
    (large_part,) = output.tables["rows"]["parts"]
    for version in range(8, 0, -1):
        with output.edition() as txn:
            updates_df = table(
                spark, "id bigint, version int", (0, version), (-version, version)
            )
            txn.upsert("rows", updates_df, ["id"], order_by)
    parts = output.tables["rows"]["parts"]
    assert parts[0] == large_part and len(parts) <= 3
    assert output.read("rows").count() == 50_008
    assert to_sorted_rows(output.read("rows").filter("id = 0")) == [(0, winner)]


def test_append_rejects_schema_mismatch(spark, output_dir):
    with OutputFolder(spark, output_dir).edition() as txn:
        txn.write("rows", values(spark, "int", 1))
        with pytest.raises(ValueError, match="x:int"):
            txn.append("rows", values(spark, "string", "a"))


def test_read_returns_latest_rows_with_one_anti_join_per_older_part(spark, output_dir):
    sizes = [64_000, 16_000, 4_000, 500]
    with OutputFolder(spark, output_dir).edition() as txn:
        for version, size in enumerate(sizes):
            txn.upsert(
                "rows", spark.range(size).selectExpr("id", f"{version} AS v"), ["id"]
            )
    assert executed_plan(txn.read("rows")).count("LeftAnti") == 3
    counts = to_sorted_rows(txn.read("rows").groupBy("v").count())
    assert counts == [(0, 48_000), (1, 12_000), (2, 3_500), (3, 500)]


def test_cleanup_removes_only_superseded_dirs_from_current_run(
    spark, output_dir, tmp_path
):
    with OutputFolder(spark, output_dir).edition() as txn:
        previous_run_df = txn.write("rows", table(spark, "id int, batch int", (0, -1)))
    output = OutputFolder(spark, output_dir)
    for batch in range(50):
        with output.edition() as txn:
            txn.upsert(
                "rows", table(spark, "id int, batch int", (batch % 3, batch)), ["id"]
            )
        assert len(list(Path(output_dir, "rows").iterdir())) <= 4
    assert to_sorted_rows(previous_run_df) == [(0, -1)]
    output.export("rows", export_path := str(tmp_path / "plain"))
    assert to_sorted_rows(spark.read.parquet(export_path)) == [
        (0, 48),
        (1, 49),
        (2, 47),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        output.export("rows", export_path)
