"""Tests for input readers, versioned tables, the catalog and the checkpoint directory."""

import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyfold.results import create_df_from_rows
from tallyfold.sources import tables
from tallyfold.sources.catalog import rebuild_table
from tallyfold.sources.inputs import read_input, stream_input
from tallyfold.sources.labelled_csv import read_labelled_csv
from tallyfold.sources.tables import Table
from tallyfold.workspace import get_checkpoint_dir, stage
from tests.support import assert_same_rows, to_sorted_tuples, write_input

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df_from_rows(spark, values, SCHEMA)


def test_ignores_padding_and_case_in_column_names(spark, small_dir, tmp_path):
    sales_df = read_input(spark, small_dir, "housing")
    renamed = sales_df.withColumnsRenamed(
        {"unique_id": "Unique_ID ", "parcel_id": " parcel_id"}
    ).toArrow()
    imported_df = read_input(
        spark, write_input(tmp_path, "housing", renamed), "housing"
    )
    assert imported_df.schema == sales_df.schema
    assert_same_rows(imported_df, sales_df)


@pytest.mark.parametrize("read", [read_input, stream_input])
def test_missing_column_raises_error(spark, small_dir, tmp_path, read):
    incomplete_table = (
        read_input(spark, small_dir, "covid_deaths").drop("new_deaths").toArrow()
    )
    with pytest.raises(ValueError, match="new_deaths"):
        read(
            spark,
            write_input(tmp_path, "covid_deaths", incomplete_table),
            "covid_deaths",
        )


def test_replace_preserves_earlier_snapshots_and_unrelated_files(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = Table(spark, tmp_path)
    before_df = table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)))
    assert (
        to_sorted_tuples(before_df),
        to_sorted_tuples(Table(spark, tmp_path).read()),
    ) == ([("a", 1)], [("b", 2)])
    assert len(table.superseded()) == 1 and (tmp_path / "notes.txt").exists()


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, tmp_path / "new", SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "new").read()


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = Table(spark, tmp_path, SCHEMA, ["key"])
    table.replace(rows(("0", 1)))
    failing_col = F.when(F.col("id") < 7, 5).otherwise(F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            spark.range(0, 8, 1, 8).select(
                F.col("id").cast("string").alias("key"), failing_col.alias("value")
            )
        )
    assert to_sorted_tuples(table.read()) == [("0", 1)]
    table.upsert(rows(("1", 2)))
    assert to_sorted_tuples(table.read()) == [("0", 1), ("1", 2)]


def test_labelled_write_is_idempotent(spark, rows, tmp_path):
    for label in ("first", "second", "first"):
        Table(spark, tmp_path).append(rows((label, 1)), label)
    assert to_sorted_tuples(Table(spark, tmp_path).read()) == [
        ("first", 1),
        ("second", 1),
    ]


@pytest.mark.parametrize("bucket_by", [[], ["key"]])
def test_upserts_and_deletes_match_reference_across_compaction(
    spark, rows, tmp_path, bucket_by
):
    table, expected, keys = (
        Table(spark, tmp_path, SCHEMA, ["key"], bucket_by),
        {},
        ["a", None, "b", "", "c"],
    )
    for batch_id in range(19):
        changes, deleted_key = {
            keys[batch_id % 5]: batch_id,
            keys[(batch_id + 1) % 5]: None,
        }, keys[(batch_id + 3) % 5]
        table.upsert(
            rows(*changes.items()), f"batch{batch_id}", removed=rows((deleted_key, 0))
        )
        expected = {
            key: value
            for key, value in {**expected, **changes}.items()
            if key != deleted_key
        }
        assert_same_rows(Table(spark, tmp_path).read(), rows(*expected.items()))
    assert table.superseded()


def test_appends_are_idempotent_across_compaction(spark, rows, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    for batch_id in [*range(18), 0, 16]:
        table.append(rows(("a", batch_id)), f"batch{batch_id}")
    assert (
        to_sorted_tuples(table.read()) == [("a", batch_id) for batch_id in range(18)]
        and len(table.superseded()) == 17
    )


def test_superseded_versions_are_not_checked_or_required(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLD_COUNT", 2)
    table = Table(spark, tmp_path / "all", SCHEMA)
    calls = []
    original_is_complete = tables.is_complete
    for batch_id in range(5):
        table.append(rows(("a", batch_id)), f"batch{batch_id}")
    monkeypatch.setattr(
        tables,
        "is_complete",
        lambda *args: calls.append(args) or original_is_complete(*args),
    )
    assert table.read().count() == 5 and len(calls) == 1

    ignore_superseded = shutil.ignore_patterns(
        *(Path(version_dir).name for version_dir in table.superseded())
    )
    vacuumed_table = Table(
        spark,
        shutil.copytree(
            tmp_path / "all", tmp_path / "retained", ignore=ignore_superseded
        ),
    )
    vacuumed_table.append(rows(("a", 0)), "batch0")
    assert vacuumed_table.read().count() == 5


def test_upserts_into_table_written_without_keys(spark, rows, tmp_path):
    Table(spark, tmp_path).replace(rows(("a", 1), ("b", 2)))
    Table(spark, tmp_path, keys=["key"]).upsert(rows(("a", 3)))
    assert to_sorted_tuples(Table(spark, tmp_path).read()) == [("a", 3), ("b", 2)]


def test_single_key_lookup_prunes_to_one_bucket_per_version(spark, rows, tmp_path):
    table = Table(spark, tmp_path, SCHEMA, ["key"], bucket_by=["key"])
    table.replace(rows(*((str(i), 0) for i in range(50))))
    table.upsert(rows(("7", 1), (None, 2), *((str(i), 3) for i in range(20, 40))))
    for key, value in (("7", 1), ("8", 0), (None, 2)):
        matched_df = table.matching(rows((key, 9)))
        plan = spark._jvm.PythonSQLUtils.explainString(
            matched_df._jdf.queryExecution(), "formatted"
        )
        assert (
            len(re.findall(r"PartitionFilters: .*key_bucket#\d+ = \d", plan))
            == plan.count("ReadSchema")
            == 3
        )
        assert to_sorted_tuples(matched_df) == [(key, value)]


def test_rebuild_table_applies_schema_and_overwrites_rows(spark, rows, tmp_path):
    for value in (1, 2):
        rebuilt_df = rebuild_table(
            rows(("a", value)),
            "rebuilt",
            "key string, value decimal(18,0)",
            str(tmp_path),
        )
    assert rebuilt_df.dtypes == [("key", "string"), ("value", "decimal(18,0)")]
    assert to_sorted_tuples(spark.sql("SELECT * FROM rebuilt")) == [("a", 2)]


def test_rebuild_table_does_not_drop_managed_table(spark, rows, tmp_path):
    rows(("a", 1)).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="precious"):
        rebuild_table(rows(), "precious", SCHEMA, str(tmp_path))
    assert spark.table("precious").count() == 1


def test_stage_writes_to_checkpoint_dir(spark, rows):
    (file,) = stage(rows(("a", 1))).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_invalid_csv_records_are_flagged_and_preserve_raw_text(spark, tmp_path):
    # Synthetic test data with deliberately malformed records.
    errors_by_line = {
        "1,0.5,-1e-3,g": None,
        '2,0,0,"a,""b"""': None,
        "3,0.5,g": "malformed_record",
        "4,1,2,3,g": "malformed_record",
        "x,1,2,g": "malformed_record",
        "5,,2,g": "bad_features",
        "6,NaN,2,g": "bad_features",
        "7,1,2,": "no_label",
    }
    (tmp_path / "records.csv").write_text("\n".join(errors_by_line))
    assert (
        dict(
            to_sorted_tuples(
                read_labelled_csv(spark, str(tmp_path), 2).select("raw", "fault")
            )
        )
        == errors_by_line
    )
