"""Tests that tables, exports and the database tolerate failed writes and round-trip data without loss."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests import shops
from tests.support import assert_same_rows, rows
from tillsight.operators.relational import create_local_df
from tillsight.sources import scratch
from tillsight.sources.published import CsvExport, PublishedTable
from tillsight.sources.tables import MonthlyTable, Table, UpsertTable
from tillsight.sources.warehouse import read_scored_csv


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder / "t [1]", "id bigint").replace(spark.range(3))
    for write in (table.replace, lambda df: table.append(df, "march")):
        with pytest.raises(PySparkException):
            write(make_failing_df(spark))
        assert table.count() == 3 and not table.has("march")
    assert table.append(spark.range(2), "march") and not table.append(
        spark.range(2), "march"
    )
    assert table.count() == 5


def test_files_without_success_marker_are_ignored(spark, folder):
    table = Table(folder, "id bigint").replace(spark.range(3))
    Path(table.last_write().folder.path, "_SUCCESS").unlink()
    assert not table.exists() and table.count() == 0
    with pytest.raises(FileNotFoundError, match="Nothing complete"):
        table.read()


def test_load_once_writes_only_when_table_is_empty(spark, folder):
    table = Table(folder, "id bigint").create()
    assert table.read().dtypes == [("id", "bigint")]
    assert [table.load_once(spark.range(count)) for count in (0, 4, 9)] == [
        True,
        True,
        False,
    ]
    assert table.count() == 4


def test_schema_mismatch_is_rejected(spark, folder):
    with pytest.raises(ValueError, match="id string"):
        Table(folder, "id string").replace(spark.range(1))


def test_published_table_is_overwritten_in_place(spark, folder):
    first_version = (
        CsvExport(folder / "export").replace(spark.range(0, 8, 1, 4)).version()
    )
    republished = CsvExport(folder / "export").replace(spark.range(1), "rfm-2")
    assert rows(
        spark.read.csv(republished.folder.path, header=True, recursiveFileLookup=True)
    ) == [("0",)]
    assert republished.version() != first_version and republished.origin() == "rfm-2"


def test_partially_written_published_table_is_treated_as_missing(spark, folder):
    table = PublishedTable(folder / "t [1]", "id bigint").replace(spark.range(3))
    assert table.count() == 3
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert not table.exists() and table.count() == 0


def test_folder_with_unrelated_files_is_not_overwritten(spark, folder, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError, match="notes.txt"):
        PublishedTable(folder).replace(spark.range(1))
    assert [child.name for child in folder.children()] == ["notes.txt"]


def test_compaction_limits_folder_count_and_skips_first_write(spark, folder):
    table = Table(folder, "id bigint", ("parity", "id % 2"))
    table.compact_after = 3
    for batch_id in range(12):
        table.compact()
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}")
        assert len(folder.children()) <= 4
    table.compact()
    assert sorted(rows(table.read_except("batch-0"))) == [
        (batch_id,) for batch_id in range(1, 12)
    ]
    assert table.has("batch-11") and table.read(["0"]).count() == 6


def test_replace_deletes_only_writes_from_current_run(spark, folder, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    previous_folder = (
        Table(folder, "id bigint").replace(spark.range(1)).last_write().folder
    )
    table = Table(folder, "id bigint").replace(spark.range(2)).replace(spark.range(3))
    assert table.count() == 3 and table.obsolete_folders() == [previous_folder.path]
    assert [child.name for child in folder.children()] == [
        previous_folder.name,
        "000003-all-rows",
        "notes.txt",
    ]


def test_upserts_keep_latest_row_per_key_after_compaction(spark, folder):
    schema = "name string, value int"
    table = UpsertTable(folder, schema, ["name"], compact_after=2)
    for step in range(6):
        table.upsert(
            create_local_df(spark, [(None, step), (f"key {step % 4}", step)], schema),
            f"step-{step}",
        )
    assert dict(rows(table.read())) == {
        None: 5,
        "key 0": 4,
        "key 1": 5,
        "key 2": 2,
        "key 3": 3,
    }
    assert table.has("step-5") and len(folder.children()) <= 2


def test_upsert_source_can_read_from_target_table(spark, folder):
    table = UpsertTable(folder, "id bigint, visits int", ["id"], compact_after=1)
    table.upsert(spark.range(1).selectExpr("id", "0 AS visits"))
    for _ in range(3):
        table.upsert(table.read().selectExpr("id", "visits + 1 AS visits"))
    assert rows(table.read()) == [(0, 3)]


def test_replace_months_preserves_other_partitions(spark, folder):
    schema, (may, june) = "month date, value int", (date(2024, 5, 1), date(2024, 6, 1))
    table = MonthlyTable(folder, schema).replace_months(
        create_local_df(spark, [(may, 1), (june, 2), (june, 3)], schema)
    )
    table.replace_months(create_local_df(spark, [(june, 9)], schema))
    assert sorted(rows(table.read())) == [(may, 1), (june, 9)] and table.months() == [
        "2024-05-01",
        "2024-06-01",
    ]


def test_csv_export_round_trips_without_loss(spark, folder):
    texts = [
        *shops.COUNTRIES,
        " ",
        '"',
        '""',
        "a\r\nb",
        "ends\r",
        "\\",
        '\\"',
        "#x",
        "\t",
        "id",
        "NA",
    ]
    records = [(2**63 - 1 - i, text) for i, text in enumerate(texts)]
    schema = "id bigint, text string"
    export = CsvExport(folder / "new" / "place", schema).replace(
        create_local_df(spark, records, schema)
    )
    assert_same_rows(rows(export.read()), records)
    assert {
        file.read_text().partition("\n")[0] for file in Path(folder.path).rglob("*.csv")
    } == {"id,text"}


def test_missing_export_raises_clear_error(folder):
    with pytest.raises(FileNotFoundError, match="Run the job"):
        read_scored_csv(folder / "nowhere")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def java_with_summer_time(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Europe/Berlin"))
    yield
    timezone_class.setDefault(original_timezone)
