"""Tests for invoice CSV ingestion against a character-by-character reference parser."""

import gzip
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests import brute_force as brute
from tests import shops
from tests.support import assert_same_rows, rows, sql_rows
from tillsight import schemas
from tillsight.operators import cleaning, rfm
from tillsight.operators.relational import create_local_df
from tillsight.plans import stages
from tillsight.sources import invoice_csv, replay
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.warehouse import Warehouse

# Synthetic invoice lines, one for each case in which cleaning drops or keeps a line.
DIRTY_FILE = """\
Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A1,"café mug, 7"" tall",2,2011-01-01 10:00:00,5.00,1.0,Spain
1001,A1,"café mug, 7"" tall",2,2011-01-01 10:00:00,5.00,1.0,Spain
1001,A1,repeat but for the description,2,1/1/2011 10:00,5.00,1,Spain
1001,B2,second line of one invoice,1,2011-01-01 10:00:00,2.50,1.0,Spain
1002,A1,26 hours before the anchor,4,2011-03-08 23:00:00,5.00,1.0,France
1003,A1,the anchor,1,2011-03-10 01:00:00,5.00,2.0,Italy
1003,P0,kept with price 0.00,1,2011-03-10 01:00:00,0.001,2.0,Italy
c1004,B2,,3,2011-02-01 12:00:00,2.50,3.0,
C1005,A1,cancelled and later than the anchor,1,2011-04-01 09:00:00,5.00,1.0,Spain
1006,A1,return,-1,2011-01-05 09:00:00,5.00,1.0,Spain
1007,A1,zero quantity,0,2011-01-05 09:00:00,5.00,4.0,Spain
1008,A1,zero price,1,2011-01-05 09:00:00,0,4.0,Spain
1010,A1,guest,1,2011-01-05 09:00:00,5.00,,Spain
1011,,no stock code,1,2011-01-05 09:00:00,5.00,4.0,Spain
,A1,no invoice,1,2011-01-05 09:00:00,5.00,4.0,Spain"""


@pytest.fixture(scope="module")
def records(shop):
    return brute.classify_archive(sql_rows("FROM csv_records", shop))


def test_quarantine_preserves_raw_rejected_records(spark, folder, caplog):
    archive = shops.make_edge_case_tables()["csv_records"]
    csv_dir = replay.restore_csv_files(
        create_local_df(spark, archive, schemas.CSV_ARCHIVE), folder / "in", 7_000
    )
    warehouse = Warehouse(spark, (folder / "out").path)
    with pytest.raises(ValueError, match="blank_header.csv, open_quote.csv, seven.csv"):
        stages.load_raw(csv_dir, warehouse)
    assert not warehouse.folder.exists()
    stages.load_raw(csv_dir, warehouse, quarantine=True)
    rejected = [
        (name, outcome if accepted else "refused", record)
        for name, accepted, outcome, record, _ in brute.classify_archive(archive)
        if outcome == "malformed" or not accepted
    ]
    assert_same_rows(rows(warehouse.landing.quarantine()), rejected)
    assert f"3 refused files and {len(rejected)} records" in caplog.text


def test_malformed_input_raises_only_in_strict_mode(folder, tmp_path, caplog):
    (tmp_path / "seven.csv").write_text("a,b,c,d,e,f,g\n1,A,x,1,,1,7\n")
    (tmp_path / "short.csv").write_text(
        f'{shops.HEADER}\n1,A\n1,A,"12" ruler,1,,1,7,Home\n'
    )
    with pytest.raises(ValueError, match="8 columns include seven.csv"):
        invoice_csv.ingest_csv(folder)
    with pytest.raises(PySparkException, match="Malformed record in short.csv"):
        invoice_csv.ingest_csv(folder / "short.csv").collect()
    assert rows(invoice_csv.ingest_csv(folder, strict=False).select("description")) == [
        ("12 ruler",)
    ]
    assert "seven.csv" in caplog.text


def test_header_validation_does_not_read_entire_file(folder, tmp_path):
    # The gzip file is deliberately truncated, so a full read would fail.
    lines = "a,b\n" + "".join(
        f"{invoice_no},A,x,1,,1,1,Home\n" for invoice_no in range(200_000)
    )
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(lines.encode())[:-1000])
    with pytest.raises(ValueError, match="8 columns include cut.csv.gz"):
        invoice_csv.read_records(folder, strict=True)


def test_valid_files_are_parsed_in_one_scan_without_shuffle_or_join(
    configure, folder, tmp_path, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    (tmp_path / "sales.csv").write_text(DIRTY_FILE, "latin-1")
    invoice_csv.read_records(folder).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Join" not in plan


field = st.text('a ,"\\é', max_size=5)


@settings(max_examples=6, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(st.tuples(field, field, field), min_size=150, max_size=200, unique=True)
)
def test_parser_matches_reference_for_arbitrary_quotes_and_commas(spark, field_values):
    lines = [shops.HEADER, *(f"{a},A,{b},1,,1,1,{c}" for a, b, c in field_values)]
    archive = [("fuzz.csv", i, text.encode("latin-1")) for i, text in enumerate(lines)]
    csv_dir = replay.restore_csv_files(
        create_local_df(spark, archive, schemas.CSV_ARCHIVE),
        create_scratch_folder(spark) / "in",
    )
    valid_rows = [values for *_, values in brute.classify_archive(archive) if values]
    assert_same_rows(rows(invoice_csv.ingest_csv(csv_dir, strict=False)), valid_rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_file_produces_expected_customer_rfm(folder, tmp_path, line_end):
    (tmp_path / "sales [2011] +1.csv").write_bytes(
        DIRTY_FILE.replace("\n", line_end).encode("latin-1")
    )
    source = folder / "sales [2011] +1.csv"
    assert set(rows(invoice_csv.read_records(source).select("file_name"))) == {
        (source.name,)
    }
    clean_df = cleaning.clean_transactions(invoice_csv.ingest_csv(source))
    assert clean_df.count() == 6
    assert sorted(
        rows(
            rfm.rfm_table(clean_df).join(
                rfm.get_latest_country(clean_df), "customer_id"
            )
        )
    ) == [
        (1, 1, 2, Decimal("32.50"), "France"),
        (2, 0, 1, Decimal("5.00"), "Italy"),
        (3, 36, 1, Decimal("7.50"), None),
    ]


def test_multi_split_read_drops_only_the_header(configure, folder, tmp_path):
    (tmp_path / "big.csv").write_text(
        "".join(f"{invoice_no},A,x,1,,1,1,Home\n" for invoice_no in range(3000))
    )
    lines_df = invoice_csv.ingest_csv(folder)
    # Input splits depend on the executor count, so they can change between header validation and parsing.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    invoice_numbers, partition_ids = zip(
        *rows(lines_df.selectExpr("int(invoice_no)", "spark_partition_id()"))
    )
    assert (
        sorted(invoice_numbers) == list(range(1, 3000)) and len(set(partition_ids)) > 10
    )


def test_missing_input_raises_file_not_found(folder):
    for source in (folder, folder / "nowhere"):
        with pytest.raises(FileNotFoundError, match="no invoice files"):
            invoice_csv.read_records(source)
