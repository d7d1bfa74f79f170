"""Tests for streaming jobs with late data, replayed batches and varying micro-batch boundaries."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from tests import shops
from tests.support import rows
from tillsight import schemas
from tillsight.operators.features import POINT
from tillsight.operators.relational import create_local_df
from tillsight.streaming import alerts, ingest, totals


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(offset)


def process_messages(job, *messages):
    """Write (customer, sale day, received day) messages to a single inbox file and run the job."""
    inbox = Path(job.inbox.create().path)
    feed = [
        (
            message_id,
            day(received_day),
            *shops.line(customer, when=None if sale_day is None else day(sale_day)),
        )
        for message_id, (customer, sale_day, received_day) in enumerate(messages)
    ]
    shops.write_table(
        inbox / f"{len(list(inbox.iterdir()))}.parquet", feed, schemas.FEED
    )
    return job.catch_up()


def test_alerts_fire_on_event_time_and_are_corrected_by_late_data(folder):
    job = alerts.InactivityAlerts(folder / "inbox", folder / "output")
    process_messages(job, ("1", 0, 0), ("2", 76, 76))
    assert rows(job.result()) == []
    process_messages(job, ("2", 77, 77))
    assert rows(job.result()) == [(1, day(0), day(76), None)]
    process_messages(job, ("1", 100, 100))
    assert rows(job.result()) == [(1, day(0), day(76), day(100))]
    process_messages(job, ("1", 76, 101), ("2", -1, 101))
    assert rows(job.result()) == [(2, day(-1), day(75), day(76))]


def test_lateness_depends_only_on_per_row_timestamps(folder):
    job = totals.DailyCountryRevenue(folder / "inbox", folder / "output")
    process_messages(job, ("1", 0, 0), ("1", 400, 0))
    process_messages(job, ("2", 0, 1), ("3", None, 1))
    process_messages(job, ("1", 0, 3), ("3", 0, 3), ("4", 0, 3.01), ("1", 20, 20))
    process_messages(job, ("1", 20, 21))
    assert sorted(row[:1] + row[2:] for row in rows(job.result())) == [
        (day(0).date(), 3, 3, 15),
        (day(20).date(), 1, 1, 5),
        (day(400).date(), 1, 1, 5),
    ]
    assert sorted(rows(job.late_rows().select("customer_id"))) == [("3",), ("4",)]
    process_messages(job, ("5", 0, 0))
    assert min(row[:1] + row[2:] for row in rows(job.result())) == (
        day(0).date(),
        4,
        4,
        20,
    )


def test_state_is_kept_only_for_watch_list_customers(spark, folder):
    job = totals.WinbackReturns(folder / "inbox", folder / "output")
    job.watch_list.replace(
        create_local_df(spark, [(1, Decimal(9), day(0))], job.watch_list.schema)
    )
    (query,) = process_messages(
        job, *((str(customer), 1, 1) for customer in range(200))
    )
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 2]
    assert rows(job.result()) == [(1, day(1), 1, 5, 9)]


def test_csv_is_ingested_exactly_once_after_crash_before_commit(folder):
    class CrashingCsvIngest(ingest.CsvIngest):
        def store(self, batch, name):
            super().store(batch, name)
            raise InterruptedError("stopped before the commit")

    for customer in (1, 2):
        file = Path((folder / "in").create().path, f"[{customer}] 5%.csv")
        file.write_text(f"{shops.HEADER}\n1,A,x,1,,1,{customer},Home")
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            CrashingCsvIngest(folder / "in", folder / "output").catch_up()
        job = ingest.CsvIngest(folder / "in", folder / "output")
        job.catch_up()
    assert sorted(rows(job.result().select("file_name", "customer_id"))) == [
        ("[1] 5%.csv", 1),
        ("[2] 5%.csv", 2),
    ]


def test_unparseable_messages_are_quarantined_without_stopping_query(spark, folder):
    job = ingest.CleanLines(folder / "inbox", folder / "output")
    process_messages(job, ("1", 0, 0), ("GUEST", 0, 0))
    (query,) = job.start(interval="100 milliseconds")
    query.processAllAvailable()
    assert (
        query.isActive
        and spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
    query.stop()
    assert (
        rows(job.unreadable.read().select("customer_id")) == [("GUEST",)]
        and job.result().count() == 1
    )
