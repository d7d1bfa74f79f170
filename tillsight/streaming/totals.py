"""Running totals per customer, month and day, upserted as they change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.functions.calendar import month_start, timestamp_literal
from tillsight.functions.labels import AT_RISK
from tillsight.operators import cleaning, rfm, scoring
from tillsight.operators.relational import bloom_prefilter
from tillsight.plans.ledger import BY_DAY, LineLedger
from tillsight.schemas import MONEY
from tillsight.sources.files import Folder
from tillsight.sources.scratch import checkpoint
from tillsight.sources.tables import Table, UpsertTable
from tillsight.streaming import facts
from tillsight.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """Base class for streaming aggregations in which each micro-batch upserts only the changed rows."""

    output_mode = "update"
    schema: str
    key: Sequence[str]

    def __init__(self, inbox: Folder, output: Folder):
        super().__init__(inbox, output)
        self.table = UpsertTable(output / "totals", self.schema, self.key)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(batch_df, batch_name)

    def result(self) -> DataFrame:
        return self.table.read_or_empty()


class CustomerTotals(RunningTotals):
    """Aggregate last purchase date, order count and spend per customer. Late data is never dropped."""

    schema = schemas.CUSTOMER_TOTALS
    key = ("customer_id",)

    def stream(self) -> DataFrame:
        return (
            facts.explode_line_facts(
                cleaning.purchase_lines(self.feed()), self.key, ["invoice_no"]
            )
            .dropDuplicates()
            .groupBy(*self.key)
            .agg(
                F.expr("max(invoice_date) AS last_purchase_date"),
                facts.count_facts("invoice_no").alias("frequency"),
                facts.revenue().alias("monetary"),
            )
        )

    def result(self) -> DataFrame:
        return rfm.with_recency(super().result())


class MonthlyRevenue(RunningTotals):
    """Aggregate sales by month. A late-arriving line updates the month of its invoice date."""

    schema = f"month date, active_customers bigint, orders bigint, revenue {MONEY}"
    key = ("month",)

    def stream(self) -> DataFrame:
        lines_df = cleaning.purchase_lines(self.feed()).withColumn(
            "month", month_start("invoice_date")
        )
        return (
            facts.explode_line_facts(lines_df, self.key, ["customer_id", "invoice_no"])
            .dropDuplicates()
            .groupBy(*self.key)
            .agg(
                facts.count_facts("customer_id").alias("active_customers"),
                facts.count_facts("invoice_no").alias("orders"),
                facts.revenue().alias("revenue"),
            )
        )


class DailyCountryRevenue(RunningTotals):
    """Aggregate daily sales per country. Late rows and rows with a null timestamp go to a side table.

    Lateness depends only on a row's event time and arrival time, not on file order or micro-batch
    boundaries. There is no watermark and no streaming state: invoice lines are stored partitioned by day,
    and each micro-batch recomputes the affected days.
    """

    output_mode = "append"
    schema = f"sale_day date, country string, line_count bigint, customers bigint, revenue {MONEY}"
    key = ("sale_day", "country")

    def __init__(self, inbox: Folder, output: Folder, allowed_lateness_hours: int = 72):
        super().__init__(inbox, output)
        self.lines = LineLedger(output / "lines", BY_DAY)
        self.late = Table(output / "late", schemas.FEED)
        self.on_time = (
            f"(received_at <= invoice_date + INTERVAL {allowed_lateness_hours} HOURS)"
        )

    def stream(self) -> DataFrame:
        return self.feed()

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.late.compact()
        self.late.append(batch_df.filter(f"{self.on_time} IS NOT TRUE"), batch_name)
        affected_days = self.lines.merge(
            cleaning.purchase_lines(batch_df.filter(self.on_time)), batch_name
        )
        by_day = self.lines.table.read_or_empty(affected_days).groupBy(
            F.expr("date(invoice_date) AS sale_day"), "country"
        )
        daily_totals_df = by_day.agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            facts.revenue().alias("revenue"),
        )
        super().store(daily_totals_df, batch_name)

    def late_rows(self) -> DataFrame:
        """Return the feed messages that arrived late or had a null timestamp."""
        return self.late.read_or_empty()


class WinbackReturns(RunningTotals):
    """Aggregate orders and revenue after the historical period for customers on a fixed watch list."""

    schema = (
        "customer_id bigint, first_return_at timestamp_ntz, orders bigint, "
        f"recovered_revenue {MONEY}, historical_spend {MONEY}"
    )
    key = ("customer_id",)

    def __init__(self, inbox: Folder, output: Folder):
        super().__init__(inbox, output)
        watch_list_schema = (
            f"customer_id bigint, historical_spend {MONEY}, since timestamp_ntz"
        )
        self.watch_list = Table(output / "watch_list", watch_list_schema)

    def prepare(
        self, history_df: DataFrame, segment: str = AT_RISK
    ) -> "WinbackReturns":
        """Build the watch list from cleaned historical lines using rule-based segments, unless it already exists."""
        if not self.watch_list.exists():
            totals_df = checkpoint(rfm.aggregate_customer_orders(history_df))
            as_of = rfm.get_max_timestamp(totals_df, "last_purchase_date")
            segment_df = scoring.filter_segments(
                scoring.label_by_rules(rfm.compute_rfm_values(totals_df, as_of)),
                segment,
            )
            self.watch_list.replace(
                segment_df.selectExpr(
                    "customer_id",
                    "monetary AS historical_spend",
                    f"{timestamp_literal(as_of)} AS since",
                )
            )
        return self

    def stream(self) -> DataFrame:
        """Prefilter lines by the watch list before any shuffle to keep other customers out of the state store."""
        watch_list_df = self.watch_list.read()
        recent_df = self.feed().filter(
            f"invoice_date > {timestamp_literal(rfm.get_max_timestamp(watch_list_df, 'since'))}"
        )
        lines_df = bloom_prefilter(
            cleaning.purchase_lines(recent_df), watch_list_df.select("customer_id")
        )
        return (
            facts.explode_line_facts(lines_df, self.key, ["invoice_no"])
            .dropDuplicates()
            .groupBy(*self.key)
            .agg(
                F.expr("min(invoice_date) AS first_return_at"),
                facts.count_facts("invoice_no").alias("orders"),
                facts.revenue().alias("recovered_revenue"),
            )
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        # Join after the aggregation, when there is one row per customer, to avoid join key skew.
        # Checkpoint so the whole micro-batch runs and commits its state, even if the join skips some input.
        super().store(
            checkpoint(batch_df).join(self.watch_list.read(), "customer_id"), batch_name
        )
