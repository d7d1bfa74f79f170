"""Re-engagement alerts for inactive customers.

Event-time timeouts require a watermark, which would drop the late-arriving lines needed to retract an
alert. State is therefore kept in a table, with one row per customer holding their activity sessions.
Sessions are separated by more than the inactivity threshold, so row size is bounded by elapsed time
regardless of purchase frequency.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import timestamp_literal
from tillsight.operators import cleaning, rfm
from tillsight.operators.relational import semi_join_customers
from tillsight.sources.files import Folder
from tillsight.sources.scratch import checkpoint
from tillsight.sources.tables import UpsertTable
from tillsight.streaming.job import StreamJob

# Inactivity threshold: days without a purchase after which a re-engagement alert fires.
TRIGGER_DAYS = 76

_SESSIONS_TYPE = (
    "array<struct<first_purchase_date:timestamp_ntz,last_purchase_date:timestamp_ntz>>"
)


class InactivityAlerts(StreamJob):
    """Sessionizes each customer's purchases and raises an alert for every expired session.

    All but the last session have expired. The last expires once event time passes its inactivity threshold.
    Event time is the latest purchase timestamp across all customers, never the wall clock.
    """

    def __init__(self, inbox: Folder, output: Folder, trigger_days: int = TRIGGER_DAYS):
        super().__init__(inbox, output)
        self.trigger_days = trigger_days
        self.trigger = f"INTERVAL {trigger_days} DAYS"
        schema = f"customer_id bigint, spells {_SESSIONS_TYPE}, last_seen timestamp_ntz, alerted boolean"
        self.table = UpsertTable(output / "activity", schema, ["customer_id"])

    def stream(self) -> DataFrame:
        return cleaning.purchase_lines(self.feed()).select(
            "customer_id", "invoice_date"
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        intervals_df = checkpoint(
            rfm.purchase_bounds_by_period(batch_df, self.trigger_days)
        )
        interval_count, batch_max_ts = intervals_df.selectExpr(
            "count(*)", "max(last_purchase_date)"
        ).first()
        if not interval_count:
            return
        # Resolve the latest row only for customers in this batch and those who just crossed the inactivity threshold.
        versions_df = self.table.versions()
        prev_max_ts = rfm.get_max_timestamp(versions_df, "last_seen") or batch_max_ts
        is_due, was_due = (
            f"last_seen + {self.trigger} < {timestamp_literal(ts)}"
            for ts in (max(batch_max_ts, prev_max_ts), prev_max_ts)
        )
        newly_due_df = versions_df.filter(f"{is_due} AND NOT {was_due}").select(
            "customer_id"
        )
        affected_ids_df = intervals_df.select("customer_id").union(newly_due_df)
        affected_df = semi_join_customers(
            self.table.read_or_empty(),
            affected_ids_df,
            interval_count + newly_due_df.count(),
        )
        sessions_df = self._spells(
            affected_df.selectExpr("customer_id", "inline(spells)").union(intervals_df)
        )
        self.table.upsert(
            sessions_df.selectExpr("*", f"{is_due} AS alerted"), batch_name
        )

    def _spells(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each customer's purchase intervals into sessions, splitting on gaps longer than the threshold."""
        window_spec = (
            "PARTITION BY customer_id ORDER BY first_purchase_date, last_purchase_date"
        )
        prev_max_end = f"max(last_purchase_date) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            intervals_df.selectExpr(
                "*",
                f"first_purchase_date > {prev_max_end} + {self.trigger} AS after_silence",
            )
            .selectExpr("*", f"count_if(after_silence) OVER ({window_spec}) AS spell")
            .groupBy("customer_id", "spell")
            .agg(
                F.expr("min(first_purchase_date) AS first_purchase_date"),
                F.expr("max(last_purchase_date) AS last_purchase_date"),
            )
            .groupBy("customer_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(first_purchase_date, last_purchase_date))) AS spells"
                ),
                F.expr("max(last_purchase_date) AS last_seen"),
            )
        )

    def result(self) -> DataFrame:
        """Return all unretracted alerts, each with the time of the customer's next purchase, if any."""
        return (
            self.table.read_or_empty()
            .selectExpr("*", "posexplode(spells) AS (position, spell)")
            .filter("alerted OR position + 1 < size(spells)")
            .selectExpr(
                "customer_id",
                "spell.last_purchase_date",
                f"spell.last_purchase_date + {self.trigger} AS alert_at",
                "get(spells, position + 1).first_purchase_date AS returned_at",
            )
        )
