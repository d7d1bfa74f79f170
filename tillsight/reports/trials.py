"""Win-back A/B tests: random assignment to offer and control arms, and lift measurement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import parsing
from tillsight.functions.calendar import period_index
from tillsight.functions.labels import AT_RISK
from tillsight.operators import ranking, scoring
from tillsight.operators.rfm import purchase_bounds_by_period

ARMS = ("offer", "control")
RESPONSE_DAYS = 30


def split_into_arms(
    scored: DataFrame, label: str = AT_RISK, seed: int = 42
) -> DataFrame:
    """Randomly split a segment in half, stratified by ``m_score``. Randomisation depends only on the ids and seed."""
    members = scoring.filter_segments(scored, label).select(
        "customer_id", "monetary", "m_score"
    )
    sort_keys = {"half": f"xxhash64({seed}, customer_id)"}
    binned = scoring.with_rank_bins(
        members, sort_keys, len(ARMS), ranking.equal_group_end, ["m_score"]
    )
    # Alternate arms by score so the extra customers from odd-sized strata are not all assigned to one arm.
    return binned.selectExpr(
        *members.columns, f"array{ARMS}[(half + m_score) % 2] AS arm"
    )


def trial_members(contacts: DataFrame) -> DataFrame:
    """Return each customer's first valid assignment per campaign, with a parsed id and a normalised arm."""
    row_number_sql = "row_number() OVER (PARTITION BY campaign, customer_id ORDER BY assigned_at, contact_id) AS entry"
    return (
        contacts.withColumns(
            {
                "customer_id": parsing.id_from_text("customer_id"),
                "arm": F.expr("lower(trim(arm))"),
            }
        )
        .filter(
            f"customer_id IS NOT NULL AND assigned_at IS NOT NULL AND arm IN {ARMS}"
        )
        .selectExpr("*", row_number_sql)
        .filter("entry = 1")
        .select("campaign", "customer_id", "arm", "assigned_at")
    )


def trial_outcomes(
    contacts: DataFrame, sales: DataFrame, days: int = RESPONSE_DAYS
) -> DataFrame:
    """Return :func:`trial_members` with a ``returned`` flag for a purchase within ``days`` after assignment.

    A response window spans the end of one period of that length and the start of the next. Only the last
    and first purchases of those periods are needed, so each member matches at most two rows in the join.
    """
    members = trial_members(contacts)
    assignment_period = period_index("assigned_at", days)
    bounds = purchase_bounds_by_period(sales, days).withColumn(
        "period", period_index("first_purchase_date", days)
    )
    in_window = f"last_purchase_date > assigned_at AND first_purchase_date <= assigned_at + INTERVAL {days} DAYS"
    return (
        members.withColumn(
            "period", F.explode(F.array(assignment_period, assignment_period + 1))
        )
        .join(bounds, ["customer_id", "period"], "left")
        .groupBy(*members.columns)
        .agg(F.expr(f"count_if({in_window}) > 0 AS returned"))
    )


def trial_results(outcomes: DataFrame) -> DataFrame:
    """Compute each campaign's return rate per arm, lift and two-proportion z-test statistic."""
    agg_exprs = []
    for arm in ARMS:
        customer_count = f"count_if(arm = '{arm}')"
        returned_count = f"count_if(arm = '{arm}' AND returned)"
        agg_exprs += [
            f"{customer_count} AS {arm}_customers",
            f"{returned_count} AS {arm}_returned",
            f"try_divide({returned_count}, {customer_count}) AS {arm}_rate",
        ]
    variance = "joint * (1 - joint) * (try_divide(1, offer_customers) + try_divide(1, control_customers))"
    return (
        outcomes.groupBy("campaign")
        .agg(*map(F.expr, agg_exprs), F.expr("avg(int(returned)) AS joint"))
        .selectExpr("*", "offer_rate - control_rate AS lift")
        .selectExpr("*", f"try_divide(lift, sqrt({variance})) AS z_score")
        .drop("joint")
    )
