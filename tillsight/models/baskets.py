"""Market basket analysis: association rules and the item recommendations derived from them.

A basket is the set of distinct items on one customer's invoice, so its size is bounded by the catalogue
size regardless of how many lines the invoice has.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import with_ordinal_rank
from tillsight.operators.relational import join_group_summary, computed
from tillsight.session import ROWS_PER_TASK, partition_count_for_rows
from tillsight.sources.scratch import checkpoint, checkpoint_to_parquet

MIN_BASKETS = 3
OFFERS = 5
ARTICLES_PER_STRIP = 64
DEEPENING = 8


def _frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return items in at least ``min_baskets`` baskets, indexed as ``article`` by ascending support count."""
    support = (
        items.groupBy("stock_code")
        .agg(F.expr("count(*) AS baskets"))
        .filter(f"baskets >= {min_baskets}")
    )
    ranked = with_ordinal_rank(
        checkpoint(support.withColumn("tie", F.monotonically_increasing_id())),
        ["baskets", "tie"],
    )
    return computed(ranked.selectExpr("stock_code", "baskets", "int(rank) AS article"))


def _pair_counts(items: DataFrame, articles: DataFrame) -> DataFrame:
    """Count co-occurrences as ``baskets_together`` for all item indices ``a < b`` that share a basket.

    Item indices are split into ranges (``strip``), and each basket is replicated once per range it overlaps.
    Pairs with the same ``a`` are thus generated and pre-aggregated in one task. Hot ranges are salted across tasks.
    """
    range_id_sql = f"{{}} DIV {ARTICLES_PER_STRIP}".format
    salt_counts = articles.groupBy(F.expr(f"{range_id_sql('article')} AS strip")).agg(
        F.expr(f"ceil(sum(baskets) / {ROWS_PER_TASK}) AS shares")
    )
    basket_slices = (
        join_group_summary(items, articles, ["stock_code"])
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_list(article)) AS held"))
        .selectExpr("*", "posexplode(held) AS (place, a)")
        .filter(
            f"place = 0 OR {range_id_sql('get(held, place - 1)')} < {range_id_sql('a')}"
        )
        .selectExpr(
            "basket",
            f"{range_id_sql('a')} AS strip",
            "slice(held, place + 1, size(held)) AS held",
        )
    )
    num_partitions = partition_count_for_rows(
        items.sparkSession, articles.agg(F.sum("baskets")).first()[0] or 0
    )
    return (
        join_group_summary(basket_slices, salt_counts, ["strip"])
        .selectExpr("pmod(hash(basket), shares) AS share", "held")
        .repartition(num_partitions, F.expr(range_id_sql("held[0]")), "share")
        .selectExpr(
            "held", f"posexplode(slice(held, 1, {ARTICLES_PER_STRIP})) AS (place, a)"
        )
        .filter(f"{range_id_sql('a')} = {range_id_sql('held[0]')}")
        .selectExpr("a", "explode(slice(held, place + 2, size(held))) AS b")
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS baskets_together"))
    )


def association_rules(clean: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Return ``because_of, stock_code, baskets_together, confidence`` for pairs in at least ``min_baskets`` baskets."""
    baskets = clean.groupBy("customer_id", "invoice_no").agg(
        F.expr("collect_set(stock_code) AS codes")
    )
    baskets = checkpoint_to_parquet(
        baskets.selectExpr("monotonically_increasing_id() AS basket", "codes")
    )
    items = baskets.selectExpr("basket", "explode(codes) AS stock_code")
    articles = _frequent_items(items, min_baskets)
    pairs = (
        _pair_counts(items, articles)
        .filter(f"baskets_together >= {min_baskets}")
        .selectExpr("stack(2, a, b, b, a) AS (source, article)", "baskets_together")
    )
    antecedents = articles.selectExpr(
        "article AS source", "stock_code AS because_of", "baskets AS holding"
    )
    rules = join_group_summary(
        join_group_summary(pairs, antecedents, ["source"]), articles, ["article"]
    )
    return rules.selectExpr(
        "because_of",
        "stock_code",
        "baskets_together",
        "baskets_together / holding AS confidence",
    )


def _leading_offers(candidates: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` candidates, excluding purchased items (marked by a null confidence)."""
    window_spec = "PARTITION BY customer_id ORDER BY rule.confidence DESC, stock_code"
    return (
        candidates.groupBy("customer_id", "stock_code")
        .agg(
            F.expr(
                "min_by(struct(because_of, baskets_together, confidence), (-confidence, because_of)) AS rule"
            )
        )
        .filter("rule.confidence IS NOT NULL")
        .selectExpr(
            "customer_id",
            "stock_code",
            f"row_number() OVER ({window_spec}) AS offer_rank",
            "rule.*",
        )
        .filter(f"offer_rank <= {count}")
    )


def _explode_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.selectExpr("customer_id", "explode(codes) AS because_of")


def _top_rule_candidates(
    purchases: DataFrame, ranked_rules: DataFrame, depth: int
) -> DataFrame:
    """Return purchased items and the consequents of their top ``depth`` rules. Rows explode only after the shuffle."""
    consequents = F.expr(
        "collect_list(struct(stock_code, baskets_together, confidence)) AS leads"
    )
    purchased_marker = (
        "struct(because_of AS stock_code, NULL AS baskets_together, NULL AS confidence)"
    )
    repartitioned = purchases.repartition(
        partition_count_for_rows(
            purchases.sparkSession, _explode_purchases(purchases).count() * depth
        ),
        "customer_id",
    )
    top_rules = (
        ranked_rules.filter(f"place <= {depth}").groupBy("because_of").agg(consequents)
    )
    return join_group_summary(
        _explode_purchases(repartitioned), top_rules, ["because_of"], "left"
    ).selectExpr(
        "customer_id",
        "because_of",
        f"inline(concat(array({purchased_marker}), coalesce(leads, array())))",
    )


def recommend_items(
    clean: DataFrame, customers: DataFrame, rules: DataFrame, count: int = OFFERS
) -> DataFrame:
    """Recommend up to ``count`` unpurchased items to each of ``customers``, ranked by rule confidence.

    The top rules for each purchased item are evaluated first, and the offer at rank ``count`` sets a threshold.
    The search deepens only for purchases whose next rule meets that threshold, until none remain.
    """
    rank_expr = "row_number() OVER (PARTITION BY because_of ORDER BY confidence DESC, stock_code) AS place"
    ranked_rules = checkpoint_to_parquet(rules.selectExpr("*", rank_expr))
    purchases = clean.groupBy("customer_id").agg(
        F.expr("collect_set(stock_code) AS codes")
    )
    purchases = checkpoint_to_parquet(
        purchases.join(customers, "customer_id", "left_semi")
    )
    sort_key = "struct(-confidence AS doubt, stock_code)"
    meets_threshold = f"bar IS NULL OR {sort_key} <= bar"
    pending = _explode_purchases(purchases)
    depth = max(3 * count, 1)
    final_offers = []
    candidates = _top_rule_candidates(purchases, ranked_rules, depth)
    while True:
        offers = checkpoint_to_parquet(_leading_offers(candidates, count))
        thresholds = offers.filter(f"offer_rank = {count}").selectExpr(
            "customer_id", f"{sort_key} AS bar"
        )
        with_threshold = pending.drop("bar").join(thresholds, "customer_id", "left")
        expandable = join_group_summary(
            with_threshold, ranked_rules.filter(f"place = {depth + 1}"), ["because_of"]
        ).filter(meets_threshold)
        pending = checkpoint_to_parquet(expandable.select(*with_threshold.columns))
        if pending.isEmpty():
            return reduce(DataFrame.union, final_offers, offers)
        final_offers.append(offers.join(pending, "customer_id", "left_anti"))
        next_candidates = pending.join(
            ranked_rules.filter(f"place > {depth} AND place <= {depth * DEEPENING}"),
            "because_of",
        )
        purchased_items = purchases.join(
            pending, "customer_id", "left_semi"
        ).selectExpr("*", "explode(codes) AS stock_code")
        candidates = (
            offers.join(pending, "customer_id", "left_semi")
            .unionByName(
                next_candidates.filter(meets_threshold), allowMissingColumns=True
            )
            .unionByName(purchased_items, allowMissingColumns=True)
        )
        depth *= DEEPENING
