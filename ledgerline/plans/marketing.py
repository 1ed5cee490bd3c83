"""Customers' tastes and complaints: category affinity, the mailing list, words in bad reviews."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import gross
from ledgerline.operators.cleaning import UNKNOWN_CATEGORY
from ledgerline.plans.dashboard import DEFAULT_WINDOW, AnalysisWindow
from ledgerline.plans.scope import category_label
from ledgerline.session import materialize

# The campaign for each customer segment; other segments get none.
CAMPAIGNS = {
    "Champions": "loyalty",
    "Potential Loyalists": "recommendations",
    "Recent Customers": "onboarding",
    "At Risk": "win-back",
    "Can't Lose Them": "win-back",
    "Lost": "reactivation",
}

# A word: letters of any script with their combining marks.
WORD = r"[\p{L}\p{M}]+"
LOW_SCORE = 2


def category_purchases(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Value bought per order and category, with the buyer and where the order went."""
    o = window.orders(orders).select("order_id", "customer_id", "order_purchase_timestamp")
    c = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    # Equal products of an order are summed before any other table is joined.
    i = items.groupBy("order_id", "product_id").agg(F.sum(F.coalesce(gross(), F.lit(0))).alias("value"))
    rows = (
        o.join(c, "customer_id")
        .join(i, "order_id")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .join(translation, "product_category_name", "left")
    )
    label = category_label(fallback=UNKNOWN_CATEGORY).alias("category")
    return rows.select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "customer_city", "customer_state", label, "value"
    )


def category_affinity(purchases: DataFrame) -> DataFrame:
    """Per ordered pair of categories: how many customers buy both, and how much more than by chance.

    ``purchases`` is the result of ``category_purchases``. A customer's
    categories are few, whatever the number of their orders, so the pairs of one
    customer are bounded by the number of categories.
    """
    named = purchases.where(F.col("customer_unique_id").isNotNull())
    baskets = named.groupBy("customer_unique_id").agg(F.collect_set("category").alias("bought"))
    # Pairs of a category with itself count its customers; one pair without names counts all.
    pairs = F.flatten(
        F.transform("bought", lambda a: F.transform("bought", lambda b: F.struct(a.alias("category"), b.alias("other_category"))))
    )
    everyone = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("other_category")))
    counts = baskets.select(F.inline(F.concat(pairs, everyone))).groupBy("category", "other_category").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "category_pairs")

    alone = counts.where("category = other_category")
    left = alone.select("category", F.col("n").alias("customers"))
    right = alone.select("other_category", F.col("n").alias("other_customers"))
    total = counts.where("category is null").select(F.col("n").alias("everyone"))
    both = F.col("n").cast("double")
    return (
        counts.where("category <> other_category")
        .join(left, "category")
        .join(right, "other_category")
        .withColumn("everyone", total.scalar())
        .select(
            "category",
            "other_category",
            "customers",
            F.col("n").alias("both_customers"),
            (100 * both / F.col("customers")).alias("confidence_pct"),
            (both * F.col("everyone") / (F.col("customers").cast("double") * F.col("other_customers"))).alias("lift"),
        )
    )


def campaign_list(segments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer: segment, campaign, the place of the latest order and the favourite category.

    ``segments`` has customer_unique_id, segment and monetary, ``purchases`` is the
    result of ``category_purchases``. The favourite category is the one with the
    highest value, the first by name among equals.
    """
    spent = purchases.groupBy("customer_unique_id", "category").agg(
        F.sum("value").alias("value"),
        # City and state come last, so they never decide which order is the latest.
        F.max(F.struct("order_purchase_timestamp", "order_id", "customer_city", "customer_state")).alias("latest"),
    )
    person = spent.groupBy("customer_unique_id").agg(
        F.max("latest").alias("latest"), F.min(F.struct(-F.col("value"), F.col("category"))).alias("favourite")
    )
    campaign = F.create_map(*[F.lit(x) for x in chain(*CAMPAIGNS.items())])[F.col("segment")]
    return segments.join(person, "customer_unique_id", "left").select(
        "customer_unique_id",
        "segment",
        campaign.alias("campaign"),
        "monetary",
        "latest.customer_city",
        "latest.customer_state",
        F.col("favourite.category").alias("favourite_category"),
    )


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word of the reviews' titles and messages: reviews that hold it, and how many of them score low."""
    found = [F.regexp_extract_all(c, F.lit(WORD), F.lit(0)) for c in ("review_comment_title", "review_comment_message")]
    words = F.array_distinct(F.transform(F.concat(*[F.coalesce(f, F.array().cast("array<string>")) for f in found]), F.lower))
    return (
        reviews.where(F.col("review_score").isNotNull())
        .select(F.explode(words).alias("word"), (F.col("review_score") <= LOW_SCORE).alias("low"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews"))
        .withColumn("low_pct", 100.0 * F.col("low_reviews") / F.col("reviews"))
    )
