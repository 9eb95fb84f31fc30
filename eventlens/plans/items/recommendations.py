"""Item recommendations based on each user's category preferences.

This is a mixture model. A user picks an item group (the ``shelf`` column: a category or the global catalogue) in
proportion to the number of its items they have interacted with, then an item in proportion to its distinct users.
Interactions are deduplicated by user and item so that page reloads and crawlers do not inflate the weights.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.times import floor_div
from eventlens.operators.combine import join_skewed_lookup, salted_join
from eventlens.operators.ranking import top
from eventlens.operators.running import (
    bigint_slices,
    with_running_aggregates,
    sum_before,
)
from eventlens.scratch import materialize
from eventlens.sinks.editions import get_latest_version, publish_version

# Sentinel ids for groups that are not categories, outside the range of category ids.
_GLOBAL_GROUP_ID = 2**32
_UNCATEGORIZED_GROUP_ID = 2**32 + 1

_ITEMS_PER_PAGE = 16
# Number of top-ranked items per group in the ``front`` bitmask. A bit is set if the user interacted with that item.
_HEAD_SIZE = 64


def fit(behavior: DataFrame, model_dir: str, curiosity: float = 5.0) -> None:
    """Train and publish a new model version. ``curiosity`` is the global group's weight, as a pseudo-count of items."""
    spark = behavior.sparkSession

    def write_model(version_dir: str) -> None:
        by_user_item = drop_null_rows(behavior, "user_id", "item_id").groupBy(
            "user_id", "item_id"
        )
        by_user_item.agg(F.min("category_id").alias("category_id")).write.parquet(
            f"{version_dir}/tried"
        )
        interactions = spark.read.parquet(f"{version_dir}/tried")

        category = F.coalesce(
            F.mode("category_id", deterministic=True).cast("bigint"),
            F.lit(_UNCATEGORIZED_GROUP_ID),
        )
        items = materialize(
            interactions.groupBy("item_id").agg(
                F.count("*").alias("users"), category.alias("category")
            )
        )
        _rank_items_by_popularity(items).write.parquet(f"{version_dir}/shelves")
        _compute_user_preferences(
            interactions, spark.read.parquet(f"{version_dir}/shelves"), curiosity
        ).write.parquet(f"{version_dir}/tastes")

    publish_version(spark, model_dir, write_model)


def recommend(spark: SparkSession, model_dir: str, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` unseen items as ``user_id, rank, item_id, score``, breaking ties by item id.

    A category's first ``n`` unseen items outrank all its later items. The global group's first ``n`` outrank all its
    later items from categories the user has not interacted with. These candidates therefore contain the exact top
    ``n``. They usually fall in the head of the group, where the ``front`` bitmask identifies unseen items. Otherwise,
    for a user with ``k`` interactions in the group, they are among its first ``k + n`` items, so only those need an
    anti-join against the user's history.
    """
    version_dir = get_latest_version(spark, model_dir)
    interactions, ranked_items, preferences = (
        spark.read.parquet(f"{version_dir}/{table}")
        for table in ("tried", "shelves", "tastes")
    )
    head_depth = F.bit_count("front") + n
    preferences = preferences.withColumn(
        "depth",
        F.when(head_depth <= _HEAD_SIZE, head_depth).otherwise(F.col("tried") + n),
    )
    is_unseen = F.getbit("front", F.col("place") % _HEAD_SIZE) == 0
    candidate_cols = ["user_id", "item_id", "score"]
    head_candidates = (
        _score_candidates(
            preferences, ranked_items, 0, F.least("depth", F.lit(_HEAD_SIZE))
        )
        .filter(is_unseen)
        .select(*candidate_cols)
    )
    tail_candidates = _score_candidates(
        preferences.filter(F.col("depth") > _HEAD_SIZE),
        ranked_items,
        _HEAD_SIZE,
        F.col("depth"),
    ).select(*candidate_cols)
    unseen = head_candidates.unionByName(
        tail_candidates.join(interactions, ["user_id", "item_id"], "left_anti")
    )

    # An item appears at most twice: with its full score from its category, and a partial score from the global group.
    order_by = [F.desc("score"), "item_id"]
    scored = (
        top(unseen, ["user_id"], order_by, 2 * n)
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"))
    )
    return top(scored, ["user_id"], order_by, n).select(
        "user_id", "rank", "item_id", "score"
    )


def _score_candidates(
    preferences: DataFrame, ranked_items: DataFrame, start: int, end: Column
) -> DataFrame:
    """Score the items at positions ``[start, end)`` for each user and group. ``start`` must be page-aligned."""
    pages = F.sequence(
        F.lit(start // _ITEMS_PER_PAGE), floor_div(end - 1, _ITEMS_PER_PAGE)
    )
    candidates = salted_join(
        preferences.withColumn("page", F.explode(pages)),
        ranked_items,
        ["shelf", "page"],
        salt="user_id",
    )
    category_score = F.when(F.col("shelf") == _GLOBAL_GROUP_ID, 0.0).otherwise(
        F.col("weight") * F.col("category_share")
    )
    return candidates.filter(F.col("place") < end).withColumn(
        "score", category_score + F.col("curiosity") * F.col("shop_share")
    )


def _compute_user_preferences(
    interactions: DataFrame, ranked_items: DataFrame, curiosity: float
) -> DataFrame:
    """Compute the item count (``tried``), head bitmask (``front``), and group and global weights per user and group."""
    is_global = F.col("shelf") == _GLOBAL_GROUP_ID
    position_bit = F.when(
        F.col("place") < _HEAD_SIZE, F.expr("shiftleft(1L, int(place))")
    ).otherwise(0)
    item_bits = ranked_items.groupBy("item_id").agg(
        F.min("category").alias("category"),
        F.bit_or(F.when(is_global, position_bit)).alias("shop_bit"),
        F.bit_or(F.when(~is_global, position_bit)).alias("category_bit"),
    )
    group_interactions = interactions.join(item_bits, "item_id").select(
        "user_id", "shop_bit", "category_bit", _explode_item_groups()
    )
    head_bitmask = F.bit_or(
        F.when(is_global, F.col("shop_bit")).otherwise(F.col("category_bit"))
    )
    preferences = group_interactions.groupBy("user_id", "shelf").agg(
        F.count("*").alias("tried"), head_bitmask.alias("front")
    )
    weight = F.when(is_global, curiosity).otherwise(F.col("tried"))
    return preferences.withColumns({"weight": weight, "curiosity": F.lit(curiosity)})


def _explode_item_groups() -> Column:
    return F.explode(F.array("category", F.lit(_GLOBAL_GROUP_ID))).alias("shelf")


def _rank_items_by_popularity(items: DataFrame) -> DataFrame:
    """Rank each group's items by popularity (zero-based), with their category and global shares of interactions."""
    global_total = items.agg(F.sum("users")).first()[0]
    category_totals = items.groupBy("category").agg(F.sum("users").alias("total"))
    share_cols = {
        "category_share": F.col("users") / F.col("total"),
        "shop_share": F.col("users") / F.lit(global_total),
    }
    group_items = (
        join_skewed_lookup(items, category_totals, ["category"])
        .withColumns(share_cols)
        .select("*", _explode_item_groups())
    )
    # Most items tie on a low user count, so spread ties across tasks by item id to avoid skew.
    slices = [-F.col("users"), *bigint_slices("item_id")]
    ranked_items = with_running_aggregates(
        materialize(group_items),
        ["shelf"],
        ["item_id"],
        slices,
        place=sum_before(F.lit(1)),
    )
    page = floor_div(F.col("place"), _ITEMS_PER_PAGE).alias("page")
    return ranked_items.select(
        "shelf", page, "place", "item_id", "category", *share_cols
    )
