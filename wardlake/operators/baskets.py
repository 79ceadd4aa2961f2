"""Count item co-occurrences for market basket analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from wardlake.operators.joins import lookup, salted_join
from wardlake.storage.scratch import materialize

# Baskets with more items than this use a salted join instead of collect_list. Both paths produce the same pairs.
MAX_COLLECTED_ITEMS = 100


def find_frequent_pairs(
    basket_items: DataFrame, key: Sequence[str], min_baskets: int
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` has one row per basket ``key`` and ``item``, and is scanned several times. The result has
    the support counts ``baskets_both``, ``baskets_a`` and ``baskets_b``.

    A catch-all basket containing every item would generate a quadratic number of pairs. A frequent pair must
    also occur outside the ``min_baskets - 1`` largest baskets, so those are never collected or exploded; they
    only add to the counts of pairs found elsewhere. Infrequent items are pruned from the remaining baskets
    before pairs are generated.
    """
    keyed = basket_items.withColumn("basket", struct(*key))
    largest_baskets = (
        basket_items.groupBy(*key)
        .count()
        .orderBy(desc("count"), *key)
        .limit(min_baskets - 1)
    )
    # Safe to broadcast because the limit above bounds the row count.
    flagged = lookup(
        keyed,
        broadcast(materialize(largest_baskets.select(*key, lit(True).alias("large")))),
        key,
    )

    large_basket_keys = collect_list(when(col("large"), col("basket"))).alias("large")
    item_counts = flagged.groupBy("item").agg(
        count("*").alias("baskets"), large_basket_keys
    )
    frequent_items = materialize(item_counts.filter(col("baskets") >= min_baskets))

    pruned = lookup(
        flagged.filter(col("large").isNull()), frequent_items, ["item"], "left_semi"
    ).select(*key, "item")
    pairs = (
        generate_item_pairs(materialize(pruned), key)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("elsewhere"))
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            frequent_items.toDF(f"item_{side}", f"baskets_{side}", f"large_{side}"),
            [f"item_{side}"],
        )
    support = col("elsewhere") + size(array_intersect("large_a", "large_b"))
    pair_counts = pairs.select(
        "item_a", "item_b", support.alias("baskets_both"), "baskets_a", "baskets_b"
    )
    return pair_counts.filter(col("baskets_both") >= min_baskets)


def generate_item_pairs(basket_items: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each pair ``item_a < item_b`` once per basket containing both. Large baskets are split across tasks."""
    hot_keys = materialize(
        basket_items.groupBy(*key).count().filter(col("count") > MAX_COLLECTED_ITEMS)
    )
    pairs = (
        lookup(basket_items, hot_keys, key, "left_anti")
        .groupBy(*key)
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("position", "item_a"))
        .select(
            "item_a",
            explode(F.slice("items", col("position") + 2, size("items"))).alias(
                "item_b"
            ),
        )
    )
    if hot_keys.isEmpty():
        return pairs
    hot_key_rows = materialize(lookup(basket_items, hot_keys, key, "left_semi"))
    salted_pairs = salted_join(
        *(hot_key_rows.withColumnRenamed("item", name) for name in pairs.columns), key
    )
    return pairs.union(salted_pairs.filter("item_a < item_b").select(*pairs.columns))
