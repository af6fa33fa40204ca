"""Association rules: which tags go together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.scratch import stored

_RULES = "antecedent array<string>, consequent string, item_count long, confidence double, lift double"


def association_rules(items: DataFrame, tags_col: str, least_count: int = 20, least_share: float = 0.001) -> DataFrame:
    """Rules from a set of one or more tags to one further tag, from items with a set of tags each.

    ``item_count`` is the number of items with all tags of the rule, at least
    ``least_count`` and at least ``least_share`` of all items.  ``confidence`` is
    its share of the items with the antecedent; ``lift`` is that over the
    consequent's share of all items.  Antecedents are sorted.  Tags of an item
    must not repeat; items without tags count as items.
    """
    spark = items.sparkSession
    # The search for frequent sets reads the items more than once.
    items = stored(items.select(F.col(tags_col).alias("items")), "tagged-items")
    total = items.count()
    least = max(least_count, math.ceil(round(total * least_share, 6)))
    if total < least:
        return spark.createDataFrame([], _RULES)
    # Half an item below the limit, so that rounding can't move the limit.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=0.0).fit(items)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("item_count"),
        "confidence",
        "lift",
    )
