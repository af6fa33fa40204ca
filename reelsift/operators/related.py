"""The most similar rows of a table by the tags they share.

Rows with equal tags are equally similar to any other row, so similarity is
worked out between distinct tag sets only.  An index holds, for every
combination of tags, the few sets that come first among those having all of
them: the fewer other tags a set has, the more similar it is to any set that
shares the combination.  A set finds its neighbours under the combinations of
its own tags, so sets are never compared with all others that share a tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelsift.scratch import stored

#: Longer sets have too many combinations; they are compared with every set.
MOST_TAGS = 10
#: About how many sets one task compares with the long ones.
BLOCK_SETS = 5_000

PAIR = ("key", "other_key", "other_priority", "other_held")


def tag_sets(rows: DataFrame, k: int) -> DataFrame:
    """Distinct tag sets with their first k + 1 rows.

    ``rows`` has ``id``, ``tags`` (sorted, no repeats) and ``priority``, which
    puts larger values first among equally similar rows.  A set's ``key`` is the
    id of its first row, ``priority`` that row's and ``held`` the number of rows kept.
    """
    first = Window.partitionBy("tags").orderBy(F.desc_nulls_last("priority"), "id")
    kept = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    sets = kept.groupBy("tags").agg(F.sort_array(F.collect_list(F.struct("place", "id", "priority"))).alias("members"))
    head = F.col("members")[0]
    return sets.select(head["id"].alias("key"), "tags", F.size("tags").alias("size"), head["priority"].alias("priority"), F.size("members").alias("held"), "members")


def _combinations(tags: Column) -> Column:
    """Every combination of one or more tags, as hashes in the order of ``tags``."""
    none = F.array(F.array().cast("array<bigint>"))
    found = F.aggregate(tags, none, lambda found, t: F.concat(found, F.transform(found, lambda some: F.array_append(some, F.xxhash64(t)))))
    return F.filter(found, lambda some: F.size(some) > 0)


def _listed(sets: DataFrame) -> DataFrame:
    """Each set under every combination of its tags."""
    return sets.where(F.col("size") <= MOST_TAGS).withColumn("shared", F.explode(_combinations(F.col("tags"))))


def _as_other(sets: DataFrame, *columns: str | Column) -> DataFrame:
    return sets.select(*[F.col(c).alias("other_" + c) for c in ("key", "size", "priority", "held")], *columns)


def _index(sets: DataFrame, k: int) -> DataFrame:
    """The first k + 1 sets having each combination of tags.

    Where a set shares just this combination with a later one, it is at least as
    similar to each of these, which also come first among equally similar ones.
    """
    first = Window.partitionBy("shared").orderBy("size", F.desc_nulls_last("priority"), "key")
    kept = _listed(sets).select("shared", "key", "size", "priority", "held").withColumn("place", F.row_number().over(first))
    return _as_other(kept.where(F.col("place") <= k + 1), "shared")


def _similarity(shared: Column) -> Column:
    return (shared / (F.col("size") + F.col("other_size") - shared)).alias("similarity")


def _met(asking: DataFrame, index: DataFrame) -> DataFrame:
    """Sets found under the combinations asked for; their similarity is at least the one given."""
    return asking.select("shared", "key", "size").join(index, "shared").select(*PAIR, _similarity(F.size("shared")))


def _best_first() -> WindowSpec:
    return Window.partitionBy("key").orderBy(F.desc("similarity"), F.desc_nulls_last("other_priority"), "other_key")


def _met_long(sets: DataFrame, k: int) -> DataFrame:
    """The first k + 1 sets for each set, out of the pairs that share a tag and have a set too long for the index."""
    # A fixed number of partitions: the sets are small, but comparing them isn't, so they mustn't be merged.
    dealt = sets.repartition(sets.count() // BLOCK_SETS + 1, "key")
    # Stored, so that Spark knows how few they are and sends them to every block.
    long = stored(sets.where(F.col("size") > MOST_TAGS), "long-tag-sets")

    def pairs(asking: DataFrame, others: DataFrame) -> DataFrame:
        met = asking.select("key", "size", "tags").join(_as_other(others, F.col("tags").alias("other_tags")), F.arrays_overlap("tags", "other_tags"))
        return met.select(*PAIR, _similarity(F.size(F.array_intersect("tags", "other_tags"))))

    met = pairs(dealt, long).union(pairs(long, dealt.where(F.col("size") <= MOST_TAGS)))
    return met.withColumn("place", F.row_number().over(_best_first())).where(F.col("place") <= k + 1).drop("place")


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The first k + 1 sets for each set; ``rows`` counts the rows held up to each."""
    # A pair that meets under several combinations is as similar as the largest says.
    once = pairs.repartition("key").groupBy(*PAIR).agg(F.max("similarity").alias("similarity"))
    best = _best_first()
    so_far = F.sum("other_held").over(best.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Every set holds a row, so the first k + 1 sets hold the first k + 1 rows.
    return once.withColumns({"place": F.row_number().over(best), "rows": so_far}).where(F.col("place") <= k + 1).drop("place")


def most_similar(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k rows most similar to each row: ``id``, ``position`` from 1, ``related_id`` and ``similarity``.

    Similarity is the number of shared tags over that of all tags of both rows.
    Equally similar rows come by larger ``priority``, NULL last, and then by
    smaller ``id``.  A row with fewer than k others that share a tag gets those;
    a row without tags gets none and is never related.  ``id`` must be unique.
    """
    rows = rows.where(F.size("tags") > 0).withColumn("tags", F.array_sort(F.array_distinct("tags")))
    sets = stored(tag_sets(rows, k), "tag-sets")
    index = stored(_index(sets, k), "tag-combinations")
    # Most sets find enough rows that lack at most one of their tags.
    close = _met(_listed(sets).where(F.size("shared") >= F.col("size") - 1), index)
    near = stored(_nearest(close.union(_met_long(sets, k)), k), "close-sets")
    # Sharing c of n tags makes a set at most c / n similar: ask only where that can beat the rows found.
    reached = near.groupBy("key").agg(F.coalesce(F.max(F.when(F.col("rows") > k, F.col("similarity"))), F.lit(0.0)).alias("reached"))
    lacking = sets.join(reached, "key").where((F.col("size") - 2) / F.col("size") >= F.col("reached"))
    left = (F.size("shared") < F.col("size") - 1) & (F.size("shared") / F.col("size") >= F.col("reached"))
    similar = stored(_nearest(near.drop("rows").union(_met(_listed(lacking).where(left), index)), k), "similar-sets")
    return _unfolded(rows, sets, similar.select("key", "other_key", "similarity"), k)


def _unfolded(rows: DataFrame, sets: DataFrame, similar: DataFrame, k: int) -> DataFrame:
    """Turn similar tag sets into similar rows."""

    def order(similarity: Column, member: Column) -> Column:
        return F.struct(
            (-similarity).alias("similarity"), member["priority"].isNull().alias("last"), (-member["priority"]).alias("priority"), member["id"].alias("id")
        )

    others = sets.select(F.col("key").alias("other_key"), "members")
    ranked = similar.join(others, "other_key").select("key", F.transform("members", lambda m: order(F.col("similarity"), m)).alias("rows"))
    # At most (k + 1) squared rows for each set.
    nearest = ranked.groupBy("key").agg(F.slice(F.sort_array(F.flatten(F.collect_list("rows"))), 1, k + 1).alias("rows"))
    by_tags = nearest.join(sets.select("key", "tags"), "key").select("tags", "rows")
    own = rows.select("id", "tags").join(by_tags, "tags")
    related = F.slice(F.filter("rows", lambda r: r["id"] != F.col("id")), 1, k)
    return own.select("id", F.posexplode(related).alias("at", "row")).select(
        "id", (F.col("at") + 1).alias("position"), F.col("row.id").alias("related_id"), (-F.col("row.similarity")).alias("similarity")
    )
