"""Multi-valued tag columns turned into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.tags import nonempty_tags, split_tags, unordered_pairs


def explode_tags(
    df: DataFrame,
    col: str,
    name: str,
    keep: Sequence[str] = (),
    sep: str = "/",
    drop_empty: bool = False,
    position: str | None = None,
) -> DataFrame:
    """One row per tag occurrence of ``col``, carrying the ``keep`` columns.

    NULL gives no row; ``''`` gives one row with the tag ``''`` unless
    ``drop_empty`` is set.  ``position`` names an optional 1-based index of the
    piece within its value.
    """
    tags = nonempty_tags(col, sep) if drop_empty else split_tags(col, sep)
    keep_cols = [F.col(c) for c in keep]
    if position is None:
        return df.select(*keep_cols, F.explode(tags).alias(name))
    return df.select(*keep_cols, F.posexplode(tags).alias("_pos", name)).select(
        *[F.col(c) for c in keep], (F.col("_pos") + 1).alias(position), F.col(name)
    )


def explode_tag_pairs(
    df: DataFrame,
    left: str,
    right: str,
    names: tuple[str, str],
    keep: Sequence[str] = (),
    sep: str = "/",
    drop_empty: bool = False,
) -> DataFrame:
    """Every (left tag, right tag) combination within each row: a row with 2
    left tags and 3 right tags gives 6 rows.  This is a product inside one row,
    never a join between rows."""
    first = explode_tags(df, left, names[0], keep=list(keep) + [right], sep=sep, drop_empty=drop_empty)
    return explode_tags(first, right, names[1], keep=list(keep) + [names[0]], sep=sep, drop_empty=drop_empty)


def tag_pairs(
    df: DataFrame,
    col: str,
    names: tuple[str, str],
    keep: Sequence[str] = (),
    sep: str = "/",
) -> DataFrame:
    """Unordered pairs of two different non-empty tags of each row, each pair
    once per row, with ``names[0]`` before ``names[1]`` in code-point order."""
    pairs = unordered_pairs(nonempty_tags(col, sep, distinct=True))
    return df.select(*[F.col(c) for c in keep], F.explode(pairs).alias("_pair")).select(
        *[F.col(c) for c in keep], F.col("_pair.a").alias(names[0]), F.col("_pair.b").alias(names[1])
    )


def tag_vocabulary(df: DataFrame, kinds: Mapping[str, str], sep: str = "/") -> DataFrame:
    """Occurrences of every (kind, tag), where ``kinds`` maps a kind label to
    its tag column.  All columns are split in one pass over the table."""
    def labelled(kind: str):
        return lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("tag"))

    parts = [
        F.transform(F.coalesce(split_tags(c, sep), F.array().cast("array<string>")), labelled(kind))
        for kind, c in kinds.items()
    ]
    tags = df.select(F.inline(F.concat(*parts)))
    return tags.groupBy("kind", "tag").agg(F.count(F.lit(1)).alias("occurrences"))
