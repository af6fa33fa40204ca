"""Top-k over a whole table and top-n within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order.

    ``orderBy`` directly followed by ``limit`` plans as
    ``TakeOrderedAndProject``: each partition keeps its own k best rows and
    only those reach the final merge, so the table is never fully sorted.
    """
    return df.orderBy(*order_by).limit(k)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, 3... within each group in ``order_by`` order and keep
    the first ``n``.  Ties get different numbers.

    Filtering ``row_number`` against a literal lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a group holding a third of
    all rows sends only ``n`` rows per partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None) -> DataFrame:
    """A handful of rows to show a person: the first ``n`` in ``order_by``
    order, so that repeated runs agree, or any ``n`` rows without an order."""
    return top_k(df, order_by, n) if order_by else df.limit(n)
