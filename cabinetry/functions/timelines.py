"""Skew-resistant window operations over time-ordered rows.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task, and a single service
account or file cabinet can account for a third of a table. These functions split each key's rows
into short time buckets, sort the buckets independently, and then combine them using at most two
rows per bucket. The cost of that last step is bounded by the time range, not by the key's row
count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, row_number, when, window

TIME_BUCKET_DURATION = "10 minutes"


def with_next_value(
    df: DataFrame, key: str, order_by: list[str], value: Column
) -> DataFrame:
    """Add a ``next`` column equal to ``lead(value)`` per key; it is null in each key's last row.

    ``order_by`` must start with a non-null time column and order each key's rows without ties.
    """
    bucket_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    is_first = row_number().over(bucket_window) == 1
    is_last = lead(order_by[0]).over(bucket_window).isNull()
    # The first and last rows of every bucket get a null "lane", so they share one window partition
    # per key. All other rows stay partitioned by bucket.
    boundary_window = Window.partitionBy(key, "lane").orderBy(*order_by)
    return (
        df.withColumn("slice", window(order_by[0], TIME_BUCKET_DURATION)["start"])
        .withColumns(
            {
                "next": lead(value).over(bucket_window),
                "is_last": is_last,
                "lane": when(~is_first & ~is_last, col("slice")),
            }
        )
        .withColumn(
            "next",
            when(col("is_last"), lead(value).over(boundary_window)).otherwise(
                col("next")
            ),
        )
        .drop("slice", "is_last", "lane")
    )


def with_running_max(
    df: DataFrame, key: str, order_by: list[str], value_cols: list[str]
) -> DataFrame:
    """Replace each column in ``value_cols`` with its running maximum per key.

    Applied to a union of two record types, this acts as an as-of join. ``order_by`` must start
    with a time column; neither that column nor the key may be null.
    """
    bucketed_df = df.withColumn(
        "slice", window(order_by[0], TIME_BUCKET_DURATION)["start"]
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_df = (
        bucketed_df.groupBy(key, "slice")
        .agg(*[F.max(value).alias(value) for value in value_cols])
        .select(
            key,
            "slice",
            *[F.max(v).over(prior_window).alias(f"earlier_{v}") for v in value_cols],
        )
    )
    bucket_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    return (
        bucketed_df.join(prior_max_df, [key, "slice"])
        .withColumns(
            {
                v: greatest(F.max(v).over(bucket_window), f"earlier_{v}")
                for v in value_cols
            }
        )
        .select(*df.columns)
    )
