"""Distributed prefix sums over ordered data that is too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id


def with_exclusive_prefix_sum(
    df: DataFrame, key_cols: list[str], order_cols: list, value: Column, path: str
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows with the same key.

    The ordering must have no ties. Rows are range-partitioned and materialised at ``path``. The
    running sum is computed within each partition and offset by the totals of earlier partitions,
    so skewed keys are spread across tasks.
    """
    partitioned_df = df.repartitionByRange(*key_cols, *order_cols).withColumn(
        "slice", spark_partition_id()
    )
    partitioned_df.write.parquet(path)
    partitioned_df = df.sparkSession.read.schema(partitioned_df.schema).parquet(path)

    partition_offset = F.sum("total").over(
        Window.partitionBy(*key_cols).orderBy("slice")
    ) - col("total")
    offsets_df = (
        partitioned_df.groupBy(*key_cols, "slice")
        .agg(F.sum(value).alias("total"))
        .select(*key_cols, "slice", partition_offset.alias("carried"))
    )
    running_sum = F.sum(value).over(
        Window.partitionBy(*key_cols, "slice").orderBy(*order_cols)
    )
    return (
        partitioned_df.join(offsets_df, [*key_cols, "slice"])
        .withColumn("before", col("carried") + running_sum - value)
        .drop("slice", "carried")
    )
