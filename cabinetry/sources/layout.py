"""Write tables with partitioning and Bloom filters to enable data skipping on read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from cabinetry.sources.inputs import partition_columns

# Id columns used for point lookups in tables that are not sorted by them.
LOOKUP_KEYS = ("uid",)
# Enough for about three million distinct keys per row group at a 1% false positive rate.
BLOOM_FILTER_BYTES = 4 * 2**20

# The value used in partition directory names to represent null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_bloom_filter_writer(
    df: DataFrame, keys: Sequence[str] = LOOKUP_KEYS
) -> DataFrameWriter:
    """Return a writer that adds row group Bloom filters for the key columns present in ``df``.

    The min/max statistics of an unsorted key span nearly all values, so a lookup would otherwise
    read every row group. Each filter is sized adaptively to its distinct key count, and omitted if
    the column is fully dictionary-encoded.
    """
    lowercase_keys = {key.lower() for key in keys}
    options = {
        f"parquet.bloom.filter.enabled#{column}": True
        for column in df.columns
        if column.lower() in lowercase_keys
    }
    if options:
        options["parquet.bloom.filter.adaptive.enabled"] = True
        options["parquet.bloom.filter.max.bytes"] = BLOOM_FILTER_BYTES
    return df.write.options(**options)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table with Bloom filters, partitioned by the given columns.

    Spark writes no partitions for an empty DataFrame, which loses the schema and partition columns.
    Writing one empty file to the null partition preserves both.
    """
    create_bloom_filter_writer(df).parquet(path, partitionBy=list(partition_by) or None)
    if partition_by and not partition_columns(df.sparkSession, path):
        partition_path = "/".join(
            f"{column}={NULL_PARTITION}" for column in partition_by
        )
        empty_df = df.sparkSession.createDataFrame([], df.drop(*partition_by).schema)
        empty_df.limit(0).write.parquet(f"{path}/{partition_path}")
