"""Count occurrences of a key value across multiple tables.

Plain Parquet tables share one scan per case-sensitive name and data type of the key column. The
predicate is pushed down to that scan, where statistics, dictionaries and Bloom filters prune row
groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabinetry.sources.catalog import TableInfo
from cabinetry.sources.inputs import quote_identifier
from cabinetry.sources.many_tables import Tally, totals_by_table


def count_key_occurrences(
    spark: SparkSession,
    tables: Sequence[TableInfo],
    column: str,
    value: int,
    share_scans: bool = True,
) -> DataFrame:
    """Return each table's ``location`` and ``match_count``, the number of rows matching ``value``.

    Every table must have the column (matched case-insensitively). Duplicate rows are counted and
    nulls never match. See `totals_by_table` for ``share_scans`` and when a count is null.
    """

    def build_key_schema(table: TableInfo) -> str:
        resolved_name, data_type = table.find_column(column)
        return f"{quote_identifier(resolved_name)} {data_type}"

    def select_matches(df: DataFrame, owner_col: Column) -> DataFrame:
        resolved_name = next(
            name for name in df.columns if name.lower() == column.lower()
        )
        matched_df = df.filter(col(quote_identifier(resolved_name)) == value)
        return matched_df.select(owner_col, lit(1).alias("match_count"))

    return totals_by_table(
        spark,
        tables,
        Tally(["match_count"], build_key_schema, select_matches),
        share_scans,
    )
