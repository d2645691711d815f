"""Union any number of DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name.

    Each union re-analyses its entire child plan, so chaining the DataFrames one by one takes
    quadratic time. A balanced tree of unions takes O(n log n).
    """
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
