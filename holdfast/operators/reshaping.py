"""Union and unpivot helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_reports(name_col: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports, prepending a column with the name of each row's source report."""
    return union_all(
        df.select(F.lit(name).alias(name_col), "*") for name, df in reports.items()
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column reports still produce rows for empty input."""
    single_row_df = df.sparkSession.range(0, 1, numPartitions=1)
    return df.union(single_row_df.selectExpr(*("NULL" for _ in df.columns)))


def melt(df: DataFrame, columns: Sequence[str], as_text: bool = False) -> DataFrame:
    """Unpivot ``columns`` into ``(place, value)`` rows, after appending an all-null row.

    NaN and empty strings become null. ``place`` is the column's index in ``columns``, which is
    much cheaper to group by than its name. Use ``name_at`` to map it back to the name.
    """

    def normalize(column: str) -> Column:
        return (
            F.nullif(F.col(column).cast("string"), F.lit(""))
            if as_text
            else as_number(column)
        )

    values_df = append_null_row(
        df.select(*(normalize(column).alias(column) for column in columns))
    )
    return values_df.select(F.posexplode(F.array(*columns)).alias("place", "value"))


def name_at(names: Sequence[str], index_col: str = "place") -> Column:
    """Look up a name by the 0-based index in ``index_col``."""
    return F.get(F.lit(list(names)), index_col)
