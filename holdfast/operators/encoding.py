"""Ordinal encoding of categorical string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.lookup import lookup_join
from holdfast.operators.ranking import with_row_index

MISSING_CODE = -1


def build_category_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Map each distinct non-empty value to its index in code point order, ``<column>_encoded``.

    Values are compared exactly, and the codes are independent of frequency and row order.
    """
    categories = df.select(column).where(F.col(column) != "").distinct()
    code = F.col("position").cast("int").alias(f"{column}_encoded")
    return with_row_index(categories, [column], "position").select(code, column)


def encode_categories(
    df: DataFrame,
    column: str,
    dictionary: DataFrame | None = None,
    missing: int | None = MISSING_CODE,
) -> DataFrame:
    """Add ``<column>_encoded`` using ``dictionary``, which is built from ``df`` by default.

    Nulls, empty strings and unseen categories are encoded as ``missing``.
    """
    if dictionary is None:
        dictionary = build_category_dictionary(df, column)
    encoded_column = f"{column}_encoded"
    joined = lookup_join(
        df, dictionary.select(column, encoded_column), [column], "left"
    )
    return joined.withColumn(encoded_column, F.coalesce(encoded_column, F.lit(missing)))
