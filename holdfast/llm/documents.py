"""Document schema conventions and helpers shared by all corpus operators.

A document table has an integer ``doc_id`` and a string ``text``. Both are nullable, and duplicate
rows are allowed. Other columns may have any name because operators nest each row in a struct
during processing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Join key for matching keep/drop decisions to their source rows.
ROW_KEY = ("doc_id", "text_hash")


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(column, F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def row_key() -> list[Column]:
    """Return the id and a text hash that distinguishes rows with null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def row_sort_key() -> Column:
    """Return a sort key over the ``ROW_KEY`` columns that orders by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("nameless"), *ROW_KEY)


def nest_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``extra_cols`` to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unnest_rows(nested_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the original columns and append ``extra_cols``, replacing any of the same name."""
    replaced = {name.lower() for name in extra_cols}
    names = [
        n for n in nested_df.schema["row"].dataType.names if n.lower() not in replaced
    ]
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in names), *extra_cols
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, deduplicated by id and text.

    ``decisions`` has one row per row of ``docs``. Only dropped or duplicate keys are joined back
    to the documents.
    """
    stats = decisions.groupBy(*ROW_KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = stage(stats.where("NOT kept OR rows > 1").drop("rows"))
    keyed_docs = nest_rows(docs, *row_key())
    deduped_docs = lookup_join(
        keyed_docs, affected_keys, ROW_KEY, "left_anti", null_safe=True
    )
    duplicate_keys = affected_keys.where("kept")
    if not duplicate_keys.isEmpty():
        duplicates = lookup_join(
            keyed_docs, duplicate_keys, ROW_KEY, "left_semi", null_safe=True
        )
        deduped_docs = deduped_docs.unionByName(
            duplicates.dropDuplicates(list(ROW_KEY))
        )
    return unnest_rows(deduped_docs)
