"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group.

The first pass shuffles only hashes. Documents that share a hash are then grouped by content using
partial aggregation, so a single task never holds millions of duplicates of the same text.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    ROW_KEY,
    apply_dedup_decisions,
    row_key,
    row_sort_key,
    unnest_rows,
    text_or_empty,
    nest_rows,
)
from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import stage


def hash_128(content: Column) -> Column:
    """Return a 16-byte MD5 hash. The byte comparison catches collisions, even deliberate ones."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    order_by: Sequence[Column] = (),
    carry: Mapping[str, Column] | None = None,
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    Rows are duplicates when their ``content`` (the text by default) is byte-identical. Each group
    keeps its first row in ascending ``order_by`` order, with ties broken by smallest id. ``carry``
    maps additional output column names to expressions over ``docs``.

    Null content is treated as empty, and text is never truncated. Null ids sort last in ties.
    Repeated rows each count towards ``group_size`` and get the same decision. Empty input produces
    no rows, and other columns are ignored.
    """
    content = text_or_empty() if content is None else content
    content = F.coalesce(content.cast("binary"), F.lit(b""))
    carry = carry or {}
    base_cols = [
        *row_key(),
        content_hash(content).alias("content_hash"),
        *(column.alias(name) for name, column in carry.items()),
    ]

    hashed = stage(docs.select(*base_cols))
    dup_hashes = stage(
        hashed.groupBy("content_hash").count().where("count > 1").drop("count")
    )
    candidate_ids = stage(
        lookup_join(hashed, dup_hashes, ["content_hash"], "left_semi")
        .select("doc_id")
        .distinct()
    )
    unique = lookup_join(
        hashed, candidate_ids, ["doc_id"], "left_anti", null_safe=True
    ).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )

    nested_docs = nest_rows(docs, F.col("doc_id"))
    nested_docs = lookup_join(
        nested_docs, candidate_ids, ["doc_id"], "left_semi", null_safe=True
    )
    preference = F.struct(*order_by, F.lit(0)).alias("preference")
    candidates = unnest_rows(nested_docs).select(
        *base_cols, content.alias("content"), preference
    )
    cols = [*ROW_KEY, "keep_id", "group_size", "kept", *carry]
    return unique.select(*cols).unionByName(
        _verify_duplicates(stage(candidates)).select(*cols)
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by content, preserving all columns. See ``find_exact_duplicates``."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs, content, order_by))


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    group_keys = ["content_hash", "content"]
    ranked = candidates.withColumn(
        "rank", F.struct("preference", row_sort_key().alias("seniority"))
    )
    groups = ranked.groupBy(*group_keys).agg(
        F.min("rank").alias("first"), F.count("*").alias("group_size")
    )
    return lookup_join(ranked, stage(groups), group_keys).withColumns(
        {
            "keep_id": F.col("first.seniority.doc_id"),
            "kept": F.col("rank") == F.col("first"),
        }
    )
