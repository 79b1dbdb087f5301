"""Generator expressions for reshaping rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Emit one row per record. Each record maps column names to expressions or literals."""
    structs = (
        F.named_struct(*(F.lit(part) for pair in record.items() for part in pair))
        for record in records
    )
    return F.inline(F.array(*structs))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference.
    Spark never inlines generator output, so the columns are wrapped in a single-row generator.
    """
    return explode_records([columns])
