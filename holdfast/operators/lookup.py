"""A many-to-one join that handles skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.sizing import estimate_size_bytes

# Session config key and default value for the broadcast size threshold.
MAX_BROADCAST_BYTES = ("spark.holdfast.maxBroadcastBytes", str(10 * 1024 * 1024))

# Hot key detection settings. These affect only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_KEYS = 500


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with one or a few rows per key. Key types must match.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other.

    A lookup table within the size threshold is broadcast, so ``facts`` is not shuffled.
    Otherwise, the hot keys in ``facts`` (including null) are salted across all partitions and only
    their lookup rows are replicated. Hot keys are detected by sampling ``facts``; if it is
    expensive to compute, pass its source table as ``skewed_like`` to sample that instead.
    """
    join_keys = list(join_keys)
    conf = facts.sparkSession.conf
    if estimate_size_bytes(lookup) <= int(conf.get(*MAX_BROADCAST_BYTES)):
        return _join(facts, F.broadcast(lookup), join_keys, how, null_safe)

    hot_hashes = _find_hot_key_hashes(
        facts if skewed_like is None else skewed_like, join_keys
    )
    if not hot_hashes:
        return _join(facts, lookup, join_keys, how, null_safe)

    num_salts = int(conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.xxhash64(*join_keys).isin(hot_hashes)
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    fact_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = facts.withColumn("_salt", fact_salt), lookup.withColumn(
        "_salt", lookup_salts
    )
    return _join(*salted, [*join_keys, "_salt"], how, null_safe).drop("_salt")


def _find_hot_key_hashes(facts: DataFrame, join_keys: list[str]) -> list[int]:
    sampled = facts.select(F.xxhash64(*join_keys).alias("key_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    hot_keys = (
        sampled.groupBy("key_hash").count().where(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    return [
        row.key_hash for row in hot_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]


def _join(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in key_aliases.items()
    )
    joined = facts.join(lookup.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())
