"""Deterministic pseudorandom expressions.

Values are derived from a hash of the row's key. Unlike ``rand``, they do not depend on row order,
partitioning or task retries.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.settings import SEED


def seeded_hash(key_col: str, salt: str, seed: int = SEED) -> Column:
    """Hash a key to 64 bits, independently for each salt. Distinct bigint keys never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key_col)


def uniform(key_col: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1) for each key."""
    return F.shiftrightunsigned(seeded_hash(key_col, salt, seed), 11) / float(2**53)


def uniform_to_int(uniform_value: Column, min_value: int, max_value: int) -> Column:
    """Map a ``uniform`` value evenly to an integer in ``[min_value, max_value]``."""
    return F.floor(uniform_value * (max_value - min_value + 1)) + min_value


def weighted_choice(uniform_value: Column, weights: Mapping[object, float]) -> Column:
    """Sample a key of ``weights`` using a ``uniform`` value. The weights must sum to 1."""
    *other_options, last_option = weights
    choice = F.lit(last_option)
    for option, upper_bound in reversed(
        list(zip(other_options, accumulate(weights.values())))
    ):
        choice = F.when(uniform_value < upper_bound, F.lit(option)).otherwise(choice)
    return choice
