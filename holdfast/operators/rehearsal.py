"""Synthetic values for training columns that are missing from a customer file."""

from pyspark.sql import DataFrame

from holdfast.functions.draws import uniform, weighted_choice, uniform_to_int
from holdfast.settings import KEY, LABEL, SEED

# Label distribution and inclusive (min, max) order count range.
DEMO_LABELS = {0: 0.7, 1: 0.3}
DEMO_ORDER_COUNTS = (1, 49)


def add_demo_columns(
    customers: DataFrame, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Add synthetic order count and label columns, if missing, for a demo training run.

    The synthetic label is pure noise, so no model can beat always predicting "not churned".
    """
    demo_cols = {
        "total_orders": uniform_to_int(
            uniform(key, "demo_orders", seed), *DEMO_ORDER_COUNTS
        ),
        LABEL: weighted_choice(uniform(key, "demo_label", seed), DEMO_LABELS),
    }
    missing_cols = {
        name: expr for name, expr in demo_cols.items() if name not in customers.columns
    }
    return customers.withColumns(missing_cols)
