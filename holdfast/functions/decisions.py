"""Business rules that map predictions to risk tiers and retention actions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_number

# Inclusive lower and upper probability bounds of the medium tier.
MEDIUM_RISK = 0.4
HIGH_RISK = 0.7
TIER_ACTIONS = {"high": "retention_offer", "medium": "outreach", "low": "upsell"}


def is_high_risk(probability_col: str) -> Column:
    """Return whether a probability is in the high tier, or null if it is missing."""
    return as_number(probability_col) > HIGH_RISK


def risk_tier(probability_col: str) -> Column:
    """Return ``high``, ``medium`` or ``low``, or null if the probability is missing."""
    probability = as_number(probability_col)
    return (
        F.when(probability > HIGH_RISK, "high")
        .when(probability >= MEDIUM_RISK, "medium")
        .when(probability < MEDIUM_RISK, "low")
    )


def tier_action(tier_col: str) -> Column:
    """Look up the campaign for a risk tier."""
    actions = F.create_map(
        *(F.lit(text) for pair in TIER_ACTIONS.items() for text in pair)
    )
    return F.try_element_at(actions, tier_col)


def retention_action(prediction_col: str) -> Column:
    """Return the recommended action for a predicted class, regardless of its probability."""
    return F.when(F.col(prediction_col) == 1, "retention_campaign").otherwise(
        "standard_engagement"
    )


def format_percent(probability_col: str) -> Column:
    """Format a probability as a locale-independent percentage with two decimals, e.g. ``7.50%``."""
    return F.concat(
        (F.col(probability_col) * 100).cast("decimal(5,2)").cast("string"), F.lit("%")
    )
