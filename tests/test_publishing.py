"""Tests for column pruning when retraining validates a feature extract."""

import pytest

from holdfast.errors import ValidationError
from holdfast.models.publishing import retrain
from holdfast.models.registry import ModelRegistry


def test_retrain_validates_features_without_evaluating_unused_columns(spark, out_dir):
    features_df = spark.range(4).selectExpr(
        "id % 3 AS customer_id",
        "int(id % 2) AS churned",
        "double(raise_error('computed')) AS avg_order_value",
    )
    with pytest.raises(ValidationError, match="unique_customer"):
        retrain(features_df, ModelRegistry(spark, out_dir), out_dir)
