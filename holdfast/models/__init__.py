"""Churn model training, persistence, registration and scoring."""
