"""Churn model training, tuning and scoring."""
