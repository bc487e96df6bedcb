"""Scoring and forecasting models trained on historical shop and workforce data."""
