"""Forecasting models: loading, scoring and training."""
