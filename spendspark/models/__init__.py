"""Forecasting, detection and classification models trained on billing history."""
