"""Forecasting, scoring and segmentation models trained on payment data."""
