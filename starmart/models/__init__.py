"""Prediction, forecasting and segmentation models trained on order data."""
