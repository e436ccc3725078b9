"""Scoring, segmentation, forecasting and recommendation models trained on the shop's data."""
