"""Segmentation, prediction and recommendation models trained on the cleaned data."""
