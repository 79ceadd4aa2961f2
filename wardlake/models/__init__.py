"""Prediction, segmentation and scoring models trained on hospital data."""
