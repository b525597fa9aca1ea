"""Scoring, segmentation and forecasting models that complement the rule-based checks."""
