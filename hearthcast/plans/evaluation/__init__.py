"""Evaluate logged forecasts against actual price movements."""
