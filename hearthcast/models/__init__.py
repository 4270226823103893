"""Classifiers and time-series utilities for fitting, tuning and explaining them."""
