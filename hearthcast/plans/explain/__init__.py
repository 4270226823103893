"""Explain the models through feature importance, correlation and drift."""
