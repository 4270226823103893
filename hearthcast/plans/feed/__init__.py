"""Queries over the latest readings in the release feed."""
