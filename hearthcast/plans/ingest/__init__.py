"""Ingest downloaded files, wide sheets and the release feed into long-format tables."""
