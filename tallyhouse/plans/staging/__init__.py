"""Staging ingestion: loads, reject handling, merges, corrections and storage layouts."""
