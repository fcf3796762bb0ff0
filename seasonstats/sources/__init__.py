"""Readers for the raw source data."""
