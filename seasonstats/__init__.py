"""Spark pipelines that turn raw baseball records into published documents and reports."""
