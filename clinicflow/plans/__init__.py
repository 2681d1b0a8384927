"""Staging models, core tables, reports, quality checks and pipeline jobs."""
