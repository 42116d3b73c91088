"""consentlake: Spark jobs for personal data that people share with a company by consent.

The package turns landed API pages, change feeds and webhook deliveries into typed tables,
keeps each person's current data up to date, checks and protects values in bulk, and
routes workflow runs. Every job is a function from DataFrames to DataFrames; the
``plans`` package wires the jobs to tables stored as Parquet.
"""

__version__ = "0.1.0"
