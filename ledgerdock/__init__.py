"""Manifest-driven CSV loading and account-ledger analytics on Apache Spark."""

__version__ = "0.1.0"
