"""Staging and transforming the tables of a catalog-driven data pipeline on Spark."""

__version__ = "0.1.0"
