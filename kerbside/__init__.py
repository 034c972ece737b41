"""Kerbside: ingest, serve and analyse shared-vehicle fleet events on Spark."""

__version__ = "0.1.0"
