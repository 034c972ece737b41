"""Lightweight fare, billing, demand and site selection models, fitted from Spark aggregates."""
