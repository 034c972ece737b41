"""Exploratory data analysis: raw feed profiling, event logs and price drivers."""
