"""Serving layer: build and refresh the two tables behind the endpoints, and answer logged requests."""
