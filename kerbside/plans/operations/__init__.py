"""Operational history per vehicle: deployment cycles, status periods, anomalous rides and QR codes."""
