"""Dashboard metrics by vehicle, deployment cycle, day and map cell."""
