"""Structured Streaming jobs: in-service cycle feed, telemetry files, scoring requests.

Every sink is written by micro-batch id (``<sink>/batch_id=<n>``, overwritten
on replay), so a restart from the checkpoint that re-runs a batch leaves the
output unchanged. The current state of a sink is the newest batch per key.
"""
