"""Composed jobs: ingestion, feature building, training and scoring."""
