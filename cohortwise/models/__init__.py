"""Outcome models: preprocessing, training, selection, scoring, persistence and explanation."""
