"""Reusable DataFrame operators: cleaning, encoding, splitting, metrics, merges."""
