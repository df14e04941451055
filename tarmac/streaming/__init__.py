"""Structured Streaming jobs: continuous cleaning, scoring, delay-report merging and
daily delay rates.  Every job keeps its progress in a checkpoint below the
shared folder and can be stopped and restarted without loss or duplicates."""
