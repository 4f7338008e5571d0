"""Structured Streaming jobs: fold arriving summary fetches into the warehouse,
and score arriving game states."""
