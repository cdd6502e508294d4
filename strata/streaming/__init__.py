"""Structured Streaming jobs: activity counts, streamed payouts, incremental file loads."""
