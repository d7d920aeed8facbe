"""Batch jobs that persist their output: loads, reports, recommendation publishing and incremental table refreshes."""
