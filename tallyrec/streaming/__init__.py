"""Structured Streaming jobs. Each keeps its checkpoint and tables in one folder, and resumes from there.

A *delivery* is one micro-batch, of any size. A *batch* is a fixed interval of the feed's own clock, ``received_at``.
Results depend only on batches, never on where deliveries are cut or on restarts.
"""
