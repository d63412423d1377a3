"""eventide: event-stream and changelog analytics as Spark DataFrame jobs.

The package turns raw feeds (activity logs, message-topic records, change-data-capture
envelopes, pipe-delimited changelog files) into typed tables, and offers the time-aware
operators that work on them: as-of, interval, window and session joins; changelog folding;
windowed, running and expiring aggregates; top-N and deduplication; watermark-based
lateness handling; and keyed stateful streaming jobs.

Layout:
  sources/    readers and parsers that turn raw records into typed rows plus a quarantine
  functions/  column expressions (time conversion, window bounds, changelog weights)
  operators/  generic DataFrame -> DataFrame operators (joins, scans, windows, ranking, ...)
  plans/      named jobs over the shop, cinema, search and activity tables
  streaming/  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
