"""Structured Streaming jobs: per-batch ingest with ``foreachBatch`` into a
write-once ``BatchStore``, running counts in complete mode, and file sinks with
checkpoints. Every job drains its source with ``trigger(availableNow=True)`` and
resumes from its checkpoint when started again with the same folder."""
