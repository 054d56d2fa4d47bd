"""Structured Streaming jobs: readings ingest, alerts, live occupancy, registry and extract upkeep.

Each stream keeps its progress in a checkpoint folder and writes through either a file sink
(exactly-once by the sink's log) or ``foreachBatch`` into folders keyed by batch id, which a
replayed batch overwrites, so a restart neither duplicates nor loses rows.
"""
