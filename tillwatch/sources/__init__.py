"""Data sources and sinks: input tables, queues, keyed tables and snapshots."""
