"""Structured Streaming jobs: observations, listing feeds, archives and quote requests.

Each job reads its table as a file stream, keeps per-key state in Spark's state
store, and writes through a checkpointed query, so a stop and restart from the
same checkpoint folder neither loses nor repeats input. Jobs run until the
available input is processed (``availableNow``); the same builders run
continuously with a processing-time trigger.

For large state (one entry per observation id or per VIN) run the session with
the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on local
disk with checkpointed changelogs instead of on the JVM heap.
"""
