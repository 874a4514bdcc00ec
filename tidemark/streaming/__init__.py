"""Structured Streaming jobs over landed raw-line files.

A landing folder receives one file per delivered drop file.  Streams read it with a fixed
schema and ``maxFilesPerTrigger``, so micro-batches follow file modification order, and
every sink is exactly-once across restarts: the file sink commits through its metadata
log, and ``foreachBatch`` sinks write folders or snapshots named by batch id, so a batch
replayed after a failure overwrites its own output instead of adding to it.
"""
