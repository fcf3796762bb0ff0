"""Streaming jobs that update tables incrementally as source files arrive.

Each job takes a session, a data root, a directory for its tables and checkpoints, and a
``Pace``. Restarted with the same directory, it resumes from its checkpoint with
exactly-once results.

Records can arrive years after their game, so no job uses a watermark, and results don't depend on
file order or batch boundaries. Without a watermark Spark never evicts state, so the state store
only holds season-level state for players and player pairs. Finer-grained data is stored in Parquet
tables partitioned by season, and each batch is merged into only the partitions it affects.
"""
