"""Spark jobs for account, login and favorite-movie data.

The package turns the request-at-a-time rules of an account service (register,
log in with a lockout, unblock, delete, add a favorite) and its record exporters
into DataFrame jobs over whole tables and request feeds:

* ``functions``  column expressions (role codes, validation, record rendering)
* ``operators``  DataFrame-to-DataFrame building blocks (joins, replays, ids)
* ``sources``    readers and writers (Parquet snapshots, JSON, JDBC, schema evolution)
* ``sinks``      gzip tab-separated and JSON exports
* ``plans``      whole queries that read stored tables and return a result
* ``streaming``  the same rules applied to live feeds with checkpointed state
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
