"""replika: keep analytical copies of ERP tables current and build planning datasets on Spark.

The package is organised by role:

* ``replika.sources``   -- typed reads of source tables (lake files, JDBC) and JDBC writes.
* ``replika.functions`` -- column-level cleaning steps and the latest-row-per-key rule.
* ``replika.operators`` -- extract, bootstrap, upsert and replace loads on a versioned snapshot store.
* ``replika.plans``     -- the declared replication feeds, planning datasets, reports and the
  replication runs (sync one table, refresh batches, run log, status report).
* ``replika.streaming`` -- Structured Streaming versions of the recurring syncs.
"""

from replika.session import build_session, work_root

__all__ = ["build_session", "work_root"]
