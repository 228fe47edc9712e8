"""beaconspark: app start-up analytics and document search as Spark jobs.

Two workloads share one library of DataFrame-to-DataFrame transforms:

* Device activity. Raw JSON start-up records are decoded into typed log rows,
  reduced to one row per device per day (the DAU table), and reported as daily,
  hourly and new-device counts. The same transforms run in batch and inside a
  Structured Streaming job.
* Document collections. Bodies are upserted by id, and collections are
  filtered, text-matched, BM25-ranked, paged and faceted.

Subpackages: ``functions`` (column expressions), ``sources`` (table and stream
readers and writers), ``operators`` (transforms), ``streaming`` (stream jobs)
and ``plans`` (ready-made jobs over a folder of tables).
"""

from beaconspark.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
