"""Timesheet analytics and client-registry maintenance on Spark DataFrames.

The package turns tables of booked hours, projects and staff into the numbers a
client dashboard reads: each client's trailing monthly average, each analyst's
hours for the current month, a client classification, and a versioned client
registry with monthly progress snapshots.

Layout:

* ``functions``  column expressions (dates, text folding, rounding, id parsing,
  classification) that stay inside Spark's generated code;
* ``sources``    declared-schema readers and writers for the tables and for the
  JSON state document;
* ``operators``  DataFrame-to-DataFrame building blocks (eligibility, rollups,
  registry matching and upserts, progress resolution, quality checks);
* ``plans``      the two scheduled jobs and their versioned state store;
* ``streaming``  Structured Streaming variants of the progress and audit jobs;
* ``catalog``    one ``(spark, root)`` entry per named query.
"""

from horaria.config import DEFAULT_AS_OF, JobConfig

__all__ = ["DEFAULT_AS_OF", "JobConfig"]
