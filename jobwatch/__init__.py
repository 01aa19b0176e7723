"""jobwatch: monitoring of scheduled, multi-step jobs on Spark.

From a scheduler's session, activity, catalog, step and run-history tables it
finds the jobs that are running, learns how long jobs and their steps usually
take, predicts when each running job will finish, flags runs that take longer
than normal, and stores the answers as periodic snapshots in a small data mart.

Layout:

* ``functions``  column expressions (packed dates, zone-free second arithmetic,
  distributed numbering)
* ``sources``    reading the scheduler tables, conforming and ingesting them,
  and the stored snapshot mart
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      whole jobs: one capture, a backfilled series, the query jobs
* ``streaming``  Structured Streaming jobs over the poll feed and history files
"""

__version__ = "0.1.0"
