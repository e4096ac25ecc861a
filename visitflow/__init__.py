"""visitflow: turn folders of clinic booking CSV exports into daily appointment counts.

The package is organised by the shape of the work:

* ``functions`` -- ``Column -> Column`` helpers (null tokens, id and clinic
  normalisation, mixed-format timestamp parsing, weekday names).
* ``sources`` -- readers for the landing folder (file listing, CSV rows) and for
  the parquet tables that describe it.
* ``operators`` -- ``DataFrame -> DataFrame`` steps: file checks, row cleaning,
  conflict detection, reports and approximate profiles.
* ``plans`` -- the stateful jobs: the table store, ingest runs and alerts.
* ``streaming`` -- Structured Streaming versions of the ingest and live counts.
* ``jobs`` -- ready-made ``(spark, tables_dir)`` entry points over a folder of
  parquet tables.
"""

__version__ = "0.1.0"
