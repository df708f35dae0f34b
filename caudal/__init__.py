"""caudal: water-meter analytics on Apache Spark.

The package ingests rural water-meter readings (in bulk or as a stream), raises
consumption alerts, maintains the meter, user and zone tables, and produces the
consumption and alert reports, dashboard figures and CSV/JSON exports a water
committee works from.  Every job is a DataFrame (or Structured Streaming) plan:

* ``caudal.schema``      declared table schemas and the ``Viewer`` of a request
* ``caudal.sources``     typed table scans, sync-payload parsing, table writers, exports
* ``caudal.functions``   column expressions: exact means, periods, labels, numeric text
* ``caudal.operators``   the jobs: listings, reports, dashboard, alerts, ingest, maintenance
* ``caudal.streaming``   continuous ingest, alerting and dashboard counters
* ``caudal.plans``       scheduled runs that read a table folder and return a DataFrame
"""

from caudal.schema import Viewer

__all__ = ["Viewer"]
