"""The jobs, as functions from tables (and parameters) to DataFrames.

* ``access``       viewer scoping and per-request access decisions
* ``ranking``      global and per-group row numbers, pages, new ids
* ``reports``      consumption and alert reports, zone figures
* ``dashboard``    dashboard panels and the assembled snapshot
* ``listings``     paged listings and lookups of readings, meters, users, alerts, reports
* ``alerts``       trailing baselines and the three consumption alert rules
* ``ingest``       validation and storage of synced and online readings
* ``maintenance``  change requests, acknowledgements, logins, constraint checks
"""
