"""Scheduled runs: each reads a table folder and returns a DataFrame.

Runs take ``(spark, root)`` plus keyword parameters with the defaults of the
regular schedule (the central administrator, calendar year 2024, the clock of
the run).  Runs whose job has side outputs (logged report runs, exports, new
table versions) write them under a fresh run folder and return the result read
back from it.  Reference SQL for DuckDB that states what a run returns sits
beside the run's module as ``<name>.sql``.
"""
