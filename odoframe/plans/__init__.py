"""The jobs: each public function takes a Spark session and the folder holding the tables.

fleet        ping-log checks, staging, trips, daily tables, reports, rebuild
feeds        feed discovery and snapshot ingest
listings     used-car listings: cleaning, profiles, distributions, value retention
panel        regional panel: cleaning, profiles, fixed-effects forecast
rainfall     monthly rainfall calendar: reshaping, profiles, annual trends
diagnostics  residual normality across the regressions

The ``*_sql`` modules state the same results as DuckDB SQL for the tests.
"""
