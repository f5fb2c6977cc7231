"""bankpulse: retail-banking customer analytics on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``sources``   -- reading the banking tables, CSV import, table and snapshot sinks
* ``functions`` -- column expressions (dates, sampling keys, revenue) and p-values
* ``operators`` -- reusable building blocks: windows, joins, sampling, statistics,
  cohort and state operators
* ``plans``     -- end-to-end analyses (lending, risk, funnels, marketing,
  experiments, income, NPS and KPI reports)
* ``streaming`` -- Structured Streaming jobs for event ingest and the card alert

Every analysis takes its dates, thresholds and seeds as arguments and leaves the
physical plan to Catalyst.
"""

__version__ = "0.1.0"
