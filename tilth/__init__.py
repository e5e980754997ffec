"""tilth: conservation-practice acreage tables on Spark.

Turns exports on cover crops and tillage (per watershed, per crop reporting
district, published state summaries and a cost-share ledger) into
analysis-ready acreage tables.  Every job is a composition of DataFrame
operations, so Catalyst prunes columns, pushes filters to the scan and plans
partial aggregation before each shuffle.

Subpackages:

* ``functions``  column expressions: number parsing, strict sums, rounding,
  label classes, code checks, CSV field splitting.
* ``operators``  table operators: strict group collapse, null-safe joins,
  pivot with a duplicate guard, sorting by level.
* ``sources``    readers of the export tables, raw export lines and CSV
  folders, and the CSV/table/export sinks.
* ``plans``      the jobs themselves (watershed, state, cost share, quality
  reports, file ingestion, panels, incremental upserts).
* ``streaming``  Structured Streaming versions of the watershed and
  cost-share jobs.
"""
