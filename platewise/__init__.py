"""platewise: link food venues to food-safety inspections and enrich them, on Spark.

The package is organised by role:

* ``functions``  -- Column -> Column expressions (text folding, WKB points, JSON paths).
* ``operators``  -- DataFrame -> DataFrame building blocks (spatial join, linkage, budgets,
  quality checks, enrichment, mart).
* ``sources``    -- snapshot archives, raw tables, append-only response logs.
* ``streaming``  -- Structured Streaming jobs over the response logs.
* ``plans``      -- whole jobs that bind the operators to the raw tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
