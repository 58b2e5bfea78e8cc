"""Spark jobs for tariff-schedule commodity masters and export trade statistics.

Subpackages:

* ``functions`` – column expressions (depth, code composition, label tokens, value parsing).
* ``sources`` – table reads, tariff HTML extraction, API response parsing and sinks.
* ``operators`` – reusable DataFrame transformations (outline repair, hierarchy
  inheritance, quality checks, measure pairing and enrichment).
* ``plans`` – one function per report or job, each taking ``(spark, tables_dir)``.
* ``streaming`` – Structured Streaming versions of the landing and reporting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
