"""vitrina: retail shop analytics as Spark DataFrame jobs.

Sales and stock reports, catalog enrichment and search, validated product
change batches with an audit trail, login resolution, schema checks and CSV
export.  Every operator maps DataFrames to DataFrames and leaves planning to
Catalyst, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
