"""Ready-to-run jobs: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding one ``{table}.parquet`` per shop table.  The SQL
constants beside the jobs state in DuckDB's dialect what each job returns,
over views named after the raw tables; the tests compare the two.
"""
