"""staffline: workforce data loads, reports and message screening on Spark.

The package is a library of DataFrame -> DataFrame functions plus thin
entry points that read the stored tables.  Layout:

- ``functions``: column expressions (UTC days, strict date parsing,
  message tokens, exact money arithmetic).
- ``operators``: reusable relational building blocks (keep-first,
  merges, calendars, sessions).
- ``sources``: table and file readers, file manifests and sinks.
- ``plans``: the domain jobs (staff, tenure, leave, reports, messages,
  strikes, data quality, insights).
- ``streaming``: Structured Streaming versions of the message and leave jobs.
- ``queries``: one function per named query, taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
