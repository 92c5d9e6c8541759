"""Near-real-time sales analytics on Spark.

The package copies new and changed rows of nine marketplace tables into
append-only landing tables with Structured Streaming, conforms them to
declared schemas, resolves each key to its newest version, reconciles the
copy against its source and serves sales marts as DataFrames and SQL views.
"""

from martsync.specs import SPECS, TableSpec, spec

__all__ = ["SPECS", "TableSpec", "spec"]
