"""lastro: a PySpark warehouse builder for registry feeds and quarterly income statements.

The package turns raw registry tables, bronze API payloads, downloaded statement
reports and toll-road file drops into cleaned silver data and a star schema with
type-2 dimensions.  Every transform is a DataFrame-to-DataFrame function built from
native Spark expressions, so Catalyst can prune, push down and generate code.
"""

__version__ = "0.1.0"
