"""Spark SQL expression builders.

Every function takes and returns SQL strings, so expressions are composable and work with `selectExpr`, `where`,
`F.expr` and `spark.sql`, in both batch and streaming queries. All of them compile to JVM code; none is a Python UDF.
"""
