"""Builders for row-level and aggregate SQL expressions.

Every function takes Spark SQL expressions, usually column names, and returns one. They can be nested and used
wherever Spark accepts a SQL string: `selectExpr`, `filter`, `spark.sql`, or `pyspark.sql.functions.expr` for a
`Column`. A whole expression is sent to the JVM in one call, whereas `Column` operators need several calls each.
"""
