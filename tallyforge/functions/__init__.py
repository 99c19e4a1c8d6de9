"""Scalar expression helpers. Each takes and returns Spark SQL strings for use in `selectExpr`, `where` or `F.expr`."""
