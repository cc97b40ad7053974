"""SQL expression builders for parsing, exact arithmetic, dates and business rules.

Each function takes and returns Spark SQL expression strings. Use the result in ``selectExpr``,
``where`` or ``spark.sql``, or convert it to a Column with ``pyspark.sql.functions.expr``.
An expression of any size is sent to the JVM in a single call, which keeps plan construction fast.
"""
