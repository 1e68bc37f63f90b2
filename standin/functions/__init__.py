"""Spark SQL expression builders.

The builders return SQL strings for ``selectExpr``, so a 300-column table needs a single JVM call
where the Column API would need tens of thousands. All expressions run in generated code, without UDFs.
"""
