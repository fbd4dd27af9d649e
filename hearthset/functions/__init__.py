"""Row-level Spark SQL expressions, all evaluated inside the JVM.

Each function takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``,
``where`` or ``F.expr``. SQL strings compose inside lambdas and need a single Py4J call, whereas the
same expression built from ``Column`` operators would need thousands.
"""
