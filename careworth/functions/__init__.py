"""Column expressions that use only Spark built-in functions.

Each function takes column names (or any SQL expression) and returns a ``Column``. They are written
as SQL strings because Spark parses a whole expression in one JVM call, whereas each ``Column``
operator needs several.
"""
