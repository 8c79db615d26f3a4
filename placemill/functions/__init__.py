"""Column expressions for text, numbers, JSON, opening hours and geometry.

The geometry modules build their formulas as Spark SQL strings, because nested lambdas are more
readable that way and are sent to the JVM in a single call. Their functions take column names or
other SQL expressions. Functions ending in ``_sql`` return a composable SQL string; all others
return a ``Column``.
"""
