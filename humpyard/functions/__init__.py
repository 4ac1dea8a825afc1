"""Column expressions for cell parsing, key comparison, calendar periods and traffic measures.

Expressions applied to dozens of columns at once are built as SQL strings for ``selectExpr`` or
``expr``. This produces the same query plan as ``Column`` objects, but needs one JVM call instead
of thousands.
"""
