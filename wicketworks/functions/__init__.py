"""Expression builders: typed JSON readers, cricket definitions, measures and calendar attributes.

Expressions are Spark SQL strings, so DataFrame code and hand-written SQL share the same definitions, and an
expression of any size reaches the JVM in a single call. `expressions.aliased_columns` converts them to columns.
"""
