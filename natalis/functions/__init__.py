"""Row-level and aggregate expressions that use only Spark built-in functions.

Expressions are Spark SQL strings, so the same definition works in ``selectExpr``, ``where`` and
the bodies of SQL UDFs.
"""
