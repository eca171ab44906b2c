"""Reusable expressions. All except the XML line parser use built-in functions that run in the JVM.

Apart from the parsers, they take and return SQL strings for ``selectExpr``, ``where`` and ``expr``.
This sends a whole expression to Spark in one call, whereas the ``Column`` API needs a dozen calls
per operator. For a dump's 78 columns, that takes milliseconds instead of seconds.
"""
