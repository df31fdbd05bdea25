"""Jobs: each reads input tables from a folder and returns its result DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
input tables.  The jobs are compositions of the operators in
:mod:`kestrel.operators`; some modules also carry reference SQL (``*_SQL``
constants) that states the same result for an independent engine.
"""
