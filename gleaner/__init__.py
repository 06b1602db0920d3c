"""gleaner: PySpark jobs that turn messy landed records into analysis-ready tables.

Subpackages: ``sources`` (reading, writing, commit tables), ``functions``
(column expressions), ``operators`` (DataFrame operators), ``plans`` (the
jobs) and ``streaming`` (Structured Streaming jobs).
"""
