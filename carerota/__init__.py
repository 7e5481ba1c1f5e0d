"""Spark jobs for clinical records and recurring staff tasks.

``model`` declares the tables and their rules. ``functions`` (column expressions) and ``operators``
(DataFrame transformations) are the building blocks, and ``sources`` handles all I/O. The jobs
themselves are in ``plans`` and ``streaming``; each takes a SparkSession and a directory of tables.
"""

__version__ = "0.1.0"
