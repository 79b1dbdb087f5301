"""Holdfast: customer-retention analytics on Apache Spark.

``plans`` and ``streaming`` contain the runnable jobs. They are built from ``operators`` (DataFrame
transformations), ``functions`` (column expressions), ``models`` and ``sources``.
"""

__version__ = "0.1.0"
