"""Build and curate datasets of room photos with Spark.

``functions`` provides SQL expressions, ``sources`` provides readers and writers, ``operators`` provides
DataFrame transformations, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""

__version__ = "0.1.0"
