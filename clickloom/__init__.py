"""Web analytics on PySpark: link graphs, request logs, alerts and visitor models.

Each layer depends only on the layers listed before it:

``functions``   column expressions
``operators``   DataFrame transformations
``sources``     readers and writers
``jobs``        batch jobs that write their results
``streaming``   streaming jobs
``plans``       predefined queries over a directory of Parquet tables
"""

__version__ = "0.1.0"
