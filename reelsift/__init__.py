"""reelsift: cleaning and analysis of messy film catalogues on Apache Spark.

The package is a set of plain functions that take and return lazy Spark
DataFrames.  ``functions`` holds column expressions (lenient typing, tag
splitting, word splitting, rounding), ``operators`` the reusable DataFrame
operators, ``sources`` the readers, ``plans`` the end-to-end jobs and
``streaming`` the incremental versions of some jobs.
"""

__version__ = "0.1.0"
