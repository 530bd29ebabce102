"""cohortlens: Spark jobs for analysing and modelling yearly graduate-salary panels.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), composed
jobs over stored tables (``plans``) and Structured Streaming jobs
(``streaming``). Every job is declared with the DataFrame API so Catalyst can
push filters and projections into the Parquet scans and plan the shuffles.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
