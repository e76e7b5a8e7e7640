"""Credit-risk label and feature stores on Apache Spark.

``functions``  column expressions: text cleaning, strict parsing, delinquency arithmetic
``operators``  DataFrame-to-DataFrame transformations, reports and models
``sources``    extracts, versioned monthly stores, merged tables and exports
``plans``      batch jobs that combine functions, operators and sources
``streaming``  incremental updates to the same stores as new files arrive
"""

__version__ = "0.2.0"
