"""reelflow: batch and streaming ETL for movie-rating data on stock PySpark.

The package turns raw catalogue, rating and tag exports into clean, typed
tables and ranked reports. Everything is expressed with the DataFrame API so
that Catalyst plans the work and it runs unchanged from a laptop to a cluster.

Layout
------
functions  column expressions: lenient casts, sentinel cleaning, time parsing
operators  DataFrame -> DataFrame building blocks: statistics, ranking,
           reshaping, keyed merge, deduplication, quality checks, models
sources    file formats, stored tables, catalog registration, keyed upsert
plans      the daily jobs and the reports built from the blocks above
streaming  Structured Streaming versions of staging and running statistics
"""

__version__ = "0.1.0"
