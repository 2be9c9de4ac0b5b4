"""Vaccination-coverage analytics on Apache Spark.

The package turns raw public-health inputs (catalog answers, web pages, fetched
dose archives, dose records as text, population answers and dimension tables)
into trusted dose tables, a refined coverage fact, quality reports and models.
Every operator is a function from DataFrames to a DataFrame; the jobs in
:mod:`vaxcover.plans` wire them to a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
