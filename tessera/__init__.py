"""tessera: Spark-native ETL and KPI jobs.

Turns raw JSON, CSV and Parquet extracts of three domains (music plays, bike
share, cell-network throughput) into checked, query-ready tables.  Every job is
a plain function over DataFrames that leaves physical planning to Catalyst.
"""

__version__ = "0.1.0"
