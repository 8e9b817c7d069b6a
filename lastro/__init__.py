"""Investment-fund filings on Spark: ingestion, a star schema, analytics and dashboard documents."""

__version__ = "0.1.0"
