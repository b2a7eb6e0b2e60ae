"""Card fraud analytics on Apache Spark: data quality, features, models and monitoring."""

__version__ = "0.1.0"
