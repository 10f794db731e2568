"""Game telemetry on Spark: parse history logs and tech files into a fact table and report on it."""

__version__ = "0.1.0"
