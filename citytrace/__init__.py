"""citytrace: Spark-native analytics for simulated city-traffic telemetry.

The package prepares raw simulator traces, answers batch questions about
regions, lanes and congestion, computes windowed speed, waiting, visit and
pollution figures over historical tables and live message streams, and
trains a pollution classifier that scores both tables and streams.

Everything is a plain function over ``pyspark.sql.DataFrame`` so that jobs
compose with ``DataFrame.transform`` and Catalyst sees one logical plan.
"""

__version__ = "0.1.0"

__all__ = ["functions", "ml", "operators", "plans", "schemas", "session", "sources", "streaming"]
