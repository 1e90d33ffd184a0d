"""Trade performance and portfolio risk analytics for an FX desk, built on Apache Spark."""

__version__ = "0.1.0"
