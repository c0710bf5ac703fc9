"""Build address registries from landed irrigation schedules with Apache Spark."""

__version__ = "0.1.0"
