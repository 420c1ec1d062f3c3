"""Score the delay risk of truck shipments from route and weather data with Apache Spark."""

__version__ = "0.1.0"
