"""Customer risk scoring and app review analytics on Apache Spark."""
