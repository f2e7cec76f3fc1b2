"""Model training and inference across Spark partitions."""
