"""Models trained and applied on the full dataset, using Spark ML or plain aggregations."""
