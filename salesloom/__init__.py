"""Sales, budget, forecast and market analytics on Apache Spark."""
