"""Statistical models, fitted on bounded-size aggregates computed in Spark."""
