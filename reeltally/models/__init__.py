"""Statistical rating models, each fitted on aggregates computed in Spark."""
