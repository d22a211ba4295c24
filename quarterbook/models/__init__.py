"""Small models trained with Spark's built-in estimators on data pre-aggregated by filer or title."""
