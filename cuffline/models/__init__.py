"""Models trained on the feature tables and timelines, with Spark MLlib or in closed form."""
