"""Delay models, trained and scored with Spark MLlib."""
