"""Spark MLlib models that train on historical folios and score later ones."""
