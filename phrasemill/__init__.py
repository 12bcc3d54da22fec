"""Text analytics on Spark: cleaning, word clouds, phrase ranking, fuzzy tagging and topic labels."""

__version__ = "0.1.0"
