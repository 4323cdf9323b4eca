"""Sentiment and engagement analytics over social posts, built on Spark.

The package reads landed post lines and class-topic messages, scores post
text against a lexicon table, labels and routes posts, keeps an append-only
archive and the current state of every post, and computes the reports that
compare the two stores.  Every job is a DataFrame plan; nothing is collected
to the driver except bounded dimension tables whose size is checked first.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
