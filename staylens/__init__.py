"""staylens: short-term rental data jobs on Spark.

Bronze loads of dated CSV snapshots, silver cleaning and deduplication, review
language and sentiment, and the per-listing licence and revenue report, each
as a DataFrame job that runs on a Spark cluster.
"""

__version__ = "0.1.0"
