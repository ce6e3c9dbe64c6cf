"""Learns how good or bad words are from the rated words that they occur with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.tables import TableStore, new_run_dir

HIGHEST = 4.0


def extend_lexicon(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """A valence for every word of the reviews: (token, review_count, held_out, learned_valence).

    Words are runs of ASCII letters in ``processed_comments``, lower-cased. Lexicon tokens with an even
    number of characters are held out for testing: their valences are not used. The others keep
    theirs, and from these valences spread over the graph of reviews and words: a review is as good as
    its rated words on average, and a word as good as its reviews are beyond the usual one. Words
    that are in no such review learn from those rated before them, round by round, until no further word is
    reached; the rest have NULL.

    Each review's words are stored once as a list, laid out by review, so a round shuffles neither
    the lists nor single words but only sums per word.
    """
    store = TableStore(reviews.sparkSession, new_run_dir(reviews.sparkSession, "word-valences"))

    def by_review(df: DataFrame, name: str) -> DataFrame:
        store.replace(df, "silver", name, bucket_by="review")
        return store.read_bucketed("silver", name, "review")

    text = F.translate("processed_comments", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.array_distinct(F.regexp_extract_all(text, F.lit("[a-z]+"), F.lit(0)))
    numbered = reviews.select(F.monotonically_increasing_id().alias("review"), found.alias("tokens"))
    lists = by_review(numbered, "review_words")
    words = lists.select("review", F.explode("tokens").alias("token"))

    rated = lexicon.groupBy(F.lower("token").alias("token")).agg(F.avg("valence").alias("known"))
    held_out = F.col("known").isNotNull() & (F.length("token") % 2 == 0)
    table = store.replace(words.groupBy("token").agg(F.count(F.lit(1)).alias("review_count")).join(rated, "token", "left").select(
        "token", "review_count", held_out.alias("held_out"), F.when(~held_out, F.col("known")).alias("known"),
        F.lit(None).cast("double").alias("learned")), "gold", "word_valences")
    reached = -1
    while (linked := table.where("known IS NOT NULL OR learned IS NOT NULL").count()) > reached:
        reached = linked
        rated_words = table.where("known IS NOT NULL OR learned IS NOT NULL").select("token", "known", "learned")
        tones = by_review(words.join(rated_words, "token").groupBy("review").agg(
            F.coalesce(F.avg("known"), F.avg("learned")).alias("tone")), "review_tones")
        usual = tones.agg(F.coalesce(F.avg("tone"), F.lit(0.0))).first()[0]
        # Counting one more, usual review keeps rare words near 0.
        heard = lists.join(tones, "review").select("tone", F.explode("tokens").alias("token")).groupBy("token").agg(
            (F.sum(F.col("tone") - usual) / (F.count(F.lit(1)) + 1)).alias("heard"))
        table = store.replace(table.join(heard, "token", "left").withColumn(
            "learned", F.coalesce("learned", "heard")).drop("heard"), "gold", "word_valences")
    learned = F.when(F.abs("learned") > HIGHEST, F.signum("learned") * HIGHEST).otherwise(F.col("learned"))
    return table.select("token", "review_count", "held_out", F.coalesce("known", learned).alias("learned_valence"))
