"""Language, sentiment score and label for each text.

Detection sums the trigram weights per key and scoring the lexicon valences, each by
its own small rows; both sums are then joined to the input. Only English texts keep
their score; every other language gets exactly 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import is_too_short
from staylens.functions.values import label_sentiment
from staylens.operators import language as lg
from staylens.operators import sentiment as st


def analyze_text(df: DataFrame, key: str, text_col: str, model: lg.LanguageModel,
                 lexicon: DataFrame, min_chars: int = 3, cleaned: bool = False) -> DataFrame:
    """The input rows with a non-null key, plus results (lang, score), detected_lang,
    sentiment_score and sentiment_label.

    Text that is NULL or shorter than ``min_chars`` non-whitespace characters is
    ('unknown', 0.0): it has no per-key rows, so the left joins leave it NULL.
    ``key`` must be unique among the input rows; ``cleaned`` says the text is
    already cleaned as the silver reviews are.
    """
    keyed = df.where(F.col(key).isNotNull())
    short = is_too_short(F.col(text_col), min_chars)
    work = keyed.where(~short).select(key, text_col)

    trigrams = lg.language_scores(work, key, text_col, model, cleaned)
    langs = trigrams.select(key, lg.best_language(trigrams, model).alias("__lang"))
    valences = st.sentiment_sums(work, key, text_col, st.broadcast_lexicon(lexicon))
    scores = valences.select(key, st.compound(F.col("__sum"), F.col("__excl")).alias("__score"))

    out = keyed.join(langs, key, "left").join(scores, key, "left")
    out = out.withColumn("detected_lang", F.coalesce(F.col("__lang"), F.lit(lg.UNKNOWN)))
    score = F.when(F.col("detected_lang") == "en",
                   F.coalesce(F.col("__score"), F.lit(0.0))).otherwise(F.lit(0.0))
    out = out.withColumn("sentiment_score", score)
    return (out.drop("__lang", "__score")
            .withColumn("results", F.struct(F.col("detected_lang").alias("lang"),
                                            F.col("sentiment_score").alias("score")))
            .withColumn("sentiment_label",
                        label_sentiment(F.col("detected_lang"), F.col("sentiment_score"))))
