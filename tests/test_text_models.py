"""Language detection accuracy and lexicon-score laws."""

from pyspark.sql import functions as F

from staylens import jobs
from staylens.functions.text import is_too_short
from staylens.operators import language as lg
from staylens.operators import sentiment as st
from staylens.operators.text_analysis import analyze_text


def _model(spark, source_dir):
    return jobs.language_model(spark, source_dir)


def test_held_out_accuracy(spark, small_dir):
    out = {r.lang: r for r in jobs.evaluate_language_detection(spark, small_dir).collect()}
    assert out["all"].accuracy >= 0.95
    assert sum(out[k].test_rows for k in out if k != "all") == out["all"].test_rows


def test_short_and_unknown_text(spark, small_dir):
    model = _model(spark, small_dir)
    df = spark.createDataFrame([(1, "ok"), (2, None), (3, "  a b "), (4, "~~~~~~~~")], "k long, t string")
    got = {r.k: r.detected_lang for r in lg.detect_language(df, "k", "t", model).collect()}
    assert got[1] == "unknown" and got[2] == "unknown" and got[3] == "unknown"


def test_detection_ignores_partitioning(spark, small_dir):
    model = _model(spark, small_dir)
    reviews = jobs.clean_reviews(spark, small_dir)
    a = {tuple(r) for r in lg.detect_language(reviews, "review_id", "processed_comments", model).collect()}
    b = {tuple(r) for r in lg.detect_language(reviews.repartition(5), "review_id", "processed_comments",
                                              model).collect()}
    assert a == b


def test_lexicon_laws(spark, small_dir):
    lexicon = jobs.sentiment_lexicon(spark, small_dir)
    # Invented review snippets built only from lexicon words of one polarity.
    df = spark.createDataFrame([
        (1, "great lovely clean"), (2, "dirty awful rude"), (3, "the room"), (4, "not good"),
        (5, "GREAT stay, really good!!!"), (6, "good but dirty"), (7, "hot")], "k long, t string")
    got = {r.k: r.sentiment_score for r in st.score_sentiment(df, "k", "t", lexicon).collect()}
    assert got[1] > 0.05 and got[2] < -0.05 and got[3] == 0.0 and got[4] < 0
    assert got[5] > 0.05 and -1 <= min(got.values()) and max(got.values()) <= 1
    assert got[6] < 0 and got[7] > 0.05


def test_analysis_labels_follow_language_and_score(spark, small_dir):
    out = analyze_text(jobs.clean_reviews(spark, small_dir), "review_id", "processed_comments",
                       _model(spark, small_dir), jobs.sentiment_lexicon(spark, small_dir))
    bad = out.where(((F.col("detected_lang") != "en") & ((F.col("sentiment_score") != 0.0)
                     | (F.col("sentiment_label") != "Non-English")))
                    | ((F.col("detected_lang") == "en") & (F.col("sentiment_label") == "Non-English")))
    assert bad.count() == 0
    assert out.where(F.abs("sentiment_score") > 1).count() == 0
    labels = {r[0] for r in out.select("sentiment_label").distinct().collect()}
    assert {"Positive", "Non-English"} <= labels


def test_user_text_function(spark):
    from staylens.operators.udf import apply_text_udf, register_text_udf

    def factory():
        def fn(text):
            return {"lang": "xx" if text else "unknown", "score": float(len(text or ""))}
        return fn

    df = spark.createDataFrame([(1, "abc"), (2, None)], "k long, t string")
    got = {r.k: (r.results.lang, r.results.score) for r in apply_text_udf(df, "t", factory).collect()}
    assert got == {1: ("xx", 3.0), 2: ("unknown", 0.0)}
    register_text_udf(spark, "text_len_record", factory)
    df.createOrReplaceTempView("texts")
    assert spark.sql("SELECT text_len_record(t).score AS s FROM texts WHERE k = 1").first().s == 3.0


def test_language_by_month_shares(spark, small_dir):
    out = jobs.review_language_by_month(spark, small_dir)
    sums = {r.month: r.s for r in out.groupBy("month").agg(F.sum("share").alias("s")).collect()}
    assert sums and all(abs(v - 1.0) < 1e-9 for v in sums.values())
    dated = jobs.clean_reviews(spark, small_dir).where("review_id is not null and review_date is not null").count()
    assert out.agg(F.sum("reviews")).first()[0] == dated


def test_only_negative_words_score_negative_and_only_positive_ones_positive(spark, small_dir):
    lexicon = spark.read.parquet(f"{small_dir}/sentiment_lexicon.parquet")
    words = [(r.token, r.valence) for r in lexicon.where("token rlike '^[a-z]{3,}$'").collect()]
    pairs = [(f"{a} {b}", x) for a, x in words for b, y in words if x * y > 0]
    pairs += [("never good", -1.0), ("never awful never rude dirty", -1.0)]
    texts = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(pairs)], "id long, text string")
    scores = {r.id: r.sentiment_score for r in st.score_sentiment(texts, "id", "text", lexicon).collect()}
    assert [text for i, (text, sign) in enumerate(pairs) if (scores[i] if sign > 0 else -scores[i]) <= 0.05] == []


def test_labels_are_the_same_when_the_models_are_too_large_to_broadcast(spark, small_dir, monkeypatch):
    expected = sorted(map(tuple, jobs.analyze_review_text(spark, small_dir).collect()))
    monkeypatch.setattr("staylens.operators.language.MAX_BROADCAST_BYTES", 0)
    assert sorted(map(tuple, jobs.analyze_review_text(spark, small_dir).collect())) == expected


def test_short_texts_are_those_with_few_characters_besides_whitespace(spark):
    texts = ["", " ", "ab", "a \n b", "a b c", "  a\tb\n\nc ", "\u00e9\U0001f600", "\u00e9\U0001f600!", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_too_short(F.col("t"))).collect()] == [
        t is None or len("".join(t.split())) < 3 for t in texts]
