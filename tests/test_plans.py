"""Plan shapes: no Python evaluation in the text pass, no cartesian products, pruned scans."""

import string
from dataclasses import replace

from pyspark.sql import functions as F

from staylens import jobs
from staylens.operators.language import TRIGRAMS_PER_ROW, language_scores
from staylens.operators.sentiment import bare, text_tokens
from staylens.operators.text_analysis import analyze_text
from staylens.plans import gold


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_pass_stays_in_the_jvm(spark, small_dir):
    out = analyze_text(jobs.clean_reviews(spark, small_dir), "review_id", "processed_comments",
                       jobs.language_model(spark, small_dir), jobs.sentiment_lexicon(spark, small_dir),
                       cleaned=True)
    plan = _plan(out)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_detection_compares_trigrams_as_numbers(spark, small_dir):
    model = jobs.language_model(spark, small_dir)
    texts = spark.createDataFrame([(1, "the guest house"), (2, "la maison"), (3, "")], "k long, t string")
    scores = language_scores(texts, "k", "t", model)
    plan = _plan(scores)
    assert "crc32" in plan and "regexp_extract_all" not in plan
    known = {r[0] for r in model.weights.select("trigram").collect()}
    expected = {r.k: n for r in texts.collect()
                if (n := sum(f" {r.t} "[i:i + 3] in known for i in range(len(r.t))))}
    assert {r.k: r.known_trigrams for r in scores.collect()} == expected


def test_neighbouring_trigrams_are_added_up_before_the_aggregation(spark, small_dir):
    model = jobs.language_model(spark, small_dir)
    text = "the guest house"
    texts = spark.createDataFrame([(n, text[:n]) for n in range(len(text) + 1)], "k long, t string")
    scores = language_scores(texts, "k", "t", model)
    assert _plan(scores).count("BroadcastHashJoin") == TRIGRAMS_PER_ROW > 1
    # Weights too large to broadcast are looked up one by one, with the same sums.
    large = replace(model, weight_rows=10**9)
    assert not large.fits_broadcast
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, language_scores(texts, "k", "t", large).collect()))


def test_texts_are_split_into_tokens_once(spark):
    texts = spark.createDataFrame([(1, "A (lovely) stay, but :) noisy!"), (2, "a"), (3, "")], "k long, t string")
    words = text_tokens(texts, "k", "t")
    assert "size(filter" not in _plan(words)
    assert [r.tok for r in words.orderBy("pos").collect()] == ["lovely", "stay", "but", ":)", "noisy"]
    tokens = [a + b + c for a in string.printable[:95] for b in ("", "x", "xyz") for c in ("", ".", "{", "0", "Z")]
    both = spark.createDataFrame([(t,) for t in tokens], "t string").select(
        "t", bare(F.col("t")).alias("few"), bare(F.col("t"), every_token=True).alias("every"))
    assert both.where("few <> every").count() == 0


def test_report_plan(spark, small_dir):
    report = gold.listings_report(jobs.clean_listings(spark, small_dir), jobs.clean_registry(spark, small_dir))
    plan = _plan(report)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ReadSchema: struct<_id:bigint,operator_registration_number:string>" in plan
