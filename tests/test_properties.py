"""Properties: deduplication against a brute-force answer, and the report's laws."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens import jobs
from staylens.operators.dedup import keep_latest
from staylens.plans import gold

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)),
                          st.one_of(st.none(), st.sampled_from(["2024-01-01", "2024-02-01", "2024-03-01"])),
                          st.integers(0, 50)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_keep_latest_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, d string, v int").repartition(parts)
    got = sorted(map(tuple, keep_latest(df, ["k"], [F.col("d").desc_nulls_first(),
                                                     F.col("v").desc()]).collect()), key=repr)
    pdf = pd.DataFrame(rows, columns=["k", "d", "v"])
    expected = []
    for _, g in pdf.groupby(pdf["k"].astype("object").where(pdf["k"].notna(), "null"), dropna=False):
        g = g.assign(has_d=g["d"].notna())
        nulls = g[~g["has_d"]]
        best = (nulls if len(nulls) else g).sort_values(["d", "v"], ascending=[False, False]).iloc[0]
        k = None if pd.isna(best["k"]) else int(best["k"])
        expected.append((k, None if pd.isna(best["d"]) else best["d"], int(best["v"])))
    assert got == sorted(expected, key=repr)


def test_report_laws(spark, small_dir):
    listings = jobs.clean_listings(spark, small_dir)
    reviews = jobs.clean_reviews(spark, small_dir)
    scored = jobs.scored_reviews_table(spark, small_dir)
    report = gold.listings_report(listings, jobs.clean_registry(spark, small_dir), scored)
    assert report.count() == listings.count()
    assert report.where(F.col("pos_reviews") + F.col("neg_reviews") > F.col("total_reviews")).count() == 0
    per_listing = {r.listing_id: r.n for r in reviews.where(F.col("review_id").isNotNull())
                   .groupBy("listing_id").agg(F.count("*").alias("n")).collect()}
    for r in report.select("listing_id", "total_reviews").collect():
        assert r.total_reviews == per_listing.get(r.listing_id, 0)


KEYS = st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source=KEYS, target=KEYS)
def test_new_key_difference_matches_brute_force(spark, source, target):
    from staylens.operators.joins import anti_join_new
    src = spark.createDataFrame([(k,) for k in source], "k int")
    tgt = spark.createDataFrame([(k,) for k in target], "k int")
    ignore_nulls = sorted(k for k in source if k is not None and k not in set(target) - {None})
    if None in target:
        not_in = []
    elif not target:
        not_in = list(source)
    else:
        not_in = [k for k in source if k is not None and k not in set(target)]
    got_default = sorted(r.k for r in anti_join_new(src, tgt, "k").collect())
    got_not_in = sorted((r.k for r in anti_join_new(src, tgt, "k", null_aware=True).collect()),
                        key=lambda x: (x is None, x or 0))
    assert got_default == ignore_nulls
    assert got_not_in == sorted(not_in, key=lambda x: (x is None, x or 0))
