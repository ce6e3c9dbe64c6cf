import pytest
from pyspark.sql import functions as F

from staylens.llm import mixing
from staylens.llm.mixing import mix, mixed_documents, word_count
from staylens.llm.quality import ACCEPT_SCORE, score_corpus, text_features, train


def shared_by_weight(sizes):
    """Targets by repeated sharing: sources above three times their size stop there."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        left = total - sum(fixed.values())
        open_weight = sum(w for s, w in weight.items() if s not in fixed)
        share = {s: left * w / open_weight for s, w in weight.items() if s not in fixed}
        over = {s: 3 * sizes[s] for s, x in share.items() if x > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def test_mix_meets_the_targets(spark):
    rows = [(i, "w " * (i % 37), [None, "", "a", "b", "big", "é"][min(i % 11, 5)], "x") for i in range(400)]
    rows += [(1000, None, "empty", "x"), (7, "w " * 7, "big", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    got = mix(docs)
    targets = {r.source: r for r in got.groupBy("source").agg(F.max("target").alias("target"),
                                                             F.sum("taken").alias("taken")).collect()}
    for source, target in shared_by_weight(sizes).items():
        assert targets[source].target == pytest.approx(target)
        assert abs(targets[source].taken - target) <= 1
    assert got.where("taken > 3 * size").count() == 0
    words = mixed_documents(docs).groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()
    assert {r.source: r.n for r in words} == {s: r.taken for s, r in targets.items() if r.taken}
    assert mix(docs.limit(0)).count() == 0


def test_slots_of_the_key_order_are_even_for_all_weights(spark):
    # Nine of ten documents have the lowest weight, so their keys are ten times as large.
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, 10).otherwise(1).alias("tenths"),
                                      ((F.xxhash64("id") % 10**6 + 10**6 + 0.5) / (2 * 10**6)).alias("uniform"))
    keyed = rows.withColumn("key", -F.log("uniform") * 10 / F.col("tenths"))
    counts = F.array(*map(F.lit, [18_000, 0, 0, 0, 0, 0, 0, 0, 0, 2_000]))
    slots = keyed.groupBy(F.floor(20 * mixing._key_order(F.col("key"), counts, F.lit(20_000)))).count().collect()
    assert len(slots) == 20 and all(850 < r["count"] < 1150 for r in slots)


def test_held_out_documents_are_told_apart(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", "quality")
    held_out = score_corpus(spark, small_dir).where("held_out").join(labels, "doc_id").collect()
    assert held_out and sum(r.predicted == r.quality for r in held_out) >= 0.9 * len(held_out)


def test_without_both_kinds_of_labels_all_is_accepted(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([(1, 1), (2, 1), (3, None)], "doc_id long, quality int"))
    scores = docs.select(model.score(text_features("text")).alias("s")).collect()
    assert all(r.s == pytest.approx(ACCEPT_SCORE) for r in scores)
