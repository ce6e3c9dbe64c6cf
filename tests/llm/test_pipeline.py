"""The corpus pipeline on a small made-up corpus with known junk and copies."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm.mixing import word_count
from staylens.llm.staging import stage


def test_each_stage_does_its_part(spark, tmp_path):
    source = random.Random(12)
    words = ["the", "house", "river", "walked", "quiet", "morning", "and", "people", "found", "garden", "old", "bridge",
             "with", "letters", "summer", "answered", "slowly", "market", "window", "stone"]

    def prose():
        return " ".join(" ".join(source.choices(words, k=12)).capitalize() + "." for _ in range(8))

    good = [prose() for _ in range(90)]
    junk = ["".join(source.choices("$#@!%^&*<>{}|~0123456789 ", k=400)) for _ in range(40)]
    near = [text + " Indeed so." for text in good[:10]]
    texts = good + junk + good[:15] + near + [None, ""]
    rows = [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 90), 0) for i in range(130) if i % 2], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, apply in corpus_pipeline.STAGES:
        before, docs = docs, stage(apply(spark, docs, str(tmp_path)), "test")
        kept[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
    ids = {name: [r.doc_id for r in df.select("doc_id").collect()] for name, df in kept.items()}
    assert not set(range(90, 130)) & set(ids["quality"]) and set(range(90)) <= set(ids["quality"])
    texts_left = [r.text for r in kept["exact copies"].collect()]
    assert len(texts_left) == len(set(texts_left)) and set(good) <= set(texts_left)
    # Of each text and its longer version one is left, and no other text goes.
    assert len(ids["near copies"]) == len(ids["exact copies"]) - 10
    n_words = [df.agg(F.sum(word_count(F.col("text")))).first()[0] for df in (kept["near copies"], kept["mixture"])]
    assert abs(n_words[0] - n_words[1]) <= 4
    assert set(ids["packing"]) == set(ids["mixture"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.agg(F.sum("length")).first() == kept["packing"].agg(F.sum("length")).first()
