"""Licence wording found by the rare-word index, against a plain scan of every word."""

import random
import re

from staylens.llm import license_scan as ls
from staylens.llm.terms import terms_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _base(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in ls.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def _scan(spark, texts):
    df = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, labels string")
    return {r.doc_id: r for r in ls.scan_licences(df).collect()}


def test_phrases_equal_a_plain_scan(spark):
    source = random.Random(8)
    words = ["cc", "by", "BY", "general", "Public", "license", "all", "rights", "reserved", "ünder", "the", "x.", "7\n"]
    texts = [(i, " ".join(source.choices(words, k=source.randint(0, 400)))) for i in range(200)]
    texts += [(900, None), (901, ""), (902, "cc-by, CC_BY; ccby"), (903, "All rights\x00reserved" * 3), (904, "all rights reserved " * 5000)]
    got = _scan(spark, texts)
    assert len(got) == len(texts)
    for doc_id, text in texts:
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _base(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


def test_wordings_are_told_apart_and_clean_texts_left_alone(spark):
    # Made-up texts around typical licence lines.
    mit = ("Copyright 2020. Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files")
    got = _scan(spark, [
        (1, "Licensed under the Apache License, Version 2.0."), (2, "x " * 50 + mit),
        (3, "It is GNU Lesser General Public License code"), (4, "Licensed under CC BY-NC 4.0."),
        (5, "The apache helicopter has a pilot license, and permission is free."),
        (6, "Released under the MIT License. All rights reserved."), (7, "a licence to use this software is granted to you")])
    assert {k: r.labels for k, r in got.items()} == {
        1: "apache", 2: "mit", 3: "gpl,lgpl", 4: "cc-by,cc-by-nc", 5: "", 6: "mit,reserved", 7: ""}


def test_every_wording_finds_itself():
    index = ls.RareWordIndex({})
    for wording in ls.WORDINGS:
        assert wording.label in {index.wordings[n].label for n, _, _ in index.find(terms_of(wording.text.encode()))}


def test_empty_table(spark):
    assert _scan(spark, []) == {}
