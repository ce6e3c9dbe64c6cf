"""Finds licence wording in texts by an index of rare words and their places.

Each known wording is indexed by its words that are rarest in the corpus, with their places in
it. A text's rare licence words are looked up there; those that agree on where the wording would
begin point to a candidate, whose key phrases must then stand in the text word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.staging import in_small_batches
from staylens.llm.terms import terms_of
from staylens.sources.tables import read_source

# Phrases that give a label wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@dataclass(frozen=True)
class Wording:
    """A licence's typical words and the phrases in them that must be there to tell it."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    words: list[bytes] = field(init=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "words", terms_of(self.text.encode()))


WORDINGS = (
    Wording("agpl", "the GNU Affero General Public License", ("affero general public license",)),
    Wording("apache", "licensed under the Apache License, Version 2.0", ("apache license",)),
    Wording("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
            ("redistribution and use in source", "binary forms")),
    Wording("bsd", "released under the BSD license", ("bsd license",)),
    Wording("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
    Wording("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
    Wording("cc0", "dedicated to the public domain under CC0 1.0 Universal", ("cc0 1 0",)),
    Wording("gpl", "This program is free software: you can redistribute it and/or modify it", ("redistribute it and or modify it",)),
    Wording("lgpl", "the GNU Lesser General Public License", ("lesser general public license",)),
    Wording("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy",
            ("permission is hereby granted", "free of charge")),
    Wording("mit", "released under the MIT License", ("mit license",)),
    Wording("mpl", "subject to the terms of the Mozilla Public License", ("mozilla public license",)),
)

# Words by which a wording is indexed, and the share of them that must agree on its place.
INDEXED_WORDS = 4
AGREEING_SHARE = 0.5


def _place(phrase: list[bytes], words: list[bytes]) -> int:
    """Where a phrase first stands in a wording."""
    return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


class RareWordIndex:
    """Postings of the rarest words of each wording; ``holders`` counts the texts with each word."""

    def __init__(self, holders: dict[bytes, int], wordings: tuple[Wording, ...] = WORDINGS):
        self.wordings = [Wording(label, phrase, (phrase,)) for phrase, label in PHRASES.items()] + list(wordings)
        self.phrases = len(PHRASES)
        self.postings, self.needed, self.keys = defaultdict(list), [], []
        for number, wording in enumerate(self.wordings):
            # One word finds every place of a phrase, as all its words must follow anyway.
            size = 1 if number < self.phrases else INDEXED_WORDS
            rarest = sorted(set(wording.words), key=lambda w: (holders.get(w, 0), w))[:size]
            for place, word in enumerate(wording.words):
                if word in rarest:
                    self.postings[word].append((number, place))
            self.needed.append(max(1, round(AGREEING_SHARE * len(rarest))))
            phrases = [terms_of(p.encode()) for p in wording.key_phrases]
            self.keys.append([(_place(p, wording.words), p) for p in phrases])

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """Yield each wording found: its number, where it begins, and the share of its words in place."""
        postings = self.postings
        votes = Counter((number, at - place) for at, word in enumerate(words) if word in postings
                        for number, place in postings[word])
        for (number, start), count in votes.items():
            # The wording may begin before the text does, if its key phrases are there.
            if count >= self.needed[number] and all(
                    start + place >= 0 and words[start + place:start + place + len(phrase)] == phrase
                    for place, phrase in self.keys[number]):
                wording = self.wordings[number].words
                same = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(wording))
                yield number, start, same / len(wording)


def licence_word_holders(texts: DataFrame) -> dict[bytes, int]:
    """In how many of the ``texts`` each word of the known wordings stands."""
    known = {w for wording in WORDINGS for w in wording.words} | {w for p in PHRASES for w in terms_of(p.encode())}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                held.update(known.intersection(terms_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())],
                                         ["word", "n"])

    # At most one row per word of the wordings above.
    counts = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


SCAN_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
               "labels string, score double")


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licence wording in each whole text of ``docs``; other columns are ignored.

    ``n_base`` counts the places of the plain phrases, ``first_word`` and ``last_word`` are the first
    and last of these as word numbers from 0, and ``base_labels`` their labels; ``labels`` adds those of the
    longer wordings. ``score`` is the largest share of a wording that stands in the text. NULL and
    empty texts have no words, and repeated rows are scanned each.
    """
    texts = in_small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                         F.coalesce("text", F.lit("")).cast("binary").alias("text")))
    index = RareWordIndex(licence_word_holders(texts))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                words = terms_of(text)
                found = list(index.find(words))
                places = [start for number, start, _ in found if number < index.phrases]
                base = {index.wordings[number].label for number, _, _ in found if number < index.phrases}
                labels = {index.wordings[number].label for number, _, _ in found}
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted(base)), ",".join(sorted(labels)), max((f[2] for f in found), default=0.0)))
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)], names)

    names = [c.split()[0] for c in SCAN_SCHEMA.split(", ")]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    return texts.mapInArrow(scan, SCAN_SCHEMA)


def scan_corpus_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence wording in every text of ``documents``."""
    return scan_licences(read_source(spark, source_dir, "documents"))
