"""Aligns the tokens of two tokenizers byte by byte, to carry token data from one to the other.

Places where tokens of both end cut a text into groups: the smallest stretches that both
encode by themselves. A document's byte ranges are aligned apart from each other. Each gives a
fragment with its first and last group left open, as they may go on in the neighbouring range.
Joining fragments is associative, so those of a very long document are joined in a tree of
Spark tasks, not one after another.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.encoding import RANKS_FILE, encoder
from staylens.llm.staging import in_small_batches, stage
from staylens.sources.tables import read_source

PIECES_FILE = "piece_bpe_32k.model"

# Documents longer than this many bytes are aligned in ranges of this length.
RANGE_BYTES = 2**16

# Fragments joined by one task of the tree, and ranges aligned by one task.
JOINED_FRAGMENTS = 16
TASK_RANGES = 64

# Words kept per Python worker, and as many that were kept before; each takes about 400 bytes.
CACHED_WORDS = 150_000

# No token of either tokenizer goes on over a space that follows another character and precedes
# a visible one. The bytes are those that start a visible character.
_CUT = re.compile(rb"(?<! ) (?=[!-~\xC3-\xDF\xE4-\xF4])")
_OTHER_SPACE = re.compile(rb" (?![!-~\xC3-\xDF\xE4-\xF4])")


class Fragment(NamedTuple):
    """The groups of a byte range: the open first one, the closed ones, the open last one.

    Open groups are pairs of comma-joined ids of each tokenizer. In a range without a common
    end (``ended`` is false) all tokens are in ``tail``.
    """

    ended: bool = False
    head: tuple[bytes, bytes] = (b"", b"")
    closed: bytes = b""
    tail: tuple[bytes, bytes] = (b"", b"")


def _ids(left: tuple[bytes, bytes], right: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    return tuple(b",".join(filter(None, side)) for side in zip(left, right))


def _groups(*parts: bytes | tuple[bytes, bytes]) -> bytes:
    return b";".join(filter(None, (b"|".join(filter(None, p)) if isinstance(p, tuple) else p for p in parts)))


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges together."""
    if not right.ended:
        return left._replace(tail=_ids(left.tail, right.tail))
    if not left.ended:
        return right._replace(head=_ids(left.tail, right.head))
    closed = _groups(left.closed, _ids(left.tail, right.head), right.closed)
    return Fragment(True, left.head, closed, right.tail)


class Aligned(NamedTuple):
    """A stretch of text: its numbers of tokens, its pairs of ids that end together, its fragment."""

    n_a: int
    n_b: int
    pairs: bytes
    fragment: Fragment


class Aligner:
    """Encodes words with both tokenizers and aligns their tokens."""

    def __init__(self, folder: str):
        ranks = encoder(os.path.join(folder, RANKS_FILE))
        pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES_FILE))
        self.pieces = pieces.get_piece_size()
        self._encode_a, self._encode_b = ranks.ids_of, pieces.encode
        self._tokens = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(pieces.id_to_piece, range(self.pieces)))]
        self._length_a = [len(ranks.tokens.get(i, b"")) for i in range(max(ranks.tokens) + 1)]
        self._length_b = list(map(len, self._tokens))
        self._written = [b"%d" % i for i in range(max(self.pieces, len(self._length_a)))]
        self._words, self._older_words = {}, {}

    def _align(self, text: bytes, low: int, high: int) -> Aligned | None:
        """Aligns the tokens that end after ``low`` and up to ``high``; None if bytes got lost."""
        a, b = self._encode_a(text.decode()), self._encode_b(text[1:].decode())
        if b"".join(map(self._tokens.__getitem__, b)) != text:
            return None
        ends_a = list(accumulate(map(self._length_a.__getitem__, a)))
        ends_b = list(accumulate(map(self._length_b.__getitem__, b)))
        if low or high < len(text):
            (a, ends_a), (b, ends_b) = ([side[bisect_right(ends, low):bisect_right(ends, high)] for side in (ids, ends)]
                                        for ids, ends in ((a, ends_a), (b, ends_b)))
        places_b = dict(zip(ends_b, range(1, len(b) + 1)))
        written_a, written_b = ([self._written[i] for i in ids] for ids in (a, b))
        groups, pairs, from_a, from_b = [], array("I"), 0, 0
        for place_a, end in enumerate(ends_a, start=1):
            if end in places_b:
                place_b = places_b[end]
                groups.append((b",".join(written_a[from_a:place_a]), b",".join(written_b[from_b:place_b])))
                pairs.append(a[place_a - 1] * self.pieces + b[place_b - 1])
                from_a, from_b = place_a, place_b
        tail = b",".join(written_a[from_a:]), b",".join(written_b[from_b:])
        fragment = (Fragment(True, groups[0], b";".join(map(b"|".join, groups[1:])), tail) if groups
                    else Fragment(tail=tail))
        return Aligned(len(a), len(b), pairs.tobytes(), fragment)

    def _word(self, word: bytes) -> tuple[int, int, bytes, bytes] | None:
        entry = self._older_words.get(word, False)
        if entry is False:
            found = self._align(b" " + word, 0, len(word) + 1)
            entry = found and (found.n_a, found.n_b, found.pairs, _groups(found.fragment.head, found.fragment.closed))
        if len(word) <= 100:
            if len(self._words) >= CACHED_WORDS:
                self._words, self._older_words = {}, self._words
            self._words[word] = entry
        return entry

    def align(self, text: bytes, low: int = 0, high: int | None = None) -> Aligned | None:
        """Align the tokens of ``text`` that end after byte ``low`` and up to ``high``.

        The text starts with a space, and starts and ends where no token goes on. Returns None
        if the second tokenizer's tokens don't give back the text.
        """
        high = len(text) if high is None else high
        words = _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(b" ")
        parts = []
        if words[0]:
            parts.append(self._align(words[0], low, min(high, len(words[0]))))
        elif low:
            parts.append(self._align(b" " + words[1], low, min(high, len(words[1]) + 1)))
            words = words[1:]
        cut_word = high < len(text) and len(words) > 1 and words.pop()
        entries = [self._words[w] if w in self._words else self._word(w) for w in words[1:]]
        if None in parts or None in entries:
            return None
        if entries:
            n_a, n_b, pairs, groups = zip(*entries)
            parts.append(Aligned(sum(n_a), sum(n_b), b"".join(pairs), Fragment(True, closed=b";".join(groups))))
        if cut_word is not False:
            start = len(text) - len(cut_word) - 1
            parts.append(self._align(text[start:], 0, high - start))
            if parts[-1] is None:
                return None
        whole = parts[0]
        for part in parts[1:]:
            whole = Aligned(whole.n_a + part.n_a, whole.n_b + part.n_b, whole.pairs + part.pairs,
                            join(whole.fragment, part.fragment))
        return whole


@lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(folder)


def byte_ranges(text: bytes, length: int = RANGE_BYTES) -> Iterator[tuple[bytes, int, int]]:
    """Cut a text into ranges: each with the whole words at its borders, and its place in these.

    A stretch longer than a range in which no cut is safe stays in one range.
    """
    start = low = 0
    while low < len(text):
        high = min(low + length, len(text))
        cut = _CUT.search(text, high)
        end = cut.start() if cut else len(text)
        if end - high > length:
            high = end
        yield text[start:end], low - start, high - start
        # The next range's first word is the one that its first byte lies in.
        place = text.rfind(b" ", start, high + 1)
        while place > start and not _CUT.match(text, place):
            place = text.rfind(b" ", start, place)
        start, low = max(place, start), high


def _cut_long_documents(docs: DataFrame, length: int) -> DataFrame:
    """A row per byte range of each document: (doc_id, row, part, text, low, high)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc in batch.to_pylist():
                for part, (text, low, high) in enumerate(byte_ranges(doc["text"], length)):
                    yield pa.RecordBatch.from_pylist([doc | {"part": part, "text": text, "low": low, "high": high}],
                                                     schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("part", pa.int64()), ("text", pa.binary()),
                        ("low", pa.int64()), ("high", pa.int64())])
    return docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        cut, "doc_id long, row long, part long, text binary, low long, high long")


FRAGMENT_COLUMNS = ("lost boolean, ended boolean, head_a binary, head_b binary, closed binary, tail_a binary, "
                    "tail_b binary")
_NO_TOKENS = Aligned(0, 0, b"", Fragment())


def _aligned_columns(found: list[Aligned | None]) -> dict[str, pa.Array]:
    whole = [f or _NO_TOKENS for f in found]
    return {"n_a": pa.array([f.n_a for f in whole]), "n_b": pa.array([f.n_b for f in whole]),
            "pairs": pa.array([f.pairs for f in whole], pa.binary())}


def _align_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Align each byte range; ``lost`` marks those that can't be given back from their tokens."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = aligner(folder).align
        for batch in batches:
            found = [run(*r) for r in zip(*(batch[c].to_pylist() for c in ("text", "low", "high")))]
            fragments = [(f or _NO_TOKENS).fragment for f in found]
            yield pa.RecordBatch.from_pydict(
                {c: batch[c] for c in ("doc_id", "row", "part")} | _aligned_columns(found) | {
                    "lost": pa.array([f is None for f in found]), "ended": pa.array([f.ended for f in fragments]),
                    "head_a": pa.array([f.head[0] for f in fragments]), "head_b": pa.array([f.head[1] for f in fragments]),
                    "closed": pa.array([f.closed for f in fragments]),
                    "tail_a": pa.array([f.tail[0] for f in fragments]), "tail_b": pa.array([f.tail[1] for f in fragments])})

    return ranges.mapInArrow(align, f"doc_id long, row long, part long, n_a long, n_b long, pairs binary, "
                                    f"{FRAGMENT_COLUMNS}")


def _align_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Align whole documents: (doc_id, n_a, n_b, pairs, groups_sha256)."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = aligner(folder).align
        for batch in batches:
            found = [run(text) if len(text) > 1 else None for text in batch["text"].to_pylist()]
            digests = pa.array([f and groups_digest(f.fragment) or "" for f in found], pa.string())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"]} | _aligned_columns(found) | {"groups_sha256": digests})

    return docs.mapInArrow(align, "doc_id long, n_a long, n_b long, pairs binary, groups_sha256 string")


def groups_digest(fragment: Fragment) -> str:
    """SHA-256 of a whole text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    return hashlib.sha256(_groups(fragment.head, fragment.closed, fragment.tail)).hexdigest()


def join_fragments(ranges: DataFrame, parts: int, together: int = JOINED_FRAGMENTS) -> DataFrame:
    """Join the fragments of each document's ranges, neighbours first: (row, lost, groups_sha256).

    ``parts`` is the largest number of ranges of one document; each task joins ``together``.
    """
    def join_neighbours(group: pd.DataFrame) -> pd.DataFrame:
        whole, lost = Fragment(), False
        for r in group.sort_values("part").itertuples():
            whole = join(whole, Fragment(r.ended, (r.head_a, r.head_b), r.closed, (r.tail_a, r.tail_b)))
            lost |= r.lost
        values = [group["row"].iloc[0], group["part"].min() // together, lost, whole.ended, *whole.head,
                  whole.closed, *whole.tail]
        return pd.DataFrame([values], columns=["row", "part", *fragment_names])

    fragment_names = [column.split()[0] for column in FRAGMENT_COLUMNS.split(", ")]
    fragments = ranges.select("row", "part", *fragment_names)
    while True:
        fragments = (fragments.groupBy("row", F.floor(F.col("part") / together).alias("group"))
                     .applyInPandas(join_neighbours, f"row long, part long, {FRAGMENT_COLUMNS}"))
        if parts <= together:
            break
        parts = -(-parts // together)
    # At a text's end tokens of both end, so nothing is left open.
    head_a, head_b, closed = (F.col(c).cast("string") for c in ("head_a", "head_b", "closed"))
    groups = F.concat_ws(";", F.when(head_a != "", F.concat_ws("|", head_a, head_b)), F.when(closed != "", closed))
    return fragments.select("row", "lost", F.when(F.col("lost"), "").otherwise(F.sha2(groups, 256))
                            .alias("groups_sha256"))


def pair_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """How often each pair of ids ends together in all texts: (pair, n, is_best).

    A pair is the first id times ``pieces`` plus the second. ``is_best`` marks the most frequent
    first ids of each second id.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counts = (aligned.select("pairs").mapInArrow(count, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % pieces))
    return counts.select("pair", "n", (F.col("n") == most).alias("is_best"))


def _add_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each row's pairs by n_links, n_best and count_sum.

    Of two tokens that end together, one is the end of the other. So there are fewer pairs than
    bytes in both vocabularies, about half a million, however large the corpus, and every task
    gets them all.
    """
    table = counts.toPandas().sort_values("pair")
    pairs, n, best = (table[c].to_numpy() for c in ("pair", "n", "is_best"))
    pairs = pairs.astype(np.uint32)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.searchsorted(pairs, np.frombuffer(p, np.uint32)) for p in batch["pairs"].to_pylist()]
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in kept} | {
                "n_links": pa.array([len(p) for p in places], pa.int64()),
                "n_best": pa.array([int(best[p].sum()) for p in places], pa.int64()),
                "count_sum": pa.array([int(n[p].sum()) for p in places], pa.int64())})

    kept = {c: t for c, t in aligned.dtypes if c != "pairs"}
    columns = [f"{c} {t}" for c, t in kept.items()]
    return aligned.mapInArrow(look_up, ", ".join([*columns, "n_links long", "n_best long", "count_sum long"]))


def align_tokens(docs: DataFrame, folder: str, range_bytes: int = RANGE_BYTES,
                 together: int = JOINED_FRAGMENTS) -> DataFrame:
    """How the tokens of two vocabularies in ``folder`` lie on each other in every document.

    Per row of ``docs`` (``doc_id``, ``text``; other columns are ignored, repeated rows are
    kept): ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` pairs of tokens that end together, ``n_best``
    of these that are the most frequent choice for their second id in all texts, ``count_sum`` over their
    frequencies, and ``groups_sha256`` of the groups' ids. NULL or empty texts, and texts that their
    tokens don't give back, have zeros and ''.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).cast("binary").alias("text"))
    texts = in_small_batches(texts)
    is_long = F.octet_length("text") > range_bytes
    short = stage(_align_documents(texts.where(~is_long), folder), "aligned-texts")

    ranges = stage(_cut_long_documents(texts.where(is_long), range_bytes), "byte-ranges")
    size = ranges.agg(F.count("*").alias("ranges"), F.coalesce(F.max("part") + 1, F.lit(0)).alias("parts")).first()
    spread = ranges.repartition(1 + size.ranges // TASK_RANGES, "row", "part")
    ranges = stage(_align_ranges(spread, folder), "aligned-ranges")
    digests = join_fragments(ranges, size.parts, together)

    pieces = aligner(folder).pieces
    kept = ranges.join(digests.where("NOT lost").select("row", "groups_sha256"), "row")
    lost = ranges.where("part = 0").join(digests.where("lost").select("row"), "row", "left_semi")
    long = kept.select("doc_id", "row", "n_a", "n_b", "pairs", "groups_sha256")
    counts = pair_counts(short.select("pairs").unionByName(kept.select("pairs")), pieces)
    counts = stage(counts, "pair-counts")
    sums = [F.sum(c).alias(c) for c in ("n_a", "n_b", "n_links", "n_best", "count_sum")]
    long = _add_link_counts(long, counts).groupBy("row", "doc_id", "groups_sha256").agg(*sums).drop("row")
    zeros = lost.select("doc_id", F.lit("").alias("groups_sha256"), *[
        F.lit(0).cast("long").alias(c) for c in ("n_a", "n_b", "n_links", "n_best", "count_sum")])
    found = _add_link_counts(short, counts).unionByName(long).unionByName(zeros)
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
                        "count_sum", "groups_sha256")


def align_corpus_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary on every text of ``documents``."""
    return align_tokens(read_source(spark, source_dir, "documents"), os.environ["TOKENIZER_DIR"])
