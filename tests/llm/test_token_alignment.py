"""Token alignment against both tokenizers' own output, whole and in byte ranges."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from staylens.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["Plain words, and more words.", "  two spaces  first and  last  ", "line\n\n next\t tab \n", "ein Über-Wort für Ärger",
       "漢字だけの文章には空白がない", "a b 　c   d", "nul\x00 and \x1c sep", "<|endoftext|> <s> </s> <0x41>", "▁ lost",
       " ", "x", "\n", "emoji 🙂🙃 end", "don't I'll we've 123 4567", "trailing "]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def _byte_of():
    """The bytes that the byte-level vocabulary's characters stand for."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _expected(docs, tokenizers):
    a, b = tokenizers
    byte_of, rows, count = _byte_of(), [], Counter()
    for doc_id, text in docs:
        text = text or ""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids
        ids_b = b.encode(text)
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                   for p in map(b.id_to_piece, ids_b)]
        whole = (" " + text).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            rows.append((doc_id, 0, 0, [], ""))
            continue
        ends = [[sum(map(len, side[:i + 1])) for i in range(len(side))] for side in (bytes_a, bytes_b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        links = [(ids_a[ends[0].index(e)], ids_b[ends[1].index(e)]) for e in common]
        groups = ";".join("|".join(",".join(str(i) for i, e in zip(ids, side) if low < e <= high)
                                   for ids, side in zip((ids_a, ids_b), ends))
                          for low, high in zip([0, *common], common))
        count.update(links)
        rows.append((doc_id, len(ids_a), len(ids_b), links, hashlib.sha256(groups.encode()).hexdigest()))
    most = defaultdict(int)
    for (_, id_b), n in count.items():
        most[id_b] = max(most[id_b], n)
    return sorted(((doc_id, n_a, n_b, len(links), len(links), sum(count[x] == most[x[1]] for x in links),
                    sum(count[x] for x in links), digest) for doc_id, n_a, n_b, links, digest in rows), key=repr)


def test_equals_both_tokenizers(spark, tokenizers):
    # Long texts are cut in many ranges and joined in several rounds; this also holds without spaces.
    source = random.Random(4)
    words = ["alpha", "beta,", "γάμμα", "über", "x", "\n", " ", "unbelievable", "漢字", "...", "42nd"]
    docs = list(enumerate([*ODD, None, ""]))
    docs += [(100 + i, " ".join(source.choices(words, k=n))) for i, n in enumerate((5, 40, 300, 3000))]
    docs += [(200, "無" * 900), (201, "ab" * 700), (202, "▁" + " word" * 500), (7, ODD[7]), (None, "no id"), (2**60 + 1, "big")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_a int")
    got = ta.align_tokens(df, FOLDER, range_bytes=199, together=4)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(docs, tokenizers)


def test_fragments_join_in_any_order():
    aligner = ta.Aligner(FOLDER)
    words = ["Unbelievably,", "straightforward", "tokenisation", "über-long", " Wörter", "misaligns\n", "hexaflexagons"]
    text = (" " + " ".join(random.Random(3).choices(words, k=200))).encode()
    whole = aligner.align(text)
    fragments = [aligner.align(*r).fragment for r in ta.byte_ranges(text, 13)]
    assert len(fragments) > 5
    assert any(f.tail != (b"", b"") for f in fragments)
    left = reduce(ta.join, fragments, ta.Fragment())
    right = reduce(lambda later, earlier: ta.join(earlier, later), reversed(fragments))
    assert ta.groups_digest(left) == ta.groups_digest(right) == ta.groups_digest(whole.fragment)


def test_empty_table(spark):
    assert ta.align_tokens(spark.createDataFrame([], "doc_id long, text string"), FOLDER).collect() == []
