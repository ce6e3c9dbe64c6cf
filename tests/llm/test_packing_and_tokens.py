import os
import random

import numpy as np
from tokenizers import Tokenizer

from staylens.llm.encoding import default_ranks_path, encoder
from staylens.llm.packing import OpenBins, pack_documents
from staylens.llm.token_trees import EDIT_TYPE, TokenTree, _leaves, apply_edits, build_trees

# Made-up fragments whose white space and marks meet in every order.
FRAGMENTS = ["a", "b ", "  ", "\n", "\t", "'s", "The word", " x", "é", "12", ".", "!! ", " \n ", "\xa0",
             "some longer text and more of it ", "<|endoftext|>"]


def random_text(rng: random.Random, parts: int) -> str:
    return "".join(rng.choice(FRAGMENTS) for _ in range(parts))


def reference_ids(text: str) -> list[int]:
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return t.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_reference_tokenizer():
    rng = random.Random(1)
    text = ["before <|endoftext|> after", *(random_text(rng, n) for n in (0, 1, 5, 60, 300))]
    for t in text:
        assert np.frombuffer(encoder(default_ranks_path()).encode(t), "<u4").tolist() == reference_ids(t)


def test_first_bin_with_room_is_taken():
    rng = random.Random(2)
    bins, plain = OpenBins(50, 100), [100] * 50
    for size in sorted((rng.randint(1, 99) for _ in range(50)), reverse=True):
        expected = next(i for i, free in enumerate(plain) if free >= size)
        assert bins.place(size) == (expected, plain[expected])
        plain[expected] -= size


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    rng = random.Random(3)
    texts = [None, "", *(random_text(rng, rng.choice([2, 30, 900])) for _ in range(40))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    packed = pack_documents(docs, default_ranks_path(), capacity=64, group_documents=20).toPandas()
    for doc_id, text in enumerate(texts):
        pieces = packed[packed.doc_id == doc_id].sort_values("start")
        copies = 2 if doc_id == 5 else 1
        assert pieces.length.sum() == copies * (len(reference_ids(text or "")) + 1)
        if copies == 1:
            ids = np.frombuffer(b"".join(map(bytes, pieces.ids)), "<u4").tolist()
            assert ids == [*reference_ids(text or ""), 0]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 64
    assert pack_documents(docs.limit(0), default_ranks_path()).count() == 0


def test_edited_counts_equal_counting_anew():
    rng, encode = random.Random(4), encoder(default_ranks_path())
    for _ in range(300):
        text = random_text(rng, rng.choice([0, 3, 40, 400]))
        tree = TokenTree.of_leaves(_leaves(text, encode))
        for _ in range(4):
            tree, text, _ = tree.edit(text, rng.randrange(len(text) + 3), rng.choice([0, 1, 5, 300]),
                                      random_text(rng, rng.choice([0, 1, 3, 90])), encode)
            assert tree.tokens == len(encode.encode_whole(text)) // 4


def test_edits_of_stored_trees_encode_only_their_surroundings(spark):
    long_text = "plain words in a row " * 2000
    rows = [(1, long_text, [(900, 5, "new")]), (2, None, [(0, 3, "born")]), (3, "kept", None)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {EDIT_TYPE}")
    got = {r.doc_id: r for r in apply_edits(build_trees(docs, default_ranks_path()), default_ranks_path()).collect()}
    assert got[1].tokens_after == len(reference_ids(got[1].text)) and got[1].encoded_characters < 2000
    assert (got[2].text, got[2].tokens_before, got[2].tokens_after) == ("born", 0, len(reference_ids("born")))
    assert got[3].tokens_before == got[3].tokens_after and got[3].encoded_characters == 0
