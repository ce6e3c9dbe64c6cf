"""Token counts that follow edits: only the text around an edit is encoded again."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.encoding import Encoder, encoder
from staylens.llm.staging import in_small_batches

# Characters in a leaf of the tree, about.
LEAF_CHARACTERS = 400

EDIT_TYPE = "array<struct<start:int,removed:int,inserted:string>>"
TREE_TYPE = "array<struct<characters:int,tokens:int>>"

# No pre-token reaches from a word over the white space after it, so texts cut there
# have the same tokens apart and together.
_CUT = re.compile(r"(?<=\w)[ \n]")


def _leaves(text: str, encode: Encoder) -> list[tuple[int, int]]:
    """Characters and tokens of consecutive parts of a text."""
    parts, start = [], 0
    while start < len(text):
        cut = _CUT.search(text, start + LEAF_CHARACTERS)
        stop = cut.start() if cut else len(text)
        parts.append((stop - start, len(encode.encode(text[start:stop])) // 4))
        start = stop
    return parts or [(0, 0)]


class TokenTree:
    """Sums of characters and tokens over the parts of a text.

    Node 1 is the root and node i has the children 2i and 2i + 1.
    """

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.width = nodes, len(nodes) // 2

    @classmethod
    def of_leaves(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        width = 1 << (len(leaves) - 1).bit_length()
        nodes = np.zeros((2 * width, 2), np.int64)
        nodes[width:width + len(leaves)] = leaves
        while width > 1:
            width //= 2
            nodes[width:2 * width] = nodes[2 * width:4 * width].reshape(width, 2, 2).sum(axis=1)
        return cls(nodes)

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.nodes[node, 0]:
                start += int(self.nodes[node, 0])
                node += 1
        return node - self.width, start

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        """Change one leaf and the sums above it."""
        node = self.width + leaf
        change = np.array([characters, tokens]) - self.nodes[node]
        while node:
            self.nodes[node] += change
            node //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, encode: Encoder) -> tuple[TokenTree, str, int]:
        """The tree and text after one edit, and how many characters were encoded for it.

        The region runs from the leaf that holds the character before the edit to the
        first leaf after it that still begins behind a word.
        """
        start = min(max(start, 0), len(text))
        stop = min(start + max(removed, 0), len(text))
        edited = text[:start] + inserted + text[stop:]
        first, begin = self.find(max(0, start - 1)) if text else (0, 0)
        last, last_begin = self.find(max(start - 1, stop - 1, 0)) if text else (0, 0)
        end = last_begin + int(self.nodes[self.width + last, 0])
        shift = len(edited) - len(text)
        while end < len(text) and not _CUT.match(edited, end + shift):
            last += 1
            end += int(self.nodes[self.width + last, 0])
        leaves = _leaves(edited[begin:end + shift], encode)
        if len(leaves) <= last - first + 1:
            for leaf in range(first, last + 1):
                self.put(leaf, *(leaves[leaf - first] if leaf - first < len(leaves) else (0, 0)))
            return self, edited, end + shift - begin
        old = [tuple(x) for x in self.nodes[self.width:].tolist()]
        kept = [x for x in old[:first] + leaves + old[last + 1:] if x[0]]
        return TokenTree.of_leaves(kept or [(0, 0)]), edited, end + shift - begin


def _stored(tree: TokenTree) -> list[dict[str, int]]:
    return [{"characters": c, "tokens": t} for c, t in tree.nodes.tolist()]


def build_trees(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with a column ``tree``: the token counts of each text's parts and their sums.

    The tree is what to keep beside a text between edits. A NULL text counts as empty.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks_path)
        for batch in batches:
            batch["tree"] = [_stored(TokenTree.of_leaves(_leaves(text or "", encode))) for text in batch["text"]]
            yield batch

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "tree")
    return in_small_batches(docs).drop("tree").mapInPandas(build, f"{fields}, tree {TREE_TYPE}")


def apply_edits(trees: DataFrame, ranks_path: str) -> DataFrame:
    """Bring token counts up to date after edits.

    ``trees`` has doc_id, text, tree and ``edits``, applied in order: ``removed``
    characters from ``start`` give way to ``inserted``. Positions outside the text are moved to
    its ends, and NULL fields count as 0 or empty. Returns doc_id, the edited text and tree, the token
    counts before and after, and the characters encoded again.
    """
    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks_path)
        for batch in batches:
            rows = []
            for doc_id, text, nodes, edits in zip(batch["doc_id"], batch["text"], batch["tree"], batch["edits"],
                                                  strict=True):
                text = text or ""
                tree = TokenTree(np.array([(n["characters"], n["tokens"]) for n in nodes], np.int64))
                before, encoded = tree.tokens, 0
                for e in edits if edits is not None else ():
                    tree, text, more = tree.edit(text, int(e["start"] or 0), int(e["removed"] or 0),
                                                 e["inserted"] or "", encode)
                    encoded += more
                rows.append((doc_id, text, _stored(tree), before, tree.tokens, encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "tree", "tokens_before", "tokens_after",
                                              "encoded_characters"])

    return trees.select("doc_id", "text", "tree", F.col("edits").cast(EDIT_TYPE)).mapInPandas(
        edit, f"doc_id long, text string, tree {TREE_TYPE}, tokens_before long, tokens_after long, "
              "encoded_characters long")
