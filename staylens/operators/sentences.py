"""A table function that splits texts into numbered sentences, for SQL and DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENTENCES_FUNCTION = "split_sentences"

# Up to an end mark before white space or the text's end, or else to the end of the line.
_SENTENCE = re.compile(r"[^\r\n]+?(?:[.!?](?=[ \t\r\n]|\Z)|(?=[\r\n])|\Z)")
_CONTENT = re.compile(r"[0-9A-Za-z]")


class SentenceSplitter:
    """A row per sentence that has an ASCII letter or digit; NULL texts give none."""

    def eval(self, text: str) -> Iterator[tuple[int, int, str]]:
        number = 0
        for found in _SENTENCE.finditer(text or ""):
            piece = found.group().lstrip(" \t")
            if _CONTENT.search(piece):
                number += 1
                yield number, found.end() - len(piece) + 1, piece.rstrip(" \t")


def register_split_sentences(spark: SparkSession) -> None:
    """Make ``split_sentences(text)`` callable from SQL, for any table's text column:

    ``SELECT id, s.* FROM notes, LATERAL split_sentences(notes.body) s``
    """
    spark.udtf.register(SENTENCES_FUNCTION, F.udtf(
        SentenceSplitter, returnType="sentence_no int, start_pos int, sentence string"))


def split_sentences(df: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """The columns ``keep`` with a row per sentence of ``text_col``: its number, place and text."""
    register_split_sentences(df.sparkSession)
    columns = ", ".join(f"t.`{c}`" for c in keep)
    return df.sparkSession.sql(f"SELECT {columns}, s.* FROM {{texts}} t, LATERAL {SENTENCES_FUNCTION}(t.`{text_col}`) s",
                               texts=df)
