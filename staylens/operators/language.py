"""Character-trigram language detection (Cavnar and Trenkle 1994; Dunning 1994).

Training counts the trigrams of each labelled snippet per language. Detection
explodes the trigrams of each text, joins them to the per-trigram weights and
sums per text; the language with the highest score wins, ties going to the
smaller code. Scores are sums of scaled integers, so they do not depend on row
order or partitioning and the detector is deterministic.

Model: add-one smoothed naive Bayes over the shared vocabulary. With N_L trigram
occurrences in language L and V distinct trigrams over all languages, a trigram
seen c times scores ln((c + 1) / (N_L + V)) and an unseen one ln(1 / (N_L + V)).
A text's score is therefore the sum over its known trigrams of ln(c_L + 1) (0
when L lacks the trigram), plus (known trigrams) x ln(1 / (N_L + V)), plus the
prior ln(docs_L / docs). Only trigrams known to some language count; a text with none
is 'unknown'.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import is_too_short, prepare_for_detection

SCALE = 1_000_000
UNKNOWN = "unknown"
# Upper bound on the weight table that may be broadcast to every task. It has one row
# per distinct trigram of cleaned ASCII text and 8 bytes per language in each, so it is
# bounded by the alphabet, not by the data; beyond the bound the join is shuffled instead.
MAX_BROADCAST_BYTES = 128 * 2**20
TRIGRAMS_PER_ROW = 4


def trigram_array(prepared: Column) -> Column:
    """Every 3-character substring of ' ' + text + ' ', with repeats, in one regex pass.

    A zero-width lookahead matches at every position, so the substrings overlap;
    an empty text gives an empty array.
    """
    padded = F.concat(F.lit(" "), prepared, F.lit(" "))
    return F.regexp_extract_all(padded, F.lit("(?s)(?=(.{3}))"), F.lit(1))


def detection_text(c: Column, cleaned: bool = False) -> Column:
    """Text as the profiles see it. Cleaning is idempotent, so text that is already
    clean (the silver reviews) only needs its ASCII letters lower-cased."""
    return F.lower(c) if cleaned else prepare_for_detection(c)


def text_trigrams(df: DataFrame, text_col: str, *keep: str, cleaned: bool = False) -> DataFrame:
    """One row per trigram occurrence of each text, carrying the ``keep`` columns."""
    tris = trigram_array(detection_text(F.col(text_col), cleaned))
    return df.select(*keep, F.explode(tris).alias("trigram"))


def train_language_profiles(samples: DataFrame, id_col: str = "sample_id",
                            lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, trigram) -> occurrences and documents over the given labelled rows.

    One aggregation: the distinct-document count is planned with the document
    id as an extra partial key, so there is a single shuffle on (lang, trigram).
    """
    tris = text_trigrams(samples.where(F.col(lang_col).isNotNull()), text_col,
                         lang_col, id_col)
    return (tris.groupBy(F.col(lang_col).alias("lang"), "trigram")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct(id_col).alias("documents")))


def even_training_rows(samples: DataFrame, id_col: str = "sample_id") -> DataFrame:
    """The training split: rows with an even id (odd ids are held out for evaluation)."""
    return samples.where(F.col(id_col) % 2 == 0)


@dataclass(frozen=True)
class LanguageModel:
    """Per-trigram weights (one column per language) plus per-language constants."""

    weights: DataFrame
    languages: tuple[str, ...]
    unseen: dict[str, int]
    prior: dict[str, int]
    weight_rows: int

    @property
    def fits_broadcast(self) -> bool:
        return self.weight_rows * (40 + 8 * len(self.languages)) <= MAX_BROADCAST_BYTES

    def weight_table(self) -> DataFrame:
        """The weights by each trigram's CRC-32, marked for broadcast when their size is within the bound."""
        coded = self.weights.withColumn("__code", F.crc32("trigram")).drop("trigram")
        return F.broadcast(coded) if self.fits_broadcast else coded


def _col_name(lang: str) -> str:
    """A column name of its own for each code: "pt-br" and "pt_br" differ."""
    return "w_" + "".join(ch if ch.islower() or ch.isdigit() else f"_{ord(ch):x}_" for ch in lang)


def build_language_model(samples: DataFrame, id_col: str = "sample_id",
                         lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Fit the detector on labelled rows (labels are taken as given).

    The weight table is checkpointed (lineage cut, stored in the session's
    checkpoint folder) because every detection joins it. Only one small row per
    language reaches the driver.
    """
    profiles = train_language_profiles(samples, id_col, lang_col, text_col)
    docs = samples.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang")).agg(
        F.count(F.lit(1)).alias("docs"))
    stats = profiles.groupBy("lang").agg(F.sum("occurrences").alias("n")).join(docs, "lang")
    rows = stats.orderBy("lang").collect()
    if not rows:
        raise ValueError("no labelled training rows")
    total_docs = sum(r["docs"] for r in rows)
    languages = tuple(r["lang"] for r in rows)
    prior = {r["lang"]: round(SCALE * math.log(r["docs"] / total_docs)) for r in rows}

    wide = profiles.groupBy("trigram").pivot("lang", list(languages)).agg(F.max("occurrences"))
    weights = wide.select("trigram", *[
        F.coalesce(F.round(F.log(F.col(f"`{lang}`") + 1) * SCALE).cast("bigint"), F.lit(0))
        .cast("bigint").alias(_col_name(lang)) for lang in languages])
    weights = weights.checkpoint(eager=True)
    vocabulary = weights.count()
    unseen = {r["lang"]: round(SCALE * math.log(1.0 / (r["n"] + vocabulary))) for r in rows}
    return LanguageModel(weights, languages, unseen, prior, vocabulary)


def language_scores(df: DataFrame, key: str, text_col: str, model: LanguageModel,
                    cleaned: bool = False) -> DataFrame:
    """Per key: the number of known trigrams and the summed weights of each language.

    Rows whose text has no known trigram are absent. Known trigrams are three ASCII characters, so
    texts are read byte by byte and trigrams compared as numbers: CRC-32 differs for any two
    different inputs of three bytes. While the weights are broadcast, a row looks up several
    neighbouring trigrams and adds up their weights itself, so that the aggregation, the dearest
    step, gets fewer rows.
    """
    per_row = TRIGRAMS_PER_ROW if model.fits_broadcast else 1
    padded = F.concat(F.lit(" "), detection_text(F.col(text_col), cleaned), F.lit(" ")).cast("binary")
    last = F.octet_length("__bytes") - 2
    rows = df.select(key, padded.alias("__bytes")).select(
        key, "__bytes", F.explode(F.when(last > 0, F.sequence(F.lit(1), last, F.lit(per_row)))).alias("__at"))
    columns = [_col_name(lang) for lang in model.languages]
    # The last row of a text may reach beyond its end; what lies there has no code and matches nothing.
    rows = rows.select(key, *[F.when(F.col("__at") + n <= last, F.crc32(F.substring(
        "__bytes", F.col("__at") + n, F.lit(3)))).alias(f"__code{n}") for n in range(per_row)])
    for n in range(per_row):
        weights = model.weight_table().select(F.col("__code").alias(f"__known{n}"),
                                              *[F.col(c).alias(f"{c}{n}") for c in columns])
        rows = rows.join(weights, F.col(f"__code{n}") == F.col(f"__known{n}"), "left")

    def total(values: list[Column]) -> Column:
        return F.sum(reduce(add, [F.coalesce(v, F.lit(0)) for v in values]))

    sums = rows.groupBy(key).agg(
        total([F.col(f"__known{n}").isNotNull().cast("bigint") for n in range(per_row)]).alias("known_trigrams"),
        *[total([F.col(f"{c}{n}") for n in range(per_row)]).alias(c) for c in columns])
    return sums.where(F.col("known_trigrams") > 0)


def best_language(scores: DataFrame, model: LanguageModel) -> Column:
    """The highest-scoring language code from :func:`language_scores` columns; ties to the smaller code."""
    n = F.col("known_trigrams")
    cands = [F.struct((-(F.col(_col_name(lang)) + n * F.lit(model.unseen[lang])
                         + F.lit(model.prior[lang]))).alias("neg_score"),
                      F.lit(lang).alias("lang"))
             for lang in model.languages]
    return F.sort_array(F.array(*cands))[0]["lang"]


def detect_language(df: DataFrame, key: str, text_col: str, model: LanguageModel,
                    min_chars: int = 3, cleaned: bool = False) -> DataFrame:
    """(key, detected_lang) for every row with a non-null key.

    Text that is NULL or has fewer than ``min_chars`` non-whitespace characters,
    or that contains no known trigram, gives 'unknown' (such texts have no score
    row, so the left join leaves them NULL). ``key`` must be unique; ``cleaned``
    says the text is already cleaned as the silver reviews are.
    """
    keyed = df.where(F.col(key).isNotNull()).select(key, text_col)
    scores = language_scores(keyed.where(~is_too_short(F.col(text_col), min_chars)), key, text_col,
                             model, cleaned)
    best = scores.select(key, best_language(scores, model).alias("__lang"))
    out = keyed.join(best, key, "left")
    return out.select(key, F.coalesce(F.col("__lang"), F.lit(UNKNOWN)).alias("detected_lang"))


def evaluate_language_detection(samples: DataFrame, model: LanguageModel,
                                id_col: str = "sample_id", lang_col: str = "lang",
                                text_col: str = "text") -> DataFrame:
    """Accuracy on the odd-id rows, per label and overall ('all')."""
    test = samples.where(F.col(id_col) % 2 == 1)
    detected = detect_language(test, id_col, text_col, model)
    judged = test.select(id_col, lang_col).join(detected, id_col).select(
        F.col(lang_col).alias("lang"),
        (F.col("detected_lang") == F.col(lang_col)).cast("int").alias("ok"))
    per = judged.groupBy("lang").agg(F.count(F.lit(1)).alias("test_rows"),
                                     F.sum("ok").cast("bigint").alias("correct"))
    overall = judged.agg(F.lit("all").alias("lang"), F.count(F.lit(1)).alias("test_rows"),
                         F.sum("ok").cast("bigint").alias("correct"))
    both = per.unionByName(overall)
    return both.select("lang", "test_rows", F.coalesce(F.col("correct"), F.lit(0)).alias("correct"),
                       (F.col("correct") / F.col("test_rows")).alias("accuracy"))


LANGUAGE_PROFILES_SQL = """
WITH prepared AS (
  SELECT sample_id, lang,
    lower(trim(regexp_replace(regexp_replace(regexp_replace(text, '<[^>]+>', ' ', 'g'),
      '[^\\x00-\\x7F]', '', 'g'), ' {2,}', ' ', 'g'), ' ')) AS p
  FROM lang_samples WHERE sample_id % 2 = 0 AND lang IS NOT NULL),
tris AS (
  SELECT sample_id, lang, substring(' ' || p || ' ', i, 3) AS trigram
  FROM prepared, generate_series(1, length(p)) AS g(i)
  WHERE length(p) > 0)
SELECT lang, trigram, CAST(count(*) AS BIGINT) AS occurrences,
  CAST(count(DISTINCT sample_id) AS BIGINT) AS documents
FROM tris GROUP BY lang, trigram
"""
