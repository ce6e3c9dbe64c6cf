"""Lexicon sentiment scoring with the rules of Hutto and Gilbert (ICWSM 2014).

Each text is split into tokens, which are exploded and joined to the lexicon (a
small, size-checked broadcast). A lexicon word finds its three preceding tokens by
position in its text's token array, so the rules need no window. The adjusted valences are
summed per text as scaled integers, which keeps the sum independent of row order.

Rules for a lexicon word with valence v:

* capitals: an all-caps word in a text that mixes caps and non-caps words moves
  v away from zero by 0.733;
* degree: each of the three preceding words that is a degree word adds
  +/-0.293 in the direction of v (damped to 95% and 90% for the second and third
  word, and moved by a further 0.733 when the degree word itself is in caps);
* negation: each preceding negation word (within three) multiplies v by -0.74;
* contrast: words before the first 'but' count half, words after it 1.5 times;
* exclamation: the sum moves away from zero by 0.292 per '!' (at most four).

The sum S becomes S / sqrt(S^2 + 15), rounded to four places, in [-1, 1].
"""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1_000_000
CAPS_BOOST = 0.733
DEGREE_STEP = 0.293
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_STEP, MAX_EXCLAMATIONS = 0.292, 4
NORMALIZE_ALPHA = 15.0
DEGREE_DAMPING = (1.0, 0.95, 0.9)
MAX_LEXICON_BYTES = 64 * 2**20
PUNCTUATION = string.punctuation
# The same characters as ranges, each with the first character after it.
PUNCTUATION_RANGES = (("!", "0"), (":", "A"), ("[", "a"), ("{", "\x7f"))
OTHER_WHITESPACE = "\t\n\x0b\f\r"

# Degree words that strengthen the following sentiment word.
DEGREE_UP = (
    "absolutely", "amazingly", "completely", "deeply", "especially", "exceptionally",
    "extremely", "highly", "incredibly", "particularly", "really", "remarkably", "so",
    "super", "thoroughly", "totally", "truly", "very",
)
# Degree words that weaken the following sentiment word.
DEGREE_DOWN = (
    "barely", "hardly", "kinda", "less", "little", "marginally", "partly", "scarcely",
    "slightly", "somewhat", "sorta",
)
# Negation words; any token containing "n't" also negates.
NEGATIONS = (
    "aint", "arent", "cannot", "cant", "couldnt", "didnt", "doesnt", "dont", "hadnt",
    "hasnt", "havent", "isnt", "neither", "never", "no", "nobody", "none", "nor", "not",
    "nothing", "nowhere", "rarely", "seldom", "shouldnt", "wasnt", "werent", "without",
    "wont", "wouldnt",
)


def tokens(text: Column) -> Column:
    """Whitespace tokens as written; single characters are dropped."""
    # Splitting at one character needs no regular expression; the empty strings between two spaces are dropped too.
    others = reduce(or_, [text.contains(c) for c in OTHER_WHITESPACE])
    return F.filter(F.when(others, F.split(text, "\\s+")).otherwise(F.split(text, " ")), lambda t: F.length(t) > 1)


def _starts_with_punctuation(t: Column) -> Column:
    """Whether the first character is in PUNCTUATION; comparing needs neither a substring nor a set."""
    small_letter = (t >= "a") & (t < "{")
    return ~small_letter & reduce(or_, [(t >= first) & (t < end) for first, end in PUNCTUATION_RANGES])


def bare(token: Column, every_token: bool = False) -> Column:
    """The token without outer punctuation, unless that leaves two or fewer characters (so ':)' survives).

    ``every_token`` chooses a test that is twice as fast but makes more code. It is for the one step
    that sees every token; used everywhere, it would make methods too long for the JVM to compile.
    """
    # Few tokens have any, and looking at both ends is much faster than trimming. The inner condition stands
    # by itself, or Spark would trim every token before it looks.
    last = F.substring(token, -1, 1)
    if every_token:
        outer = _starts_with_punctuation(token) | _starts_with_punctuation(last)
    else:
        outer = F.substring(token, 1, 1).isin(*PUNCTUATION) | last.isin(*PUNCTUATION)
    inner = F.btrim(token, F.lit(PUNCTUATION))
    return F.when(outer, F.when(F.length(inner) > 2, inner).otherwise(token)).otherwise(token)


def _is_caps(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def _in(words: tuple[str, ...], t: Column) -> Column:
    return F.lower(t).isin(*words)


def _negates(t: Column) -> Column:
    return F.coalesce(_in(NEGATIONS, t) | F.lower(t).contains("n't"), F.lit(False))


def _sign(v: Column) -> Column:
    return F.when(v >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def text_tokens(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """One row per token with its position, its text's token array and text-level facts."""
    text, toks = F.col(text_col), F.col("__toks")
    but_at = F.array_position(F.transform(toks, lambda t: F.lower(bare(t))), "but") - 1
    facts = df.select(key, text_col, tokens(text).alias("__toks")).select(
        key, "__toks",
        F.least(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!"), F.lit(""))),
                F.lit(MAX_EXCLAMATIONS)).alias("exclamations"),
        F.forall(toks, _is_caps).alias("all_caps"),
        F.when(F.lower(text).contains("but"), but_at).otherwise(-1).alias("but_at"))
    # Given the plain column, Spark would split every text once more beforehand, to skip those without tokens.
    some = F.when(F.size(toks) > 0, toks)
    words = facts.select("*", F.posexplode(some).alias("pos", "__written"))
    return words.withColumn("tok", bare(F.col("__written"), every_token=True))


def adjust_valences(hits: DataFrame, out: str = "__adjusted") -> DataFrame:
    """Add the valence after the capital, degree, negation and contrast rules.

    Each rule is its own projected column, so every step refers to the previous
    step by name and the generated code stays linear in the number of rules.
    """
    mixed = ~F.col("all_caps")
    v = F.col("__valence")
    before = {f"p{n}": bare(F.get("__toks", F.col("pos") - n)) for n in (1, 2, 3)}
    df = hits.withColumns(before).withColumn(
        "__v0", v + F.when(_is_caps(F.col("tok")) & mixed, _sign(v) * CAPS_BOOST).otherwise(0.0))
    prev = "__v0"
    for n, (k, damp) in enumerate(zip(("p1", "p2", "p3"), DEGREE_DAMPING), start=1):
        p, pv = F.col(k), F.col(prev)
        step = (F.when(_in(DEGREE_UP, p), DEGREE_STEP)
                .when(_in(DEGREE_DOWN, p), -DEGREE_STEP).otherwise(0.0)) * _sign(pv)
        step = step + F.when((step != 0) & _is_caps(p) & mixed, _sign(pv) * CAPS_BOOST).otherwise(0.0)
        df = df.withColumn(f"__d{n}", pv + F.coalesce(step * damp, F.lit(0.0)))
        dv = F.col(f"__d{n}")
        turns = _negates(p) & ~((dv < 0) & F.array_contains("__negative_negations", F.lower(p)))
        df = df.withColumn(f"__v{n}", F.when(turns, dv * NEGATION_FACTOR).otherwise(dv))
        prev = f"__v{n}"
    pv, but_at = F.col(prev), F.col("but_at")
    df = df.withColumn(out, F.when((but_at >= 0) & (F.col("pos") < but_at), pv * BEFORE_BUT)
                       .when((but_at >= 0) & (F.col("pos") > but_at), pv * AFTER_BUT)
                       .otherwise(pv))
    return df.drop("__v0", "__d1", "__v1", "__d2", "__v2", "__d3", "__v3")


def scaled_valence(c: Column) -> Column:
    """A valence as a scaled integer, so sums are exact and order-independent."""
    return F.round(c * SCALE).cast("bigint")


def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """(word, valence) with lower-case words.

    Each row also names the negation words that the lexicon itself rates negative: they
    don't turn a negative word positive ("never dirty" is no praise).
    """
    negations = [r[0] for r in lexicon.where(F.lower("token").isin(*NEGATIONS) & (F.col("valence") < 0))
                 .select(F.lower("token")).distinct().collect()]
    return lexicon.select(F.lower(F.col("token")).alias("__word"), F.col("valence").alias("__valence"),
                          F.array(*map(F.lit, negations)).cast("array<string>").alias("__negative_negations"))


def broadcast_lexicon(lexicon: DataFrame) -> DataFrame:
    """:func:`lexicon_table`, marked for broadcast when it is small enough for every task to hold."""
    lex = lexicon_table(lexicon)
    size = lex.agg(F.sum(F.coalesce(F.octet_length("__word"), F.lit(0)) + 200)).first()[0]
    return F.broadcast(lex) if (size or 0) <= MAX_LEXICON_BYTES else lex


def sentiment_sums(df: DataFrame, key: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Per key with at least one lexicon word: the scaled sum and the exclamation count."""
    words = text_tokens(df, key, text_col)
    hits = adjust_valences(words.join(lexicon, F.lower(F.col("tok")) == F.col("__word")))
    return hits.groupBy(key).agg(F.sum(scaled_valence(F.col("__adjusted"))).alias("__sum"),
                                 F.max("exclamations").alias("__excl"))


def compound(scaled_sum: Column, exclamations: Column) -> Column:
    """Normalised score in [-1, 1] from a scaled valence sum, rounded to four places."""
    s = scaled_sum / SCALE
    emph = exclamations * EXCLAMATION_STEP
    s = F.when(s > 0, s + emph).when(s < 0, s - emph).otherwise(s)
    c = s / F.sqrt(s * s + NORMALIZE_ALPHA)
    return F.round(F.when(c > 1.0, 1.0).when(c < -1.0, -1.0).otherwise(c), 4)


def score_sentiment(df: DataFrame, key: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """(key, sentiment_score) for every row with a non-null key; 0.0 without lexicon words."""
    keyed = df.where(F.col(key).isNotNull()).select(key, text_col)
    sums = sentiment_sums(keyed, key, text_col, broadcast_lexicon(lexicon))
    out = keyed.join(sums, key, "left")
    return out.select(key, F.coalesce(compound(F.col("__sum"), F.col("__excl")), F.lit(0.0))
                      .alias("sentiment_score"))
