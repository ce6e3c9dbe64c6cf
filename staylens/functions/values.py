"""Scalar column expressions for prices, dates, licences, labels and revenue.

Every function maps Columns to a Column built from Spark's own expressions, so
it stays inside whole-stage code generation and can be pushed into scans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that the source files use for a missing value.
NULL_TOKENS = ("", "NULL")

ISO_DATE = "yyyy-MM-dd"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

PRICE_TYPE = T.DecimalType(10, 2)


def null_if_token(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text is one of the missing-value tokens, else the text."""
    return F.when(~c.isin(*tokens), c)


def nullify_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS,
                   columns: Iterable[str] | None = None) -> DataFrame:
    """Read the missing-value tokens of every string column (or of ``columns``) as NULL."""
    tokens = tuple(tokens)
    wanted = set(columns) if columns is not None else None
    exprs = []
    for f in df.schema.fields:
        take = isinstance(f.dataType, T.StringType) and (wanted is None or f.name in wanted)
        exprs.append(null_if_token(F.col(f.name), tokens).alias(f.name) if take else F.col(f.name))
    return df.select(*exprs)


def parse_money(c: Column, strict: bool = True) -> Column:
    """Remove every '$' and ',' and read the rest as decimal(10,2), rounding half up.

    ``strict`` raises on text that is not a number or does not fit (ANSI
    cast); otherwise such text gives NULL.
    """
    cleaned = F.translate(c, "$,", "")
    return cleaned.cast(PRICE_TYPE) if strict else cleaned.try_cast(PRICE_TYPE)


def parse_date(c: Column, strict: bool = True, fmt: str = ISO_DATE) -> Column:
    """Text to date in ``fmt``; ``strict`` fails the job on text that does not parse."""
    if strict:
        return F.to_date(c, fmt)
    return F.when(c.rlike(ISO_DATE_PATTERN) if fmt == ISO_DATE else F.lit(True),
                  F.try_to_date(c, fmt))


def normalize_key(c: Column) -> Column:
    """Trim spaces (U+0020 only) from both ends, then upper-case: the licence join key."""
    return F.upper(F.trim(c))


def classify_license(c: Column) -> Column:
    """Licence class of the untrimmed licence text; the first matching rule wins."""
    return (F.when(c.ilike("str-%"), "Registered STR")
            .when(c.ilike("exempt"), "Exempt")
            .when(c.ilike("%government%") | c.ilike("%approved%"), "Gov Approved")
            .when(c.isNull() | (F.trim(c) == ""), "Unlicensed/Missing")
            .otherwise("Other/Non-Standard"))


def label_sentiment(lang: Column, score: Column) -> Column:
    """Non-English unless the language is 'en'; then Positive, Negative or Neutral."""
    return (F.when(lang.isNull() | (lang != "en"), "Non-English")
            .when(score >= 0.05, "Positive")
            .when(score <= -0.05, "Negative")
            .otherwise("Neutral"))


def match_status(right_key: Column) -> Column:
    """'Active' when a left join found a registry row, else 'Inactive'."""
    return F.when(right_key.isNotNull(), "Active").otherwise("Inactive")


def estimate_revenue(available_days: Column, price: Column) -> Column:
    """(365 - open days) x nightly price, exact decimal; NULL propagates, nothing is clamped."""
    return (F.lit(365) - available_days) * price


def fill_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULL counts (no matching rows) with 0."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in columns})


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(d, "month")
