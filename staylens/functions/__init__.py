"""Column expressions: value parsing, licence and label rules, text cleaning."""

from staylens.functions.text import (
    clean_comment, collapse_spaces, drop_reason, has_alnum, has_placeholder,
    is_too_short, prepare_for_detection, strip_html, strip_non_ascii,
)
from staylens.functions.values import (
    NULL_TOKENS, classify_license, estimate_revenue, fill_counts, label_sentiment,
    match_status, month_start, normalize_key, null_if_token, nullify_tokens,
    parse_date, parse_money,
)

__all__ = [
    "NULL_TOKENS", "classify_license", "clean_comment", "collapse_spaces",
    "drop_reason", "estimate_revenue", "fill_counts", "has_alnum",
    "has_placeholder", "is_too_short", "label_sentiment", "match_status",
    "month_start", "normalize_key", "null_if_token", "nullify_tokens",
    "parse_date", "parse_money", "prepare_for_detection", "strip_html",
    "strip_non_ascii",
]
