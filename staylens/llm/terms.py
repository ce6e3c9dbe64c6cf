"""Splits texts into terms: runs of ASCII letters and digits and of all characters beyond ASCII."""

from __future__ import annotations

_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()
