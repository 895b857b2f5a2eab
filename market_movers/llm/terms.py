"""Terms of texts: runs of letters, with A-Z lower-cased, as UTF-8 bytes.

Every character beyond ASCII counts as a letter and stays as it is.
"""

from __future__ import annotations

import string

_LETTERS = string.ascii_letters.encode()


def term_table(extra: bytes = b"") -> bytes:
    """A byte table that lower-cases A-Z and blanks all ASCII but letters and ``extra``."""
    kept = {*_LETTERS, *extra, *range(128, 256)}
    return bytes(b if b in kept else 32 for b in range(256)).lower()


WORDS = term_table()
WORDS_AND_NUMBERS = term_table(string.digits.encode())


def terms(text: str | None, table: bytes) -> list[bytes]:
    """The terms of ``text`` in order; none for null."""
    return (text or "").encode("utf-8", "replace").translate(table).split()
