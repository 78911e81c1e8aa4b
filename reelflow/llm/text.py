"""Words of a text, split on its UTF-8 bytes.

Letters A-Z are lower-cased and nothing else is changed. Both splits run in C on
whole texts, so that a text of any length costs one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_LETTERS_AND_DIGITS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every row; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def blocks(column: pa.Array, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """``texts`` in lists of about ``size`` bytes, for work that needs many times a text's memory."""
    block, held = [], 0
    for text in texts(column):
        block.append(text)
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    yield block


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters."""
    return text.translate(_LETTERS_AND_DIGITS).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Everything between ASCII white space (space, tab, line feed, vertical tab, form feed, return)."""
    return text.lower().split()
