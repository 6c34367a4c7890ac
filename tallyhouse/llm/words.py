"""Words made of letters, digits and all characters beyond ASCII."""

from __future__ import annotations

SPACE = 0x20
#: Maps UTF-8 bytes: A-Z to lower case, the rest of ASCII but letters and digits to a space.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else SPACE
                   for b in bytes(range(256)).lower())


def word_text(text: str | None) -> bytes:
    """UTF-8 of the text's words with spaces between them; empty for null."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES) if isinstance(text, str) else b""
