"""Single-byte code page translation as Spark expressions.

Spark can only turn bytes into text with a handful of charsets, and the JVM's
EBCDIC tables differ from the ones mainframe writers and Python use.  Every
single-byte code page maps the 256 byte values onto 256 characters, so bytes
are read as ISO-8859-1 (byte ``b`` becomes the character ``chr(b)``) and then
``translate`` swaps each character for the one the code page assigns to that
byte.  Writing runs the same table backwards.

The tables are built from Python's codec for the code page, so they are never
typed out by hand.  Identity pairs are left out because ``translate`` deletes a
character whose replacement would be missing.
"""

from __future__ import annotations

import codecs
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN1 = "ISO-8859-1"

# Encoding names accepted for fixed-length extracts.  "ebcdic" means code page
# 037 (US/Canada), the code page of the landed extracts.
ENCODING_ALIASES = {
    "ebcdic": "cp037",
    "ascii": "latin-1",
    "latin-1": "latin-1",
    "latin1": "latin-1",
    "iso-8859-1": "latin-1",
}


def codec_name(encoding: str) -> str:
    """Normalise a user-facing encoding name to a Python single-byte codec."""
    key = encoding.strip().lower()
    name = ENCODING_ALIASES.get(key, key)
    try:
        codecs.lookup(name)
    except LookupError as exc:
        raise ValueError(f"unknown encoding {encoding!r}") from exc
    decoded = bytes(range(256)).decode(name, errors="replace")
    if len(decoded) != 256 or "�" in decoded:
        raise ValueError(f"encoding {encoding!r} is not a single-byte code page")
    if len(set(decoded)) != 256:
        raise ValueError(f"encoding {encoding!r} maps two bytes to the same character")
    return name


def is_latin1(encoding: str) -> bool:
    return codec_name(encoding) == "latin-1"


@lru_cache(maxsize=None)
def translation_pairs(encoding: str) -> tuple[str, str]:
    """(latin1_chars, codepage_chars): byte b read as Latin-1 becomes the code page's char."""
    name = codec_name(encoding)
    raw = bytes(range(256))
    latin = raw.decode("latin-1")
    native = raw.decode(name)
    pairs = [(a, b) for a, b in zip(latin, native) if a != b]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def bytes_to_text(raw: Column, encoding: str) -> Column:
    """Decode a binary column, one character per byte, in the given code page."""
    text = F.decode(raw, LATIN1)
    if is_latin1(encoding):
        return text
    src, dst = translation_pairs(encoding)
    return F.translate(text, src, dst)


def text_to_bytes(text: Column, encoding: str) -> Column:
    """Encode a string column, one byte per character, in the given code page."""
    if not is_latin1(encoding):
        src, dst = translation_pairs(encoding)
        text = F.translate(text, dst, src)
    return F.encode(text, LATIN1)


def is_encodable(text: Column, encoding: str) -> Column:
    """Whether the code page has every character of ``text``."""
    return F.translate(text, bytes(range(256)).decode(codec_name(encoding)), "") == ""


def recode_bytes(raw: Column, source: str, target: str) -> Column:
    """Re-encode binary text from one single-byte code page to another."""
    return text_to_bytes(bytes_to_text(raw, source), target)


def bytes_to_text_by_flag(raw: Column, is_ebcdic: Column, encoding: str = "ebcdic") -> Column:
    """Decode per row: code page ``encoding`` where ``is_ebcdic``, else Latin-1."""
    latin = F.decode(raw, LATIN1)
    src, dst = translation_pairs(encoding)
    return F.when(is_ebcdic, F.translate(latin, src, dst)).otherwise(latin)
