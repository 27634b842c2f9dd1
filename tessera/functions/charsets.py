"""Single-byte legacy text encodings (windows-1251 and friends) as column functions.

Spark's readers accept only a short list of charsets unless a legacy
setting is switched on.  Files in an ASCII-compatible single-byte encoding
can instead be read as ISO-8859-1, which maps every byte b to the
character U+00b, and then translated: each of the 128 high characters is
replaced by the character the legacy encoding assigns to that byte.  The
translation is a plain ``translate`` expression, evaluated in the JVM.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F


def high_byte_table(encoding: str) -> tuple[str, str]:
    """(latin1_chars, decoded_chars) for bytes 0x80-0xFF of ``encoding``.

    Built from Python's codec for the encoding; a byte the encoding leaves
    undefined decodes to U+FFFD.
    """
    codecs.lookup(encoding)
    raw = bytes(range(0x80, 0x100))
    latin1 = raw.decode("latin-1")
    decoded = "".join(bytes([b]).decode(encoding, errors="replace") for b in raw)
    return latin1, decoded


def decode_single_byte(col: Column, encoding: str = "cp1251") -> Column:
    """Text read as ISO-8859-1 re-decoded as ``encoding``."""
    latin1, decoded = high_byte_table(encoding)
    return F.translate(col, latin1, decoded)


def encode_single_byte(col: Column, encoding: str = "cp1251") -> Column:
    """Text prepared for writing as ISO-8859-1 so the bytes are ``encoding``."""
    latin1, decoded = high_byte_table(encoding)
    pairs = [(d, l) for l, d in zip(latin1, decoded) if d != "�"]
    return F.translate(col, "".join(d for d, _ in pairs), "".join(l for _, l in pairs))


def decode_header(name: str, encoding: str = "cp1251") -> str:
    """A column name read as ISO-8859-1, re-decoded as ``encoding``."""
    return name.encode("latin-1").decode(encoding, errors="replace")
