"""Words of a text: runs of bytes between ASCII white space, read a bounded block at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x09-\x0d\x20]")

# The same words as a Spark split pattern.
SPACE_PATTERN = r"[\x09-\x0D\x20]+"


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of UTF-8 ``data`` in order, in lists that each cover about ``size`` bytes.

    ``bytes.split`` cuts at the six ASCII white-space characters only, never
    inside a UTF-8 character.  Blocks keep the memory of a very long text
    bounded; a text without any word gives one empty list.
    """
    if len(data) <= size:
        yield data.split()
        return
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + size)
        stop = cut.start() if cut else len(data)
        yield data[start:stop].split()
        start = stop
