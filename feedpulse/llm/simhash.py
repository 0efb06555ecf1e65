"""SimHash fingerprints of texts."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

#: Words per shingle.
SHINGLE = 3
#: Shingles whose bits are counted at once, which bounds the memory for very long texts.
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the text's word shingles, lower-cased in A-Z; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), np.uint64, max(1, len(words) - shingle + 1))
    ones = sum(np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for at in range(0, len(hashes), BLOCK))
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")
