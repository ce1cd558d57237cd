"""Sets of hashed word shingles, one per text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.batches import WORD, mix, span_hashes, text_bytes, token_bounds

_CLASSES = np.full(256, WORD, np.uint8)
_CLASSES[[32, *range(9, 14)]] = 0  # ASCII white space parts words


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the distinct hashes of its runs of `words` words, ascending.

    A-Z count as lower case. A text of fewer words has its whole sequence as one shingle, and
    one without words has none.
    """
    data, offsets = text_bytes(pc.ascii_lower(column))
    starts, ends, rows = token_bounds(data, offsets, _CLASSES)
    tokens = span_hashes(data, starts, ends)[0] if len(starts) else np.zeros(0, np.uint64)
    chained = tokens.copy()
    for step in range(1, words):
        chained = mix(chained[:len(tokens) - step] * np.uint64(3) + tokens[step:]) if len(tokens) > step else chained[:0]
    first = np.searchsorted(rows, np.arange(len(offsets)))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            yield np.unique(chained[a:b - words + 1])
        elif b > a:
            whole = tokens[a:a + 1]
            for token in tokens[a + 1:b]:
                whole = mix(whole * np.uint64(3) + token)
            yield whole
        else:
            yield tokens[:0]
