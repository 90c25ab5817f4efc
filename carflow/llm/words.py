"""Words of whole texts as 64-bit hashes, a batch at a time."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts`` in a row, and where each text's begin, with the end last.

    A-Z are lower-cased; words end at ASCII white space only.  Null has none.
    """
    words = [x.lower().split() if x else [] for x in texts.cast(pa.binary()).to_pylist()]
    offsets = np.concatenate([[0], np.cumsum(list(map(len, words)), dtype=np.int64)])
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, offsets[-1]), offsets


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``offsets``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
