"""Byte-pair encoding and decoding of whole texts, equal to the tokenizers library's own result.

White space after other text always starts a new piece, so a text falls into
pieces (a word with the space before it) that are encoded once per batch and
put together again.  What is left are long runs without any break, such as
encoded binary data.  Such a run is halved down to short leaves, which the
library encodes in parallel.  Two neighbours are then joined by encoding a
window around the join again, which grows until its first and last tokens are
those that the two sides have there.  A token sequence of one run is the right
one exactly if each pair of neighbouring tokens is, so that agreement proves
the joined result.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from carflow.llm.tables import byte_buffer, map_batches, slices, text_buffer

LEAF = 4096  # characters of a run that are encoded at once
JOIN = 8  # tokens on either side of a join in the first window
GROUP = 1 << 16  # bytes of distinct pieces that the library gets as one text


def _after_unicode_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside ASCII."""
    a, b, c = (np.where(at >= k, data[at - k], 0) for k in (1, 2, 3))
    return ((b == 0xC2) & ((a == 0x85) | (a == 0xA0)) | (c == 0xE1) & (b == 0x9A) & (a == 0x80)
            | (c == 0xE2) & (b == 0x80) & ((a <= 0x8A) | (a == 0xA8) | (a == 0xA9) | (a == 0xAF))
            | (c == 0xE2) & (b == 0x81) & (a == 0x9F) | (c == 0xE3) & (b == 0x80) & (a == 0x80))


class Encoder:
    """A byte-level BPE tokenizer file; truncation and padding are off."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {k: v.content for k, v in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = {v: k for k, v in added.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") \
            if self.added else None
        names = {v: k for k, v in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        # Each character of a token's name stands for one byte: a printable one for itself, the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        tokens = [added[k].encode() if k in added else bytes(byte[x] for x in names.get(k, ""))
                  for k in range(max(names) + 1)]
        self.n_bytes = np.array([len(x) for x in tokens])
        self.begins = np.cumsum(self.n_bytes) - self.n_bytes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _encode(self, texts: list[str], parallel: bool = False) -> list[list[int]]:
        """Spark's tasks keep all cores busy, and each thread takes memory, so threads serve long runs only."""
        os.environ["TOKENIZERS_PARALLELISM"] = str(parallel).lower()
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def join(self, left: list[int], right: list[int], text: bytes, middle: int) -> list[int]:
        """Tokens of ``text``, a run without breaks, from those of its parts before and after ``middle``."""
        keep = JOIN
        while True:
            i, j = max(0, len(left) - keep), min(len(right), keep)
            start = middle - int(self.n_bytes[left[i:]].sum())
            end = middle + int(self.n_bytes[right[:j]].sum())
            while i and text[start] & 0xC0 == 0x80:  # a token may begin within a character
                i -= 1
                start -= int(self.n_bytes[left[i]])
            while j < len(right) and text[end] & 0xC0 == 0x80:
                end += int(self.n_bytes[right[j]])
                j += 1
            window = self._encode([text[start:end].decode()])[0]
            if (not i or window[0] == left[i]) and (j == len(right) or window[-1] == right[j - 1]):
                return left[:i] + window + right[j:]
            keep *= 2

    def encode_run(self, run: str) -> list[int]:
        """Tokens of a run without breaks: leaves in parallel, then joins, pair by pair."""
        count = 1 << max(0, (len(run) - 1) // LEAF).bit_length()
        cuts = [len(run) * k // count for k in range(count + 1)]
        leaves = [run[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        parts = [(ids, leaf.encode()) for ids, leaf in zip(self._encode(leaves, parallel=True), leaves, strict=True)]
        while len(parts) > 1:
            parts = [(self.join(a, b, x + y, len(x)), x + y)
                     for (a, x), (b, y) in zip(parts[::2], parts[1::2], strict=True)]
        return parts[0][0]

    def encode_long(self, text: str) -> list[int]:
        """Tokens of a text that may hold special tokens and long runs."""
        ids: list[int] = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                    ids += self.encode_run(part[a:b])
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and where each text's begin, with the end last."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        # Pieces begin with texts, and at white space after anything else.
        space = (data == 32) | (data == 10)
        at = np.flatnonzero(space[1:] & (data[:-1] > 32)) + 1
        begins = np.zeros(len(data) + 1, bool)
        begins[at[~_after_unicode_space(data, at)]] = True
        begins[offsets] = True
        begins[-1] = True
        cuts = np.flatnonzero(begins)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                       [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        flat, n_ids = self._distinct(coded.dictionary)
        which = coded.indices.to_numpy()
        lengths = n_ids[which]
        ids = flat[slices((np.cumsum(n_ids) - n_ids)[which], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.searchsorted(cuts, offsets)]

    def _distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the distinct ``pieces`` in a row, and how many each has."""
        starts = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        sizes = np.diff(starts)
        # Those that begin, but don't end, with white space keep their breaks when put together, which saves calls.
        first, end = data[starts[:-1]], starts[1:]
        joined = ((first == 32) | (first == 10)) & (sizes <= LEAF) & (data[end - 1] > 32) & ~_after_unicode_space(data, end)
        some = np.flatnonzero(joined)
        ends = np.cumsum(sizes[some])
        group = (ends - 1) // GROUP if len(some) else ends
        firsts = np.flatnonzero(np.diff(group, prepend=-1))
        together = data[slices(starts[some], sizes[some])].tobytes()
        edges = [*(ends[firsts] - sizes[some][firsts]).tolist(), len(together)]
        texts = [together[a:b].decode() for a, b in zip(edges, edges[1:], strict=False)]
        ids = np.fromiter(chain.from_iterable(self._encode(texts)), np.uint32)
        last = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends)
        n_ids = np.zeros(len(pieces), np.int64)
        n_ids[some] = np.diff(last, prepend=-1)
        others = np.flatnonzero(~joined)
        rest = pieces.take(pa.array(others)).cast(pa.large_string()).to_pylist()
        short = iter(self._encode([x for x in rest if len(x) <= LEAF]))
        found = [next(short) if len(x) <= LEAF else self.encode_long(x) for x in rest]
        n_ids[others] = [len(x) for x in found]
        flat = np.empty(n_ids.sum(), np.uint32)
        begin = np.cumsum(n_ids) - n_ids
        flat[slices(begin[some], n_ids[some])] = ids
        flat[slices(begin[others], n_ids[others])] = np.fromiter(chain.from_iterable(found), np.uint32)
        return flat, n_ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that the ids between neighbouring ``offsets`` stand for; bytes that are no UTF-8 become U+FFFD."""
        data = self.bytes[slices(self.begins[ids], self.n_bytes[ids])]
        ends = np.concatenate([[0], np.cumsum(self.n_bytes[ids])])[offsets]
        packed = [None, pa.py_buffer(ends), pa.py_buffer(data)]
        try:
            return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, packed).cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([data[a:b].tobytes().decode(errors="replace")
                             for a, b in zip(ends, ends[1:], strict=False)], pa.string())


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """Per row: ``id_col`` and ``ids``, its text's token ids as unsigned 32-bit little-endian numbers.

    With ``decode`` also ``decoded``, the text that the ids give again.  A null
    or empty text has no ids and decodes to an empty text.  Repeated rows are
    each encoded; other columns are left out.
    """
    key = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "ids", *["decoded"] * decode]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder(tokenizer).encode(batch.column(1))
        packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows,
                                       [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids.astype("<u4"))])
        texts = [encoder(tokenizer).decode(ids, offsets)] if decode else []
        return pa.RecordBatch.from_arrays([batch.column(0), packed.cast(pa.binary()), *texts], names)

    return map_batches(docs.select(id_col, text_col), run, f"`{id_col}` {key}, ids binary" + ", decoded string" * decode)


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """Per row of :func:`encode_texts`: ``id_col`` and ``decoded``, the text of its ids; null ids give an empty text."""
    key = encoded.schema[id_col].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = byte_buffer(batch.column(1).fill_null(b""))
        texts = encoder(tokenizer).decode(data.view("<u4"), offsets // 4)
        return pa.RecordBatch.from_arrays([batch.column(0), texts], [id_col, "decoded"])

    return map_batches(encoded.select(id_col, "ids"), run, f"`{id_col}` {key}, decoded string")
