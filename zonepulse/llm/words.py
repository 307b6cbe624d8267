"""Cutting whole batches of texts into words with a few array operations.

Python loops over single words are the slow part of text jobs. These helpers
find all words of an Arrow batch at once and give every *distinct* word a
small number, so costly work (tokenising, feature extraction) is done once
per distinct word of a batch and copied to its repetitions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of a batch: ``codes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of an Arrow string column, and each text's bounds in them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of the byte runs between consecutive bounds."""
    if bounds[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def numbered(data: np.ndarray, cuts: np.ndarray, text_bounds: np.ndarray) -> Words:
    """Number the distinct runs between consecutive ``cuts``; text bounds must be among the cuts."""
    coded = binary_array(data, cuts).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(cuts, text_bounds))


def split_words(texts: pa.Array, lower: bool = False, kinds: np.ndarray | None = None) -> Words:
    """Words between ASCII white space; ``lower`` turns A-Z into a-z.

    ``kinds`` gives each byte a kind: words are also cut between bytes of different kinds above zero.
    """
    data, bounds = text_bytes(texts)
    inside = ~SPACES[data]
    first = inside.copy()
    if kinds is None:
        first[1:] &= ~inside[:-1]
    else:
        kind = kinds[data]
        first[1:] &= ~inside[:-1] | (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    starts_of_texts = bounds[:-1][bounds[:-1] < len(data)]
    first[starts_of_texts] = inside[starts_of_texts]
    kept = np.cumsum(inside, dtype=np.int64)
    starts = np.flatnonzero(first)
    letters = data[inside]
    cuts = np.append(kept[starts] - 1, len(letters)) if len(starts) else np.zeros(1, np.int64)
    coded = binary_array(LOWER[letters] if lower else letters, cuts).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts, bounds))


def spread(values: np.ndarray, value_bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[value_bounds[c]:value_bounds[c + 1]]`` for each code ``c``.

    Returns the values and the bounds of each code's part in them.
    """
    sizes = np.diff(value_bounds)[codes]
    ends = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(sizes, out=ends[1:])
    places = np.repeat(value_bounds[:-1][codes] - ends[:-1], sizes)
    places += np.arange(ends[-1])
    return values[places], ends


def byte_strings(column: pa.Array) -> list[bytes]:
    """The values of an Arrow binary column; much faster than ``to_pylist`` for many short ones."""
    data, bounds = text_bytes(column)
    body, at = data.tobytes(), bounds.tolist()
    return [body[i:j] for i, j in zip(at, at[1:])]


def slices(batches, text: str = "text", max_bytes: int = 1 << 22):
    """Cut Arrow batches into parts of about ``max_bytes`` of text, so that array work stays small.

    A longer text forms a part of its own.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        if batch.num_rows == 0:
            continue
        bounds = text_bytes(column)[1]
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
