"""Words of whole texts as 64-bit hashes, computed for a column at a time.

A word is a run of bytes other than space and the control characters tab to carriage return;
A-Z are lower-cased, nothing else is folded.  Each word becomes a 64-bit hash (a multilinear hash
of its bytes, then mixed), so counting and comparing words works on fixed-width integers: two of
``n`` distinct words share a hash with probability about ``n * n / 2**65``.

The functions run inside Arrow batches on the executors.  Texts are worked through in pieces of a
few megabytes cut at white space, so memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are hashed at once; numpy needs about 30 times as much for its work.
PIECE_BYTES = 2 << 20

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of the splitmix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _random(n: int, seed: int) -> np.ndarray:
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15))


# One random number for each byte value; upper-case ASCII letters share that of the lower case.
_BYTE = _random(256, 1 << 32)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _random(1 << 12, 1 << 33) | np.uint64(1)


def _place(n: int) -> np.ndarray:
    """An odd random multiplier for each of the first ``n`` places of a word."""
    global _PLACE
    if n > len(_PLACE):
        _PLACE = _random(1 << (n - 1).bit_length(), 1 << 33) | np.uint64(1)
    return _PLACE


def _hash_piece(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, length) of each word of a piece."""
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts
    lengths = ends - starts
    kept = data[inside]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(kept), dtype=np.int64) - np.repeat(first, lengths)
    terms = _BYTE[kept] * _place(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64)), starts, lengths


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; nulls count as empty texts."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and the number of words of each text."""
    return word_spans(texts)[:2]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`word_hashes`, with the start of each word among the bytes of the column, and its length."""
    data, at = utf8_buffer(texts)
    hashes, begins, sizes, counts = [], [], [], np.zeros(len(at) - 1, np.int64)
    # Each text is preceded by a cut, so that words of neighbouring texts stay apart.
    text, begin = 0, 0
    while text < len(counts):
        last = int(np.searchsorted(at, begin + PIECE_BYTES, "right")) - 1
        if last > text:
            end = int(at[last])
        else:  # one long text: cut it at white space
            end = int(at[text + 1])
            if end - begin > PIECE_BYTES:
                cut = begin + PIECE_BYTES
                while cut < end and not (space := _SPACE[data[cut : cut + 65536]]).any():
                    cut += 65536
                end = min(end, cut + int(space.argmax())) if cut < end else end
            last = text + 1 if end == at[text + 1] else text
        inner = at[text + 1 : max(last, text)] - begin
        piece = data[begin:end]
        if len(inner):
            piece, moved = np.insert(piece, inner, 0x20), np.arange(1, len(inner) + 1)
            bounds = np.concatenate([inner + moved, [len(piece)]])
        else:
            bounds = np.array([len(piece)])
        found, starts, lengths = _hash_piece(piece)
        upto = np.searchsorted(starts, bounds, "left")
        words = np.diff(upto, prepend=0)
        counts[text : text + len(bounds)] += words
        hashes.append(found)
        begins.append(begin + starts - np.repeat(np.arange(len(bounds)), words))
        sizes.append(lengths)
        text, begin = last, end
    if not hashes:
        return np.empty(0, np.uint64), counts, np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(hashes), counts, np.concatenate(begins), np.concatenate(sizes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def in_blocks(texts: pa.Array, most: int = 4 << 20, rows: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut a string column so that each part holds about ``most`` bytes, or one text, and at most ``rows`` texts."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, at = utf8_buffer(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        end = min(end, row + rows)
        yield texts.slice(row, end - row)
        row = end
