"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are hashed together up to this many bytes at a time; a longer text alone.
CHUNK_BYTES = 1 << 18
# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE = b"\t\n\x0b\x0c\r "

_random = np.random.default_rng(77)
_BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RADIX = 0x5851F42D4C957F2D
_MIX = np.uint64(0x9E3779B97F4A7C15)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x * _MIX
    return x ^ (x >> np.uint64(32))


def _radix_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, factor in (("up", _RADIX), ("down", pow(_RADIX, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def normal_bytes(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased; null is empty."""
    return (text or "").encode("utf-8", "replace").lower()


def hash_words(data: bytes, is_space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words of ``data``.

    ``is_space`` says for each byte value whether it separates words.  A word's hash is a
    polynomial of its bytes modulo 2**64, from running sums over all of ``data``.
    """
    raw = np.frombuffer(data, np.uint8)
    gap = np.concatenate(([True], is_space[raw], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _radix_powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def space_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


def chunks(texts: Iterable[str | None], separators: bytes = SPACE
           ) -> Iterator[list[np.ndarray]]:
    """Word hashes of each text, in order, a chunk of texts at a time."""
    table = space_table(separators)
    pending: list[bytes] = []
    held = 0

    def flush() -> list[np.ndarray]:
        hashes, starts = hash_words(b"\n".join(pending), table)
        ends = np.cumsum([len(p) + 1 for p in pending])
        return np.split(hashes, np.searchsorted(starts, ends[:-1]))

    for text in texts:
        data = normal_bytes(text)
        if pending and held + len(data) > CHUNK_BYTES:
            yield flush()
            pending, held = [], 0
        pending.append(data)
        held += len(data) + 1
    if pending:
        yield flush()
