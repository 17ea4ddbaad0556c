"""Words, hashes and column access shared by the text operators.

A word is a run of bytes without ASCII white space.  ``bytes.split()`` and ``bytes.lower()``
have exactly that meaning, so text is handled as UTF-8 bytes throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Entries of a worker's word table before it is emptied; about 100 bytes each.
WORD_TABLE_SIZE = 600_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text in an Arrow column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base and its inverse, as far as needed
WORDS = np.ones(256, np.uint8)
WORDS[list(b" \t\n\r\x0b\x0c")] = 0


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        for i, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            grown = np.full(max(2 * n, 1 << 16), base, np.uint64)
            grown[0] = 1
            _powers[i] = np.cumprod(grown)
    return _powers


def run_hashes(text: bytes, kinds: np.ndarray = WORDS) -> np.ndarray:
    """A 64-bit hash for every run of bytes of one kind, in order; runs of kind 0 are left out.

    ``kinds`` gives the kind of each byte value; by default the runs are the text's words.
    """
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    powers, inverses = _powers_up_to(len(data))
    kind = kinds[data]
    starts = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    sums = np.append(np.uint64(0), np.cumsum(_BYTE_HASHES[data] * powers[: len(data)]))
    runs = np.diff(np.append(sums[starts], sums[-1])) * inverses[starts]
    return mix(runs[kind[starts] > 0])


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, width):
        total *= _BASE
        total += hashes[i : i + n]
    return mix(total)
