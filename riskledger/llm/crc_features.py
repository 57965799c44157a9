"""CRC-32 checksums of any substrings after one scan of the text.

The register of a CRC is linear over GF(2): feeding n further bytes to a
checksum shifts it by a matrix that depends on n alone. So the checksum of a
substring follows from the running ones at its two ends: shift the first by
the substring's length and it cancels out of the second.

Running checksums are kept per chunk of a few bytes, for many chunks side by
side, and joined by shifts of doubling distance.
"""

from __future__ import annotations

import functools

import numpy as np

#: Bytes whose running checksums are computed one after the other.
CHUNK = 64
ONES = np.uint32(0xFFFFFFFF)


@functools.cache
def byte_table() -> np.ndarray:
    """The register after one byte, by the reflected polynomial of zlib."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


@functools.cache
def shift_tables(step: int) -> np.ndarray:
    """``[n, k, b]``: what byte ``k`` of a register, if it is ``b``, turns into
    after ``n * step`` zero bytes, for n below ``CHUNK``."""
    one = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if step == 1:
        def further(x: np.ndarray) -> np.ndarray:
            return byte_table()[x & 0xFF] ^ (x >> 8)
    else:
        def further(x: np.ndarray) -> np.ndarray:
            # The step in two parts, each within the tables of shorter steps.
            return shift(shift(x, np.full(x.shape, step - step // CHUNK)), np.full(x.shape, step // CHUNK))
    out = [one]
    for _ in range(CHUNK - 1):
        out.append(further(out[-1]))
    return np.stack(out)


def shift(register: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Each register after ``n`` zero bytes."""
    out, step, n = register, 1, n.astype(np.int64)
    while n.any():
        digit, table = n % CHUNK, shift_tables(step).reshape(-1)
        at = digit * 1024
        out = (table[at + (out & 0xFF)] ^ table[at + 256 + (out >> 8 & 0xFF)] ^ table[at + 512 + (out >> 16 & 0xFF)]
               ^ table[at + 768 + (out >> 24)])
        n, step = n // CHUNK, step * CHUNK
    return out


class RunningChecksums:
    """Registers before every byte of ``data``, starting from zero."""

    def __init__(self, data: np.ndarray):
        chunks = -(-len(data) // CHUNK) + 1  # the last one for the end of the data
        padded = np.zeros(chunks * CHUNK, np.uint8)
        padded[:len(data)] = data
        columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
        table = byte_table()
        self.inner = np.zeros((CHUNK + 1, chunks), np.uint32)
        for k in range(CHUNK):
            register = self.inner[k]
            self.inner[k + 1] = table[(register ^ columns[k]) & 0xFF] ^ (register >> 8)
        # The register at the start of each chunk, from those of 1, 2, 4, ... chunks.
        start = np.append(np.uint32(0), self.inner[CHUNK, :-1])
        reach = 1
        while reach < chunks:
            start[reach:] ^= shift(start[:-reach], np.full(chunks - reach, reach * CHUNK))
            reach *= 2
        self.start = start

    def at(self, position: np.ndarray) -> np.ndarray:
        chunk, inside = position // CHUNK, position % CHUNK
        return shift(self.start[chunk], inside) ^ self.inner[inside, chunk]

    def checksum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """CRC-32 of each ``data[start:end]``, as zlib gives it."""
        return self.between(self.at(starts), self.at(ends), ends - starts)

    @staticmethod
    def between(before: np.ndarray, after: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The same from the registers at both ends."""
        return after ^ shift(before ^ ONES, length) ^ ONES
