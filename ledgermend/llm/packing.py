"""Token ids packed in patched frame-of-reference blocks.

A block holds up to ``BLOCK`` ids: the smallest id is subtracted, the rest is packed with as many
bits as the ``PERCENTILE`` of the differences needs, and larger ones are patched from a list.
Layout, little-endian: count u16, width u8, exceptions u16, smallest id u32, packed bits, then
the positions (u16) and differences (u32) of the exceptions.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 1024
PERCENTILE = 90
HEAD = struct.Struct("<HBHI")


def pack_bits(values: np.ndarray, width: int) -> bytes:
    kind = ">u2" if width <= 16 else ">u4"
    size = int(kind[-1])
    bits = np.unpackbits(values.astype(kind).view(np.uint8).reshape(-1, size), axis=1)
    return np.packbits(bits[:, 8 * size - width:]).tobytes()


def unpack_bits(data: memoryview, count: int, width: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width).reshape(count, width)
    size = 2 if width <= 16 else 4
    wide = np.zeros((count, 8 * size), np.uint8)
    wide[:, 8 * size - width:] = bits
    return np.packbits(wide, axis=1).view(f">u{size}").reshape(count).astype(np.uint32)


def pack_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    rest = ids - np.uint32(low)
    width = int(np.partition(rest, k := (len(rest) - 1) * PERCENTILE // 100)[k]).bit_length()
    large = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    packed = pack_bits(rest & np.uint32((1 << width) - 1), width) if width else b""
    return b"".join([HEAD.pack(len(ids), width, len(large), low), packed,
                     large.astype("<u2").tobytes(), rest[large].astype("<u4").tobytes()])


def unpack_block(data: memoryview, start: int = 0) -> np.ndarray:
    count, width, exceptions, low = HEAD.unpack_from(data, start)
    at = start + HEAD.size
    end = at + (count * width + 7) // 8
    rest = unpack_bits(data[at:end], count, width) if width else np.zeros(count, np.uint32)
    if exceptions:
        where = np.frombuffer(data, "<u2", exceptions, end)
        rest[where] = np.frombuffer(data, "<u4", exceptions, end + 2 * exceptions)
    return rest + np.uint32(low)


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All blocks of the ids, and the byte at which each one starts."""
    blocks, starts, at = [], [], 0
    for i in range(0, len(ids), BLOCK):
        blocks.append(pack_block(ids[i:i + BLOCK]))
        starts.append(at)
        at += len(blocks[-1])
    return b"".join(blocks), starts


def unpack(data: bytes, starts: list[int], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from position ``first`` up to ``last``; only the blocks that hold them are read."""
    view, begin = memoryview(data), first // BLOCK
    end = len(starts) if last is None else -(-last // BLOCK)
    parts = [unpack_block(view, s) for s in starts[begin:end]]
    ids = np.concatenate(parts) if parts else np.empty(0, np.uint32)
    return ids[first - begin * BLOCK:None if last is None else last - begin * BLOCK]
