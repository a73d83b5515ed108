"""Chunk codec for token files: ids are split into separately compressed bit or byte planes.

Frequent tokens have low ids, so the high-order planes are mostly zero and compress much better
than they would if interleaved with the high-entropy low-order bits.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import zstandard

from waybill.llm.kernels.arrays import lengths_to_offsets


def compress_chunk(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Return one Zstandard frame per 1-bit or 8-bit plane, from the lowest to the highest used."""
    shifts = range(0, max(1, int(ids.max()).bit_length()), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    if plane_bits == 1:
        planes = (np.packbits(plane & 1) for plane in planes)
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(plane.data) for plane in planes]


def decompress_chunk(
    frames: bytes, frame_sizes: Sequence[int], count: int, plane_bits: int
) -> np.ndarray:
    """Decode a chunk of ``count`` token ids. A corrupt frame raises ``zstandard.ZstdError``."""
    ids = np.zeros(count, "<u4")
    for plane_index, (start, stop) in enumerate(
        pairwise(lengths_to_offsets(frame_sizes))
    ):
        plane = np.frombuffer(zstandard.decompress(frames[start:stop]), np.uint8)
        if plane_bits == 1:
            plane = np.unpackbits(plane, count=count)
        ids |= plane.astype(np.uint32) << (plane_index * plane_bits)
    return ids
