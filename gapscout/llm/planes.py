"""Byte-plane and bit-plane compression of token ids.

Frequent tokens have small ids, so the high bits vary far less than the low bits. Each block of ids is therefore
transposed into planes that hold the same byte or bit of every id, and each plane is a separate Zstandard frame.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from gapscout.llm.json_tokenizer import ID_TYPE


@dataclass(frozen=True)
class PlaneCodec:
    """Codec that splits blocks of ``ids_per_block`` ids, each ``id_bits`` wide, into planes of 8 or 1 ``plane_bits``.

    Planes are stored least significant first. A bit plane packs eight ids per byte in little-endian bit order.
    """

    id_bits: int
    plane_bits: int = 8
    ids_per_block: int = 2**16
    level: int = 3

    def __post_init__(self) -> None:
        if (
            not 1 <= self.id_bits <= 32
            or self.plane_bits not in (1, 8)
            or self.ids_per_block < 1
        ):
            raise ValueError(
                "id_bits must be 1 to 32, plane_bits 1 or 8, and ids_per_block positive"
            )

    @property
    def n_planes(self) -> int:
        return -(-self.id_bits // self.plane_bits)

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Compress ``ids`` into frames, ordered by block and then plane. Only the last block may be partial."""
        if int(ids.max(initial=0)) >> self.id_bits:
            raise ValueError(f"the id {ids.max()} has more than {self.id_bits} bits")
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        blocks = (
            ids[start : start + self.ids_per_block]
            for start in range(0, len(ids), self.ids_per_block)
        )
        return [
            compressor.compress(self._plane(block, plane_idx))
            for block in blocks
            for plane_idx in range(self.n_planes)
        ]

    def decompress(self, frames: Sequence[bytes], start: int, stop: int) -> np.ndarray:
        """Return the ids from ``start`` to ``stop`` (exclusive), decompressing only the blocks that contain them."""
        decompressor = zstandard.ZstdDecompressor()
        first_block, n_skipped = divmod(start, self.ids_per_block)
        ids = np.zeros(n_skipped + stop - start, ID_TYPE)
        for block_idx, offset in enumerate(
            range(0, len(ids), self.ids_per_block), first_block
        ):
            block = ids[offset : offset + self.ids_per_block]
            for plane_idx in range(self.n_planes):
                plane = np.frombuffer(
                    decompressor.decompress(
                        frames[block_idx * self.n_planes + plane_idx]
                    ),
                    np.uint8,
                )
                plane = (
                    np.unpackbits(plane, bitorder="little")
                    if self.plane_bits == 1
                    else plane
                )
                block |= plane[: len(block)].astype(ID_TYPE) << (
                    plane_idx * self.plane_bits
                )
        return ids[n_skipped:]

    def _plane(self, block: np.ndarray, plane_idx: int) -> np.ndarray:
        plane_bytes = (block >> (plane_idx * self.plane_bits)).astype(np.uint8)
        return (
            np.packbits(plane_bytes & 1, bitorder="little")
            if self.plane_bits == 1
            else plane_bytes
        )
