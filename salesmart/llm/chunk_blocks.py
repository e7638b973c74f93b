"""Dictionary encoding for a block of texts: its distinct chunks, plus a layout that maps each position to a chunk."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_CHUNK_BATCH_SIZE = 50_000


class ChunkedTexts(NamedTuple):
    """A flat array of the chunks of several texts, and the number of chunks per text."""

    chunks: pa.Array
    lengths: np.ndarray


class Block(NamedTuple):
    """The packed layout, the distinct chunks in descending frequency order, and each chunk's lookup table shard."""

    layout: bytes
    chunks: pa.Array
    shards: np.ndarray

    def chunks_by_shard(self) -> Iterator[tuple[int, list[bytes]]]:
        order = np.argsort(self.shards, kind="stable")
        shards, starts = np.unique(self.shards[order], return_index=True)
        for shard, indices in zip(
            shards.tolist(), np.split(order, starts)[1:], strict=True
        ):
            yield shard, self.chunks.take(indices).to_numpy(
                zero_copy_only=False
            ).tolist()


def chunk_texts(texts: Sequence[bytes], delimiters: bytes) -> ChunkedTexts:
    """Split texts into zero-copy chunks, starting a new chunk at each text and each run of bytes in `delimiters`."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    is_delimiter = np.isin(data, np.frombuffer(delimiters, np.uint8), kind="sort")
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_delimiter[1:] & ~is_delimiter[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return ChunkedTexts(chunks, np.diff(np.searchsorted(offsets, text_offsets)))


def make_block(chunks: Iterable[pa.Array], n_shards: int) -> Block:
    """Dictionary-encode chunks, assigning ids by descending frequency so that most positions get small codes."""
    batches = pc.dictionary_encode(
        pa.chunked_array(chunks), memory_pool=pa.system_memory_pool()
    ).chunks
    dictionary = batches[0].dictionary if batches else pa.array([], pa.binary())
    counts = np.zeros(len(dictionary), np.int64)
    for batch in batches:
        np.add.at(counts, batch.indices.to_numpy(), 1)
    frequency_order = np.argsort(-counts, kind="stable")
    dictionary = dictionary.take(frequency_order)
    shards = np.fromiter(
        _compute_checksums(dictionary), np.uint32, len(dictionary)
    ) % np.uint32(n_shards)
    # Singleton chunks sort last and in order of appearance, so they can all be encoded as 0.
    codes = np.where(counts == 1, 0, np.argsort(frequency_order) + 1).astype(np.uint32)
    return Block(
        _pack_layout((codes[batch.indices.to_numpy()] for batch in batches), shards),
        dictionary,
        shards,
    )


def reassemble_texts(
    layout: bytes, lengths: Sequence[int], values: np.ndarray, separator: int
) -> Iterator[np.ndarray]:
    """Yield the concatenated chunk values for each text in a block.

    `values` holds one sequence per distinct chunk, each terminated by `separator`, in the order of
    `Block.chunks_by_shard`.
    """
    chunk_ids, shards = _unpack_layout(layout, sum(lengths))
    separator_offsets = np.flatnonzero(values == separator)
    chunk_to_sequence = np.argsort(np.argsort(shards, kind="stable"))
    ends = separator_offsets[chunk_to_sequence]
    sizes = (np.diff(separator_offsets, prepend=-1) - 1)[chunk_to_sequence]
    for text_chunk_ids in np.split(chunk_ids, np.cumsum(lengths)[:-1]):
        n_values = sizes[text_chunk_ids]
        yield values[
            np.repeat(ends[text_chunk_ids] - np.cumsum(n_values), n_values)
            + np.arange(n_values.sum())
        ]


def _compute_checksums(chunks: pa.Array) -> Iterator[int]:
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        yield from map(
            crc32, chunks.slice(start, _CHUNK_BATCH_SIZE).to_numpy(zero_copy_only=False)
        )


def _pack_layout(code_batches: Iterable[np.ndarray], shards: np.ndarray) -> bytes:
    """Pack and compress one byte per position, followed by the overflow codes and shards split into byte planes."""
    packed, overflow_codes = bytearray(), []
    for codes in code_batches:
        packed += np.minimum(codes, 255).astype(np.uint8).tobytes()
        overflow_codes.append(codes[codes >= 255])
    for plane in (
        np.concatenate([*overflow_codes, shards]).view(np.uint8).reshape(-1, 4).T
    ):
        packed += plane.tobytes()
    return zstandard.compress(packed, level=1)


def _unpack_layout(packed: bytes, n_positions: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed layout into the chunk id at each position and the shard of each chunk id."""
    byte_codes, planes = np.split(
        np.frombuffer(zstandard.decompress(packed), np.uint8), [n_positions]
    )
    codes = byte_codes.astype(np.uint32)
    is_overflow = byte_codes == 255
    is_singleton = byte_codes == 0
    codes[is_overflow], shards = np.split(
        planes.reshape(4, -1).T.flatten().view(np.uint32), [is_overflow.sum()]
    )
    codes[is_singleton] = np.arange(len(shards) - is_singleton.sum(), len(shards)) + 1
    codes -= 1
    return codes, shards
