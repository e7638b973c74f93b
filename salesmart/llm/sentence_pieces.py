"""SentencePiece encoding via a sharded lookup table of the corpus's distinct chunks, plus decoding.

A chunk is a word with its leading whitespace markers. If no piece in the model spans a word and the next marker,
a text's token ids are the concatenated ids of its chunks, so each distinct chunk only needs to be encoded once:

1. Documents are grouped into blocks. Each block is dictionary-encoded as its distinct chunks plus the chunk
   index for every position in its texts.
2. Chunks are hash-partitioned into the table's shards. A shard encodes each of its chunks once and returns the
   ids to every block that requested them.
3. The responses are joined back to their blocks, and the ids are reassembled by position.

Chunks are deduplicated within each block, so frequent words don't become hot keys. Requests and responses are
packed into one row per block and shard, because one row per word would be many times larger than the corpus.
"""

from __future__ import annotations

import bz2
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from salesmart.llm.chunk_blocks import chunk_texts, reassemble_texts, make_block
from salesmart.llm.expressions import text_or_empty
from salesmart.llm.tasks import map_rows, ship_package, take_text_batch
from salesmart.operators.hot_keys import get_shuffle_partitions
from salesmart.storage.scratch import materialize

# Appending these protobuf fields to a serialised model disables its normaliser: no character map, no dummy
# prefix and no trimming. Chunks come from text that is already normalised.
_NORMALISER_OFF = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# This byte never occurs in valid UTF-8.
_CHUNK_SEPARATOR = b"\xff"
_BATCH_CHARS = 1_000_000
# A prime larger than any task count, so each (partition id, block index) pair maps to a unique block id.
_BLOCK_STRIDE = 2**31 - 1
# Bounds task memory when there are too few shards for the corpus. Evicted chunks are re-encoded.
_MAX_CHUNKS_IN_MEMORY = 1_000_000


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    block_chars: int = 32_000_000,
    decode: bool = False,
) -> DataFrame:
    """Encode each row of `doc_id` and `text` as `doc_id` and SentencePiece token `ids`, with the EOS id appended.

    Null text is treated as empty and encodes to just the EOS id. Text longer than `block_chars` simply produces a
    larger block. `doc_id` is only passed through, so null ids and duplicate rows are preserved. Empty input returns
    an empty result, and other columns are ignored. If the model's pieces cross markers, each text is a single chunk.
    The lookup table has one shard per shuffle partition. `model_path` is read on the driver and sent with the tasks.

    `decode` adds the same `text` as `decode_pieces`, without a second Python worker and batch of ids per task.
    """
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    if processor.eos_id() < 0:
        raise ValueError(f"{model_path} has no end id")
    shards = get_shuffle_partitions(docs.sparkSession)
    split_partition = partial(
        _split_into_blocks,
        model,
        _get_chunk_start_bytes(processor),
        block_chars,
        shards,
    )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    schema = (
        "block long, shard int, packed binary, doc_ids array<long>, lengths array<long>"
    )
    blocks = materialize(map_rows(texts, split_partition, schema), "chunks")

    requests = blocks.filter("shard IS NOT NULL").select("block", "shard", "packed")
    by_shard = requests.repartition(shards, "shard").sortWithinPartitions("shard")
    responses = map_rows(
        by_shard,
        partial(_segment_shards, model),
        "block long, shard int, packed binary",
    )

    layouts_and_responses = blocks.filter("shard IS NULL").unionByName(
        responses, allowMissingColumns=True
    )
    # Blocks are large, so assign them round-robin. Hash partitioning would give some tasks several and others none.
    partition_id = (col("block") % shards).cast("int")
    by_block = layouts_and_responses.repartitionById(
        shards, partition_id
    ).sortWithinPartitions("block", "shard")
    if decode:
        return map_rows(
            by_block,
            partial(_reassemble_and_decode, model),
            "doc_id long, ids array<int>, text string",
        )
    return map_rows(
        by_block, partial(_reassemble_ids, model), "doc_id long, ids array<int>"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `ids` and the SentencePiece-decoded `text` for each row. Null `ids` decode to null."""
    model = Path(model_path).read_bytes()
    ship_package(encoded.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        processor = _load_processor(model)
        texts = (
            processor.decode(row.values.to_numpy().tolist()) if row.is_valid else None
            for row in ids
        )
        return pa.array(texts, pa.string(), size=len(ids))

    return encoded.select("doc_id", "ids", decode("ids").alias("text"))


@lru_cache(maxsize=2)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _get_id_typecode(model: bytes) -> str:
    return "H" if _load_processor(model).vocab_size() <= 1 << 16 else "I"


def _get_chunk_start_bytes(processor: SentencePieceProcessor) -> bytes:
    """Return the bytes that can safely start a chunk because no piece joins them to the preceding word.

    A space represents the whitespace marker and is converted back during encoding. If the model allows it, a newline
    also starts a chunk, since the two words around it would rarely occur together again.
    """
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    for starters in ("▁\n", "▁"):
        crosses_boundary = re.compile(f"[^{starters}][{starters}]").search
        if not any(
            map(crosses_boundary, pieces)
        ) and processor.unk_id() not in processor.encode(starters):
            return starters.replace("▁", " ").encode()
    return b""


def _split_into_blocks(
    model: bytes, starters: bytes, block_chars: int, shards: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for block_index, first_row in enumerate(rows):
        block_id = TaskContext.get().partitionId() + block_index * _BLOCK_STRIDE
        for row in _build_block_rows(
            model,
            starters,
            shards,
            take_text_batch(chain([first_row], rows), block_chars),
        ):
            yield block_id, *row
        pa.default_memory_pool().release_unused()


def _build_block_rows(
    model: bytes, starters: bytes, shards: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the block's layout row (with a null shard), followed by its request row for each shard."""
    normalise = _load_processor(model).normalize
    doc_ids = []
    parts = []
    while batch := list(take_text_batch(rows, _BATCH_CHARS)):
        doc_ids += [doc_id for doc_id, _ in batch]
        parts.append(
            chunk_texts(
                [normalise(text).replace("▁", " ").encode() for _, text in batch],
                starters,
            )
        )
    block = make_block([part.chunks for part in parts], shards)
    yield None, block.layout, doc_ids, np.concatenate([part.lengths for part in parts])
    for shard, chunks in block.chunks_by_shard():
        yield shard, bz2.compress(_CHUNK_SEPARATOR.join(chunks)), None, None


def _segment_shards(model: bytes, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the token ids of each request's chunks in order, terminating each chunk with the EOS id."""
    processor = _load_processor(model + _NORMALISER_OFF)
    typecode = _get_id_typecode(model)
    eos_suffix = [processor.eos_id()]

    @lru_cache(maxsize=_MAX_CHUNKS_IN_MEMORY)
    def encode_chunk(chunk: bytes) -> bytes:
        return array(typecode, processor.encode(chunk.decode()) + eos_suffix).tobytes()

    for _, requests in groupby(rows, key=itemgetter(1)):
        for block_id, shard, packed in requests:
            chunks = bz2.decompress(packed).split(_CHUNK_SEPARATOR)
            yield block_id, shard, bz2.compress(b"".join(map(encode_chunk, chunks)))
        encode_chunk.cache_clear()


def _reassemble_ids(model: bytes, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rebuild each document's token ids. Expects each block's layout row first, then its responses in shard order."""
    eos_id = _load_processor(model).eos_id()
    for _, (layout_row, *responses) in groupby(rows, key=itemgetter(0)):
        _, _, layout, doc_ids, lengths = layout_row
        chunk_tokens = np.frombuffer(
            b"".join(bz2.decompress(row[2]) for row in responses),
            _get_id_typecode(model),
        )
        for doc_id, ids in zip(
            doc_ids,
            reassemble_texts(layout, lengths, chunk_tokens, eos_id),
            strict=True,
        ):
            yield doc_id, np.append(ids, eos_id).astype(np.int32)


def _reassemble_and_decode(model: bytes, rows: Iterator[tuple]) -> Iterator[tuple]:
    processor = _load_processor(model)
    return (
        (doc_id, ids, processor.decode(ids.tolist()))
        for doc_id, ids in _reassemble_ids(model, rows)
    )
