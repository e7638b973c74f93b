"""Store token ids in binary files, compressed per document with a shared zstandard dictionary.

A short document has too little context to compress well alone, and compressing many together would make random
access expensive. A dictionary trained on token id arrays supplies the context instead. A store is a directory:

    dictionary.zstd    the compression dictionary
    shards/*.bin       the dictionary's SHA-256 (32 bytes), then one zstandard frame per document, sorted by doc_id
    index/             Parquet: each document's shard, file, byte offset and size, and token offset and count
    manifest.json      the id type, the dictionary's SHA-256, and each shard's file and starting token offset

Tasks read and write shards through `pyarrow.fs`, on a shared disk, HDFS or an object store. Each task attempt
writes its own file, which is only referenced once the index is committed, so a lost executor leaves at worst an
orphaned file. The manifest is written last and marks the store as complete.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import zstandard
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64

from salesmart.llm.expressions import text_or_empty
from salesmart.llm.sampling import sample_short_texts
from salesmart.llm.tasks import map_rows, take_text_batch
from salesmart.llm.word_encoder import word_encoder
from salesmart.storage.files import (
    create_file_atomically,
    create_text,
    qualify_path,
    list_names,
    read_bytes,
    read_text,
)
from salesmart.storage.scratch import create_local_dataframe

_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, size long, start_in_shard long, n_tokens long"
_COMPRESSION_LEVEL = 3
_BATCH_BYTES = 8_000_000
# The dictionary targets short documents, so it is trained on texts of at most this many bytes.
_SHORT_TEXT_BYTES = 8192


class _Encoding(NamedTuple):
    tokenizer: str
    end_id: int

    def serialise(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Encode `(doc_id, text)` rows as `(doc_id, token id bytes)`, appending `end_id` to each document."""
        encoder = word_encoder(self.tokenizer)
        eos_bytes = np.array(self.end_id, encoder.id_type).tobytes()
        while batch := list(take_text_batch(rows, _BATCH_BYTES)):
            doc_ids, texts = zip(*batch, strict=True)
            yield from zip(
                doc_ids, (ids + eos_bytes for ids in encoder.encode(texts)), strict=True
            )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_size: int = 112_640,
    max_training_docs: int = 4000,
) -> None:
    """Encode each row of `doc_id` and `text`, append `end_id`, and write a token store to the new `folder`.

    The dictionary is trained on at most `max_training_docs` short documents and is left empty if there are too few.
    Null text is treated as empty and stored as just `end_id`. Long texts are not truncated. Every row is stored,
    including duplicates, sorted by `doc_id` (nulls last) and then by text hash. Empty input produces an empty
    store, and other columns are ignored. At most one shard is written per shuffle partition.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    encoding = _Encoding(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("text")
    )
    dictionary = _train_dictionary(texts, encoding, dictionary_size, max_training_docs)
    create_file_atomically(spark, f"{folder}/dictionary.zstd", dictionary)

    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    write_shard = partial(
        _write_shard, encoding, dictionary, _shard_folder(spark, folder)
    )
    index = map_rows(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_shard,
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index")

    shard_sizes = sorted(
        _read_index(spark, folder)
        .groupBy("shard", "file")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    *shard_starts, total_tokens = accumulate(
        (n_tokens for _, _, n_tokens in shard_sizes), initial=0
    )
    manifest = {
        "id_type": word_encoder(encoding.tokenizer).id_type.str,
        "end_id": end_id,
        "n_tokens": total_tokens,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "shard_starts": {
            shard["file"]: start
            for shard, start in zip(shard_sizes, shard_starts, strict=True)
        },
    }
    create_text(spark, f"{folder}/manifest.json", json.dumps(manifest, indent=1))


def read_token_store(
    spark: SparkSession,
    folder: str,
    predicate: Column | str = "true",
    packed: bool = False,
) -> DataFrame:
    """Return the `doc_id`, `start` (global token offset) and `ids` of the stored documents.

    `predicate` filters on `doc_id`, `start` or `n_tokens`. It is applied to the index, so only the frames of
    matching documents are read. Reading fails if the dictionary's hash doesn't match the manifest or a shard header.
    With `packed`, `ids` holds little-endian int32 bytes that a tensor can wrap, instead of an array.
    """
    manifest = json.loads(read_text(spark, f"{folder}/manifest.json"))
    dictionary = read_bytes(spark, f"{folder}/dictionary.zstd")
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that the store was written with"
        )

    shard_starts = create_local_dataframe(
        spark, manifest["shard_starts"].items(), "file string, shard_start long"
    )
    index = _read_index(spark, folder).join(broadcast(shard_starts), "file")
    filtered = index.withColumn(
        "start", col("shard_start") + col("start_in_shard")
    ).filter(predicate)
    # Repartition for parallelism: the index is far smaller than the data it references, so it has too few splits.
    frames = filtered.repartition(
        max(len(manifest["shard_starts"]), 1), "file"
    ).sortWithinPartitions("file", "offset")
    read_frames = partial(
        _read_frames,
        manifest["id_type"],
        packed,
        dictionary,
        _shard_folder(spark, folder),
    )
    return map_rows(
        frames.select("file", "offset", "size", "doc_id", "start"),
        read_frames,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _train_dictionary(
    texts: DataFrame, encoding: _Encoding, dictionary_size: int, max_docs: int
) -> bytes:
    sample = sample_short_texts(texts, "doc_id", "text", max_docs, _SHORT_TEXT_BYTES)
    id_arrays = [
        bytes(row["ids"])
        for row in map_rows(
            sample, encoding.serialise, "doc_id long, ids binary"
        ).collect()
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_size, id_arrays, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _shard_folder(spark: SparkSession, folder: str) -> str:
    return re.sub(
        "^s3a:", "s3:", quote(qualify_path(spark, f"{folder}/shards"), safe=":/@")
    )


def _write_shard(
    encoding: _Encoding, dictionary: bytes, folder: str, rows: Iterator[tuple]
) -> Iterator[tuple]:
    if not (head := list(islice(rows, 1))):
        return
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    shard = TaskContext.get().partitionId()
    token_offset = 0
    filename = f"{shard:06d}-{uuid4().hex}.bin"
    bytes_per_id = word_encoder(encoding.tokenizer).id_type.itemsize
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{filename}", buffer_size=1 << 20) as file:
        byte_offset = file.write(sha256(dictionary).digest())
        for doc_id, ids in encoding.serialise(chain(head, rows)):
            size, n_tokens = (
                file.write(compressor.compress(ids)),
                len(ids) // bytes_per_id,
            )
            yield doc_id, shard, filename, byte_offset, size, token_offset, n_tokens
            byte_offset, token_offset = byte_offset + size, token_offset + n_tokens


def _read_frames(
    id_type: str, packed: bool, dictionary: bytes, folder: str, rows: Iterator[tuple]
) -> Iterator[tuple]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for filename, frames in groupby(rows, key=itemgetter(0)):
        with _open_shard(f"{folder}/{filename}", sha256(dictionary).digest()) as file:
            for _, byte_offset, size, doc_id, token_offset in frames:
                ids = np.frombuffer(
                    decompressor.decompress(file.read_at(size, byte_offset)), id_type
                ).astype("<i4")
                yield doc_id, token_offset, ids.tobytes() if packed else ids


def _open_shard(uri: str, dictionary_hash: bytes) -> NativeFile:
    fs, path = FileSystem.from_uri(uri)
    file = fs.open_input_file(path)
    if file.read(len(dictionary_hash)) != dictionary_hash:
        file.close()
        raise ValueError(f"{uri} was compressed with another dictionary")
    return file
