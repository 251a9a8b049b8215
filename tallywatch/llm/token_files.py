"""Read and write a corpus as files of Simple-8b encoded token ids, in ascending ``doc_id`` order.

Each file is a *shard*, a range of documents. Its records are *segments* of a few megabytes, each with the
encoded words, escapes and block offsets of :mod:`~tallywatch.llm.simple8b` and the ids and lengths of its
documents. Parquet is the container format, so Spark commits the files safely on any file system even when
tasks are retried. A sidecar metadata file records the starting token offset of each shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.llm.arrays import to_binary_array, lengths_to_offsets
from tallywatch.llm.simple8b import IDS_PER_BLOCK, PackedIds
from tallywatch.llm.tasks import (
    Columns,
    ensure_importable_on_workers,
    to_record_batch,
    iter_text_slices,
)
from tallywatch.llm.tokenizing import TextEncoder
from tallywatch.sources.folder import Folder

FORMAT = f"simple8b/{IDS_PER_BLOCK}"

_SEGMENTS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "word_offsets": pa.list_(pa.int64()),
        "escape_offsets": pa.list_(pa.int64()),
        "words": pa.binary(),
        "escapes": pa.binary(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# The ids are already bit-packed. Small row groups, with a size check after every segment, bound reader memory.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_tokens(docs: DataFrame, folder: Folder, encoder: TextEncoder) -> int:
    """Tokenize all texts, write the ids atomically to a new ``folder`` and return the token count.

    A null or empty text is encoded as just the end id, and long texts are not split across segments. Rows
    with a null ``doc_id`` come first. Rows with the same ``doc_id`` are all written, ordered by text hash.
    Other columns are ignored. Empty input produces a folder with no tokens.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    spark = docs.sparkSession
    ensure_importable_on_workers(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for row_slice in iter_text_slices(batch.columns):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][row_slice])
                location = {
                    "shard": [TaskContext.get().partitionId()],
                    "start_in_shard": [token_offset],
                }
                yield to_record_batch(
                    {
                        **location,
                        **_encode_segment(batch["doc_id"][row_slice], ids, offsets),
                    },
                    _SEGMENTS_SCHEMA,
                )
                token_offset += len(ids)

    sort_keys = [col("doc_id"), xxhash64("text")]
    shards = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with folder.publishing() as staging_folder:
        segments = shards.mapInArrow(encode_shard, from_arrow_schema(_SEGMENTS_SCHEMA))
        segments.write.options(**_WRITE_OPTIONS).parquet(staging_folder.path)
        shard_sizes = dict(
            _read_segments(staging_folder)
            .groupBy("shard")
            .agg(F.sum("n_tokens"))
            .collect()
        )
        shard_starts = list(
            accumulate(
                (
                    shard_sizes.get(shard, 0)
                    for shard in range(max(shard_sizes, default=-1) + 1)
                ),
                initial=0,
            )
        )
        staging_folder.write_note(
            {"format": FORMAT, "end_id": encoder.end_id, "shard_starts": shard_starts}
        )
    return shard_starts[-1]


def read_tokens(folder: Folder) -> DataFrame:
    """Decode the files written by :func:`write_tokens` into one row per document.

    The columns are ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    metadata = folder.read_note()
    if metadata.get("format") != FORMAT:
        raise ValueError(f"{folder.path} holds no token files of the format {FORMAT}")
    ensure_importable_on_workers(folder.spark)
    shard_starts = np.array(metadata["shard_starts"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield to_record_batch(
                    _decode_segment(segment, shard_starts), _DOCUMENTS_SCHEMA
                )

    return _read_segments(folder).mapInArrow(
        decode, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


def _read_segments(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(from_arrow_schema(_SEGMENTS_SCHEMA)).parquet(
        folder.path
    )


def _encode_segment(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> Columns:
    packed = PackedIds.of(ids)
    return {
        "n_tokens": [len(ids)],
        "doc_ids": [doc_ids.to_pylist()],
        "doc_tokens": [np.diff(offsets)],
        "word_offsets": [packed.word_offsets],
        "escape_offsets": [packed.escape_offsets],
        "words": [packed.words.tobytes()],
        "escapes": [packed.escapes.tobytes()],
    }


def _decode_segment(segment: pa.StructScalar, shard_starts: np.ndarray) -> Columns:
    packed = PackedIds(
        np.frombuffer(segment["words"].as_py(), "<u8"),
        np.frombuffer(segment["escapes"].as_py(), "<u4"),
        segment["word_offsets"].values.to_numpy(),
        segment["escape_offsets"].values.to_numpy(),
    )
    offsets = lengths_to_offsets(segment["doc_tokens"].values.to_numpy())
    return {
        "doc_id": segment["doc_ids"].values,
        "start": shard_starts[segment["shard"].as_py()]
        + segment["start_in_shard"].as_py()
        + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": to_binary_array(packed.decode(), offsets),
    }
