"""Store a corpus as a single token id stream, in files of patched frame-of-reference blocks.

    <folder>/segments/   one file per shard, with one record per segment of about 2 MB of text:
                         document ids and lengths, encoded blocks and block offsets
    <folder>/shards/     one record per shard: its stream offset and document id range

Blocks are encoded by ``pfor``. Uncompressed Parquet is only a container format, so that Spark
commits the files exactly once on any file system and a loader only needs PyArrow.
"""

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from coldtally.functions.text import or_empty
from coldtally.llm.batches import build_list_array, lengths_to_offsets
from coldtally.llm.pfor import decode, encode
from coldtally.llm.tokenizer import ChunkMapper, broadcast_tokenizer, worker_mapper
from coldtally.operators.windows import range_partition
from coldtally.storage.paths import Location, replacing

_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "block_starts": pa.list_(pa.int64()),
        "blocks": pa.binary(),
    }
)

# Keep row groups small, because a reader loads a whole row group of segments into memory.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    tokenizer: str | os.PathLike,
    folder: str | os.PathLike,
    end_id: int = 0,
    percentile: float = 90,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``percentile`` percent of a block's values are bit-packed and the rest are stored as exceptions.
    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with duplicate
    ids are all written, ordered by text hash. Empty input produces an empty stream. The output
    folder is committed atomically.
    """
    if not 0 < percentile <= 100 or not 0 <= end_id < 2**31:
        raise ValueError(
            "percentile must lie in (0, 100], and end_id must be a token id"
        )
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_chunks = worker_mapper(chunk_encoder, tokenizer_bc.value)
        start = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts, chunks, text_offsets in encode_chunks(batch["text"]):
                offsets = chunks.offsets.to_numpy()[text_offsets]
                token_ids = np.insert(chunks.values.to_numpy(), offsets[1:], end_id)
                blocks, block_starts = encode(token_ids, percentile)
                header = batch["_slice"][0].as_py(), start, len(token_ids)
                fields = (
                    *header,
                    doc_ids[: len(texts)],
                    np.diff(offsets) + 1,
                    block_starts,
                    blocks,
                )
                yield pa.record_batch([[field] for field in fields], _SEGMENT_SCHEMA)
                doc_ids = doc_ids[len(texts) :]
                start = start + len(token_ids)

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), or_empty("text").alias("text"))
    schema = from_arrow_schema(_SEGMENT_SCHEMA)
    segments = (
        range_partition(texts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_segments, schema)
    )
    with replacing(Location(spark, folder)) as staging_dir:
        segments.write.options(**_WRITE_OPTIONS).parquet(
            (staging_dir / "segments").path
        )
        (staging_dir / "shards").store(_build_shard_index(_read_segments(staging_dir)))


def read_tokens(
    spark: SparkSession, folder: str | os.PathLike, doc_id: int | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream and token ``ids``.

    If ``doc_id`` is given, only the shards and blocks containing that document are decoded.
    """

    def build_id_lists(token_ids: np.ndarray, offsets: np.ndarray) -> list:
        return [build_list_array(offsets, token_ids.view(np.int32))]

    return _read_documents(spark, folder, build_id_lists, "ids array<int>", doc_id)


def read_checksums(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Decode every document and return its ``doc_id``, ``start``, ``n_tokens`` and checksum.

    ``ids_crc32`` is computed over the token ids as little-endian unsigned 32-bit integers.
    """

    def compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> list:
        ids_u32 = token_ids.astype("<u4")
        return [
            np.diff(offsets),
            [zlib.crc32(ids_u32[a:b]) for a, b in pairwise(offsets)],
        ]

    return _read_documents(
        spark, folder, compute_checksums, "n_tokens bigint, ids_crc32 bigint"
    )


def chunk_encoder(tokenizer: Tokenizer) -> ChunkMapper:
    """Build a mapper that encodes each chunk as token ids without adding special tokens."""
    tokenize = tokenizer.model.tokenize
    return ChunkMapper(
        tokenizer,
        of_text=lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        of_piece=lambda pretoken: [token.id for token in tokenize(pretoken)],
    )


def _read_documents(
    spark: SparkSession,
    folder: str | os.PathLike,
    build_columns: Callable[[np.ndarray, np.ndarray], list],
    columns_ddl: str,
    doc_id: int | None = None,
) -> DataFrame:
    """Read one row per document, applying ``build_columns`` to each segment's ids and offsets."""
    schema = StructType.fromDDL(f"doc_id bigint, start bigint, {columns_ddl}")
    root = Location(spark, folder)
    segments = _read_segments(root)
    shards = spark.read.parquet((root / "shards").path)
    if doc_id is not None:
        candidate_shards = shards.where(
            F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        )
        shard_filter = F.col("shard").isin(
            [row.shard for row in candidate_shards.collect()]
        )
        segments = segments.where(shard_filter & F.array_contains("doc_ids", doc_id))

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids = segment["doc_ids"].values
            offsets = lengths_to_offsets(segment["doc_lengths"].values.to_numpy())
            if doc_id is not None:
                first = doc_ids.index(doc_id).as_py()
                count = doc_ids.to_pylist().count(doc_id)
                doc_ids = doc_ids[first:][:count]
                offsets = offsets[first:][: count + 1]
            block_starts = segment["block_starts"].values.to_numpy()
            token_ids = decode(
                segment["blocks"].as_buffer(), block_starts, offsets[0], offsets[-1]
            )
            starts = (
                segment["start"].as_py()
                + segment["start_in_shard"].as_py()
                + offsets[:-1]
            )
            columns = [doc_ids, starts, *build_columns(token_ids, offsets - offsets[0])]
            yield pa.record_batch(columns, schema.names)

    # The shard index is small enough to broadcast: one row per partition of the write job.
    segments_with_start = segments.join(
        F.broadcast(shards.select("shard", "start")), "shard"
    )
    return segments_with_start.mapInArrow(decode_segments, schema)


def _read_segments(root: Location) -> DataFrame:
    return root.spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        (root / "segments").path
    )


def _build_shard_index(segments: DataFrame) -> DataFrame:
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        segments.groupBy("shard")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.min(F.array_min("doc_ids")).alias("first_doc_id"),
            F.max(F.array_max("doc_ids")).alias("last_doc_id"),
        )
        .withColumn("start", F.zeroifnull(F.sum("n_tokens").over(preceding_shards)))
    )
