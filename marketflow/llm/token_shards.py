"""Write documents as grammar-compressed token ids, with support for random-access reads.

A token store is a directory with two tables, both written through Spark's commit protocol:

- `shards` has one row per roughly two million tokens. Its binary columns are little-endian arrays:
  `rules` (two symbols each), `rule_lengths` (the number of ids each rule expands to, uint32) and
  `sequence` (the compressed ids). Symbols take `symbol_bytes` bytes. `doc_ids` and `doc_tokens`
  list the shard's documents, `part` is its partition, and `offset` is its token offset within it.
- `parts` has the global token offset of each partition. It is written last, so a store without it
  is incomplete and cannot be read.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from marketflow.llm.grammar import Grammar, compress
from marketflow.llm.tasks import (
    select_id_and_text,
    map_batches,
    release_memory,
    iter_text_slices,
)
from marketflow.llm.tokenizing import text_encoder

SHARD_SCHEMA = """offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    terminals long, symbol_bytes long, rules binary, rule_lengths binary, sequence binary"""

# Rows are megabytes in size, so flush row groups every few rows to let readers skip to a shard.
_SHARD_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class ShardSettings:
    """Shard encoding settings. `tokenizer_file` must be at the same path on every executor."""

    tokenizer_file: str
    end_id: int = 1
    shard_tokens: int = 1 << 21
    max_rules: int = 16_000


def write_token_shards(
    docs: DataFrame, store_dir: str, settings: ShardSettings
) -> None:
    """Tokenize each row, append the EOS token, and write the ids in ascending doc_id order.

    `store_dir` must not already contain a store. Null or empty text produces only the EOS token.
    Documents are never split, so a very long one produces an oversized shard. Null doc_ids sort
    first. Rows with the same doc_id are all written, ordered by text hash. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards_df = map_batches(
        sorted_df, partial(_build_shards, settings=settings), SHARD_SCHEMA
    )
    shards_df = shards_df.withColumn("part", spark_partition_id())
    shards_df.write.options(**_SHARD_FILE_OPTIONS).parquet(f"{store_dir}/shards")

    totals_df = (
        _read_shards(spark, store_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    part_start = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    totals_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{store_dir}/parts"
    )


def read_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Decode a store to doc_id, start (global token offset), n_tokens, ids (little-endian uint32)."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        _read_shards_with_offsets(spark, store_dir), _decode_documents, schema
    )


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at offsets [start, stop), as one (start, ids) row per overlapping shard.

    Other shards are pruned using Parquet statistics, and only the covering symbols are expanded.
    """

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            offset = max(start - shard["start"], 0)
            ids = _deserialize_grammar(shard).decode(
                offset, min(stop - shard["start"], shard["n_tokens"])
            )
            yield pa.record_batch(
                {"start": [shard["start"] + offset], "ids": [ids.tobytes()]}
            )

    shards_df = _read_shards_with_offsets(spark, store_dir).filter(
        greatest("start", lit(start)) < least(expr("start + n_tokens"), lit(stop))
    )
    bounds = shards_df.agg(
        F.min("part"), F.max("part"), F.min("offset"), F.max("offset")
    ).first()
    pushdown_filter = col("part").between(*bounds[:2]) & col("offset").between(
        *bounds[2:]
    )
    return map_batches(
        shards_df.filter(pushdown_filter), decode_range, "start long, ids binary"
    )


def _read_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(f"{store_dir}/shards")


def _read_shards_with_offsets(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read shards with their global offsets. The broadcast is only two numbers per partition."""
    parts_df = broadcast(spark.read.parquet(f"{store_dir}/parts"))
    shards_df = _read_shards(spark, store_dir).join(parts_df, "part")
    return shards_df.withColumn("start", col("part_start") + col("offset"))


def _build_shards(
    batches: Iterable[pa.RecordBatch], settings: ShardSettings
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for doc_ids, doc_tokens, chunks in _iter_encoded_shards(batches, settings):
        terminals = max(
            text_encoder(settings.tokenizer_file).vocabulary_size, settings.end_id + 1
        )
        # Encoding and compression use different allocators, whose peak usage would otherwise add up.
        release_memory()
        grammar = compress(np.concatenate(chunks), terminals, settings.max_rules)
        release_memory()
        yield pa.record_batch(
            {
                "offset": [offset],
                "n_tokens": [sum(doc_tokens)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_tokens": [doc_tokens],
                "terminals": [terminals],
                "symbol_bytes": [grammar.sequence.itemsize],
                "rules": [grammar.rules.tobytes()],
                "rule_lengths": [grammar.rule_lengths.tobytes()],
                "sequence": [grammar.sequence.tobytes()],
            }
        )
        offset += sum(doc_tokens)


def _iter_encoded_shards(
    batches: Iterable[pa.RecordBatch], settings: ShardSettings
) -> Iterator[tuple[list, list, list]]:
    """Yield the doc_ids, token counts and token id arrays for each shard."""
    doc_ids, doc_tokens, chunks = [], [], []
    for batch in iter_text_slices(batches, 3 * settings.shard_tokens):
        ids, ends = text_encoder(settings.tokenizer_file).encode(batch["text"])
        doc_ids += batch["doc_id"].to_pylist()
        doc_tokens += (np.diff(ends, prepend=0) + 1).tolist()
        chunks.append(np.insert(ids.astype(np.uint32), ends, settings.end_id))
        if sum(map(len, chunks)) >= settings.shard_tokens:
            yield doc_ids, doc_tokens, chunks
            doc_ids, doc_tokens, chunks = [], [], []
    if chunks:
        yield doc_ids, doc_tokens, chunks


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _rows(batches):
        ids = _deserialize_grammar(shard).decode(0, shard["n_tokens"])
        token_counts = np.array(shard["doc_tokens"])
        starts = np.cumsum(token_counts) - token_counts
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + starts,
                "n_tokens": token_counts,
                "ids": [chunk.tobytes() for chunk in np.split(ids, starts[1:])],
            }
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _deserialize_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        shard["terminals"],
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["rule_lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )
