"""Find documents that contain a benchmark item, even if its passages are reordered.

1. Join documents to the benchmark on *seeds* (token n-gram hashes).
2. Prune items whose matching seeds give too little coverage, since every tile consists of seeds.
3. Run greedy string tiling on the remaining pairs. Coverage is the fraction of item tokens tiled.

The benchmark is split into blocks by byte size and broadcast. The corpus is scanned once per block
and never shuffled. Tokens are lowercased runs of letters and digits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, struct, xxhash64

from marketflow.llm.tasks import (
    select_id_and_text,
    map_texts,
    materialize,
    text_or_empty,
)
from marketflow.llm.tiling import greedy_tiles
from marketflow.llm.words import (
    Words,
    concat_ranges,
    run_start_mask,
    split_terms,
    window_hashes,
)
from marketflow.session import union_all

_OVERLAP_COLUMNS = {
    "doc_id": "long",
    "text_key": "long",
    "item_id": "long",
    "coverage": "double",
    "tiles": "array<struct<start: int, end: int, item_token: int, tokens: int>>",
}
_FILTER_BITS = 24


@dataclass(frozen=True)
class TilingSettings:
    """Match thresholds and broadcast block size for overlap detection.

    A document matches an item if tiles of at least `min_tile` tokens cover at least `min_coverage`
    of the item. Each broadcast block contains about `block_bytes` of benchmark text.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return one row per match between a row of `docs` and a `benchmark` item (item_id, text).

    The output columns are doc_id, text_key (xxhash64 of the text), item_id, coverage and tiles
    (longest first). Each tile has start and end (code point offsets in the document), item_token
    (index of its first token in the item) and tokens (token count).

    Null text is treated as empty, and items or documents shorter than one tile never match.
    Benchmark rows are deduplicated. Each document row is matched on its text alone, so null or
    duplicate ids pass through unchanged. Other columns are ignored.
    """
    if settings.min_tile < 1 or not 0 < settings.min_coverage <= 1:
        raise ValueError(
            "A tile needs a token, and the coverage must be above 0 and at most 1"
        )
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_blocks = total_bytes // settings.block_bytes + 1
    texts = select_id_and_text(docs).withColumn("text_key", xxhash64("text"))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OVERLAP_COLUMNS.items()
    )

    def find_block_overlaps(block_id: int) -> DataFrame:
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = _SeedIndex(block.distinct().toArrow(), settings.min_tile)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        return map_texts(
            texts,
            partial(_find_batch_overlaps, index=broadcast_index, settings=settings),
            schema,
        )

    return union_all(find_block_overlaps(block_id) for block_id in range(num_blocks))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Drop the rows matched by `find_benchmark_overlaps`, preserving all input columns."""
    overlaps = find_benchmark_overlaps(docs, benchmark, settings)
    contaminated = materialize(overlaps.select("doc_id", "text_key").distinct())
    keyed_docs = docs.select(
        struct("*").alias("row"), xxhash64(text_or_empty()).alias("key")
    )
    join_condition = expr("row.doc_id <=> doc_id AND key = text_key")
    return keyed_docs.join(contaminated, join_condition, "left_anti").select("row.*")


class _SeedIndex:
    """The tokens of a benchmark block, with an inverted index from seeds to start positions."""

    def __init__(self, items: pa.Table, seed_length: int):
        terms = split_terms(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.tokens = terms.hashes
        self.bounds = terms.bounds
        starts = terms.window_starts(seed_length)
        seeds = window_hashes(terms.hashes, seed_length)[starts]
        order = np.argsort(seeds)
        self.starts = starts[order]
        self.seeds, self.firsts, self.counts = np.unique(
            seeds[order], return_index=True, return_counts=True
        )
        self.may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self.may_hold[self.seeds >> (64 - _FILTER_BITS)] = True

    def look_up(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching seeds in `seeds` and in `self.seeds`."""
        candidates = np.flatnonzero(
            self.may_hold[(seeds >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        seed_ids = np.searchsorted(self.seeds, seeds[candidates]).clip(
            max=len(self.seeds) - 1
        )
        is_match = self.seeds[seed_ids] == seeds[candidates]
        return candidates[is_match], seed_ids[is_match]

    def well_covered(
        self, seed_ids: np.ndarray, settings: TilingSettings
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the id and tokens of each item whose seed coverage is at least `min_coverage`."""
        unique_ids = np.unique(seed_ids)
        starts = np.sort(
            self.starts[concat_ranges(self.firsts[unique_ids], self.counts[unique_ids])]
        )
        newly_covered = np.diff(starts, prepend=-settings.min_tile).clip(
            max=settings.min_tile
        )
        item_indices = np.searchsorted(self.bounds, starts, "right") - 1
        run_starts = np.flatnonzero(run_start_mask(item_indices))
        item_indices = item_indices[run_starts]
        max_coverage = np.add.reduceat(newly_covered, run_starts) / (
            self.bounds[item_indices + 1] - self.bounds[item_indices]
        )
        for i in item_indices[max_coverage >= settings.min_coverage]:
            yield self.item_ids[i], self.tokens[self.bounds[i] : self.bounds[i + 1]]


def _find_batch_overlaps(
    rows: pa.RecordBatch, index: Broadcast, settings: TilingSettings
) -> dict:
    terms = split_terms(rows["text"])
    starts = terms.window_starts(settings.min_tile)
    hits, hit_seed_ids = index.value.look_up(
        window_hashes(terms.hashes, settings.min_tile)[starts]
    )
    starts = starts[hits]
    doc_boundaries = np.flatnonzero(run_start_mask(terms.owners[starts]))

    overlaps = []
    for seed_starts, seed_ids in zip(
        np.split(starts, doc_boundaries)[1:], np.split(hit_seed_ids, doc_boundaries)[1:]
    ):
        row_idx = terms.owners[seed_starts[0]]
        for item_id, item_tokens in index.value.well_covered(seed_ids, settings):
            tiles = _tile_item(item_tokens, terms, seed_starts, settings.min_tile)
            coverage = sum(tile["tokens"] for tile in tiles) / len(item_tokens)
            if coverage >= settings.min_coverage:
                doc_id = rows["doc_id"][row_idx].as_py()
                text_key = rows["text_key"][row_idx].as_py()
                overlaps.append((doc_id, text_key, item_id, coverage, tiles))
    return {
        name: [overlap[i] for overlap in overlaps]
        for i, name in enumerate(_OVERLAP_COLUMNS)
    }


def _tile_item(
    item_tokens: np.ndarray, terms: Words, seed_starts: np.ndarray, min_tile: int
) -> list[dict]:
    """Tile an item against a document's seed-matched spans, replacing each gap with a sentinel."""
    matched_positions = np.unique(seed_starts[:, None] + np.arange(min_tile))
    gaps = np.flatnonzero(np.diff(matched_positions) > 1) + 1
    tiles = greedy_tiles(
        item_tokens, np.insert(terms.hashes[matched_positions], gaps, 0), min_tile
    )
    item_starts, tile_positions, lengths = np.array(tiles, np.int64).reshape(-1, 3).T
    token_starts = np.insert(matched_positions, gaps, -1)[tile_positions]
    starts, ends = terms.offsets(token_starts, token_starts + lengths - 1)
    return [
        {"start": start, "end": end, "item_token": item_start, "tokens": length}
        for start, end, item_start, length in zip(starts, ends, item_starts, lengths)
    ]
