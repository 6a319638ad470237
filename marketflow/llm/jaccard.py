"""Join documents on the Jaccard similarity of their word n-grams, with Bayesian pruning.

1. Exact duplicates are collapsed to one text with a count.
2. Texts that match on an LSH band of MinHash values become candidate pairs.
3. Additional MinHash values are compared in small batches, and a pair is pruned once the posterior
   probability that it reaches the threshold falls below a tolerance.
4. The remaining pairs are verified on their full shingle sets.

Pairs are never materialized as rows. Texts that share buckets are grouped into blocks of bounded
size, and a task compares two blocks (a tile) and returns one row per text. This spreads a large
cluster of near duplicates over many tasks, though counting its links is still linear in the number
of links.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
)

from marketflow.llm.minhash import Shingles, matches_needed
from marketflow.llm.tasks import (
    select_id_and_text,
    map_texts,
    materialize,
    iter_text_slices,
    text_or_empty,
)
from marketflow.operators.graphs import connected_components
from marketflow.operators.joins import lookup_join, prefilter_by_keys
from marketflow.session import union_all


@dataclass(frozen=True)
class JoinSettings:
    """Similarity, recall and memory settings for the Jaccard join.

    With the defaults, LSH misses a pair exactly at the threshold with probability 3e-6, and pruning
    drops it about as rarely; both rates fall steeply above the threshold. Pairs below it are never
    linked. A block is limited to about `block_shingles` shingles or `block_texts` texts, whichever
    is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6
    values_per_test: int = 32
    tests: int = 4
    block_shingles: int = 1 << 19
    block_texts: int = 1024


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Link documents with similar shingle sets and cluster them into connected components.

    Returns one row per doc_id: class_id (the minimum doc_id in its component) and n_links (the
    number of other documents similar to it, including exact duplicates).

    Words are split on ASCII whitespace and are not normalized. A text shorter than a shingle forms
    a single shingle. A text that is null or has no words matches nothing. Rows are deduplicated by
    doc_id, keeping the text with the smallest SHA-256. Rows with a null doc_id are dropped. Other
    columns are ignored.
    """
    if not 0 < settings.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    hashed_docs = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("digest", _text_digest())
    )
    sketches = materialize(_sketch_documents(hashed_docs, settings))
    unique_texts = materialize(
        sketches.filter("shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
            first("buckets").alias("buckets"),
        )
    )
    tile_members = materialize(_assign_tiles(unique_texts, settings))
    # Most texts have no candidates, so filter them out before the shuffle.
    candidate_docs = _deduplicate_by_doc_id(
        prefilter_by_keys(hashed_docs, tile_members, ["doc_id"])
    )
    tile_links = materialize(
        tile_members.join(unique_texts, "doc_id")
        .join(candidate_docs.select("doc_id", "text"), "doc_id")
        .groupBy("low_block", "high_block")
        .applyInArrow(
            lambda tile: _compare_tile(tile, settings),
            "doc_id long, links long, linked_to long",
        )
    )
    components = connected_components(
        tile_links.selectExpr("doc_id AS node", "linked_to AS neighbour")
    )
    text_clusters = (
        unique_texts.join(
            tile_links.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(component, doc_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    return lookup_join(sketches, text_clusters, ["digest"]).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per `jaccard_join` cluster: the lowest doc_id, with all its columns.

    Rows with a null doc_id are kept without comparison. Only rows that may be dropped are shuffled:
    those whose doc_id is not the lowest in their cluster, and those with a duplicate doc_id.
    """
    document = struct("*").alias("document")
    digest = _text_digest().alias("digest")
    hashed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), digest, document
    )
    docs_with_id = hashed_docs.filter("doc_id IS NOT NULL")
    ids_to_drop = materialize(
        jaccard_join(docs, settings).filter("class_id < doc_id").select("doc_id")
    )
    duplicate_ids = (
        docs_with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    affected_ids = materialize(ids_to_drop.unionByName(duplicate_ids))

    unaffected = prefilter_by_keys(docs_with_id, affected_ids, ["doc_id"], "left_anti")
    deduplicated = _deduplicate_by_doc_id(
        prefilter_by_keys(docs_with_id, affected_ids, ["doc_id"])
    )
    output_dfs = [
        hashed_docs.filter("doc_id IS NULL"),
        unaffected,
        deduplicated.join(ids_to_drop, "doc_id", "left_anti"),
    ]
    return union_all(output_dfs).select("document.*")


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _deduplicate_by_doc_id(df: DataFrame) -> DataFrame:
    """Keep the row with the smallest `digest` per doc_id, using map-side aggregation."""
    min_row = min_by(struct("*"), "digest").alias("row")
    value_cols = [
        col("row")[name].alias(name) for name in df.columns if name != "doc_id"
    ]
    return df.groupBy("doc_id").agg(min_row).select("doc_id", *value_cols)


def _sketch_documents(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        has_words = batch["has_words"].to_numpy(zero_copy_only=False)
        counts = np.zeros(len(batch), np.int64)
        buckets = np.zeros((len(batch), settings.bands), np.int64)
        if has_words.any():
            shingles = Shingles.of(
                batch["text"].filter(has_words), settings.shingle_words
            )
            counts[has_words] = shingles.counts
            buckets[has_words] = shingles.band_keys(settings.bands, settings.band_size)
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "shingles": counts,
            "buckets": list(buckets),
        }

    flagged_docs = docs.withColumn("has_words", col("text").rlike(r"\S"))
    schema = "doc_id long, digest binary, shingles long, buckets array<long>"
    return _deduplicate_by_doc_id(map_texts(flagged_docs, sketch_batch, schema))


def _assign_tiles(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each text with candidates to a block, and to one tile per block containing a candidate.

    The links do not depend on the block assignment, since every candidate pair is compared in
    exactly one tile. Grouping texts by their lowest candidate doc_id keeps most clusters in a
    single block.
    """
    load = greatest(
        col("shingles") / settings.block_shingles, lit(1 / settings.block_texts)
    )
    doc_buckets = texts.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("least"), count("*").alias("size"))
        .filter("size > 1")
    )
    bucket_members = materialize(
        lookup_join(doc_buckets, shared_buckets.drop("size"), ["bucket"], "inner")
    )

    doc_groups = bucket_members.groupBy("doc_id").agg(F.min("least").alias("home"))
    doc_groups = doc_groups.join(
        texts.select("doc_id", load.cast("decimal(20,9)").alias("load")), "doc_id"
    )
    block_counts = doc_groups.groupBy("home").agg(
        ceil(F.sum("load")).cast("long").alias("parts")
    )
    doc_blocks = lookup_join(doc_groups, block_counts, ["home"], "inner").selectExpr(
        "doc_id", "xxhash64(home, pmod(xxhash64(doc_id), parts)) AS block"
    )
    assignments = materialize(
        bucket_members.join(doc_blocks, "doc_id").select("bucket", "doc_id", "block")
    )

    bucket_blocks = assignments.selectExpr("bucket", "block AS other").distinct()
    tile_exprs = [
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    ]
    return (
        assignments.join(bucket_blocks, "bucket")
        .selectExpr("doc_id", "block", *tile_exprs)
        .distinct()
    )


def _compare_tile(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """Return each linked text's link count and the minimum doc_id of its component in the tile."""
    tile = tile.sort_by("doc_id")
    batches = iter_text_slices(tile.to_batches())
    batch_shingles = [
        Shingles.of(batch["text"], settings.shingle_words) for batch in batches
    ]
    shingles = Shingles(
        *map(np.concatenate, zip(*((s.hashes, s.counts) for s in batch_shingles)))
    )

    left_idx, right_idx = _prune_candidate_pairs(
        shingles, *_find_candidate_pairs(tile), settings
    )
    is_similar = shingles.jaccard(left_idx, right_idx) >= settings.threshold
    left_idx = left_idx[is_similar]
    right_idx = right_idx[is_similar]

    doc_ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    np.add.at(links, left_idx, copies[right_idx])
    np.add.at(links, right_idx, copies[left_idx])
    linked_to = doc_ids[_connected_components(len(tile), left_idx, right_idx)]
    return pa.table({"doc_id": doc_ids, "links": links, "linked_to": linked_to}).filter(
        links > 0
    )


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of rows, one from each block, that share an LSH bucket."""
    blocks = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left_idx = np.flatnonzero(blocks == low)
    right_idx = np.flatnonzero(blocks == high)
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    shares_bucket = np.zeros((len(left_idx), len(right_idx)), bool)
    for left_keys, right_keys in zip(
        buckets[left_idx].T.copy(), buckets[right_idx].T.copy()
    ):
        shares_bucket |= left_keys[:, None] == right_keys
    rows, columns = np.nonzero(
        np.triu(shares_bucket, 1) if low == high else shares_bucket
    )
    return left_idx[rows], right_idx[columns]


def _prune_candidate_pairs(
    shingles: Shingles,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    settings: JoinSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs that may reach the threshold, based on MinHash values not used for banding."""
    matches = np.zeros(len(left_idx), np.int16)
    step = settings.values_per_test
    for compared in range(0, settings.tests * step, step):
        if not len(left_idx):
            break
        for values in shingles.minhashes(
            settings.bands * settings.band_size + compared, step
        ):
            matches += values[left_idx] == values[right_idx]
        keep_mask = matches >= matches_needed(
            settings.threshold, settings.tolerance, compared + step
        )
        left_idx = left_idx[keep_mask]
        right_idx = right_idx[keep_mask]
        matches = matches[keep_mask]
    return left_idx, right_idx


def _connected_components(
    n_nodes: int, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    labels = np.arange(n_nodes)
    while len(left_idx):
        np.minimum.at(
            labels, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
        is_unmerged = labels[left_idx] != labels[right_idx]
        left_idx = labels[left_idx[is_unmerged]]
        right_idx = labels[right_idx[is_unmerged]]
    return labels
