"""Tests for the Arrow batches passed to vectorized code in Spark tasks."""

import pyarrow as pa

from marketflow.llm.tasks import BATCH_BYTES, map_batches

TEXT_BYTES = 1 << 20


def test_batch_size_is_bounded_without_splitting_long_texts(spark):
    def get_text_sizes(batches):
        for batch in batches:
            sizes = [len(text.as_py()) for text in batch["text"]]
            yield pa.record_batch({"sizes": [sizes]})

    texts_df = spark.range(30, numPartitions=1).selectExpr(
        f"rpad(id, {TEXT_BYTES}, 'x') AS text"
    )
    sizes_by_batch = [
        row.sizes
        for row in map_batches(texts_df, get_text_sizes, "sizes array<long>").collect()
    ]
    assert [size for sizes in sizes_by_batch for size in sizes] == [TEXT_BYTES] * 30
    assert max(map(sum, sizes_by_batch)) <= BATCH_BYTES + TEXT_BYTES
