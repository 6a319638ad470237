"""Tests that each pipeline stage drops the expected rows and passes the rest through unchanged."""

from itertools import accumulate

import corpus_pipeline
from marketflow.llm.queries import table
from marketflow.llm.tasks import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_words, words_of
from tests.support import collect_rows, read_table_rows, values


def collect_stage_outputs(spark, docs_df, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = outputs[name] = materialize(stage(spark, docs_df, data_dir))
    return outputs


def test_injected_and_edge_case_documents_are_handled_by_expected_stage(
    spark, sample_dir
):
    original = " ".join(random_words(1, 300))
    benchmark_words = words_of(read_table_rows(sample_dir, "benchmark")[0]["text"])
    # These documents are synthetic test data.
    injected = {
        -1: f"{original} you stupid idiot , a worthless clown",
        -2: f"{original} with an afterword",
        -3: original,
        -4: original,
        -5: " ".join(benchmark_words[8:] + random_words(2, 200) + benchmark_words[:8]),
    }
    sample = [tuple(row.values()) for row in read_table_rows(sample_dir, "documents")]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (None, "no id"),
        (9003, EDGE_CASE_TEXTS[3]),
    ]
    docs_df = make_df(spark, [*sample, *injected.items(), *edge_cases])
    *filtered_dfs, encoded_df = collect_stage_outputs(
        spark, docs_df, sample_dir
    ).values()

    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    stage_rows = [values(df, "doc_id", "text") for df in filtered_dfs]
    retained_ids = [
        {doc_id for doc_id, _ in rows} & injected.keys() for rows in stage_rows[:3]
    ]
    assert retained_ids == [{-2, -3, -4, -5}, {-4, -5}, {-4}]
    assert set(edge_cases) <= set(stage_rows[2]) and len(stage_rows[2]) > 0.75 * len(
        sample
    )
    assert set(stage_rows[3]) <= set(stage_rows[2]) and len(set(stage_rows[3])) == len(
        stage_rows[3]
    )
    words_before, words_after = (
        sum(len(words_of(text)) for _, text in rows) for rows in stage_rows[2:]
    )
    assert 0.8 <= words_after / words_before <= 0.87
    assert values(encoded_df, "doc_id") == values(filtered_dfs[-1], "doc_id")


def test_every_stage_handles_empty_input(spark, sample_dir):
    outputs = collect_stage_outputs(
        spark, table(spark, sample_dir, "documents").limit(0), sample_dir
    )
    assert all(df.isEmpty() for df in outputs.values())


def test_run_produces_contiguous_token_stream(spark, sample_dir):
    rows = collect_rows(corpus_pipeline.run(spark, sample_dir).orderBy("doc_id"))
    end_offsets = list(accumulate(row["n_tokens"] for row in rows))
    assert [row["start"] for row in rows] == [0, *end_offsets[:-1]]
