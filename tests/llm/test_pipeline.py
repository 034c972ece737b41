"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import re
from collections import Counter

import corpus_pipeline
from kerbside.llm.packing import read_packed
from kerbside.sources.scratch import materialise
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import replace_words, random_words, text_of, with_clashing_columns

BENCHMARK_ITEM = random_words("item", 30)
DOCUMENTS = [
    (1, text_of(random_words(1, 100)), "a"),
    (2, text_of(random_words(2, 100)), "a"),
    (3, text_of(random_words(3, 100)), None),
    (4, text_of(random_words(4, 70), BENCHMARK_ITEM), "a"),
    (5, text_of(replace_words(random_words(3, 100), 7)), "a"),
    (3, text_of(random_words(3, 100)), None),
    (0, text_of(random_words(1, 100)).upper(), "a"),
    (7, None, "a"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    make_df(
        spark, "item_id long, text string", [(1, text_of(BENCHMARK_ITEM))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    results = [
        with_clashing_columns(
            make_df(spark, "doc_id long, text string, source string", DOCUMENTS)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], str(tmp_path))))
    documents_df, *intermediate_dfs, packed_df = results
    assert all(df.dtypes == documents_df.dtypes for df in intermediate_dfs)
    filtered_ids, deduplicated_ids, clean_ids, mixed_ids = (
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in intermediate_dfs
    )
    assert (filtered_ids, deduplicated_ids, clean_ids) == (
        [1, 2, 3, 3, 4, 5],
        [1, 2, 3, 4],
        [1, 2, 3],
    )
    assert mixed_ids in ([1, 3, 3], [2, 3, 3])
    assert Counter(
        doc_id for row in packed_df.collect() for doc_id in row.doc_ids
    ) == Counter(mixed_ids)


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_restarted_job_reuses_checkpoints_in_work_folder(spark, tmp_path, capsys):
    make_df(
        spark, "item_id long, text string", [(1, text_of(BENCHMARK_ITEM))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    make_df(spark, "doc_id long, text string, source string", DOCUMENTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_dirs = [f"{tmp_path}/first", f"{tmp_path}/second"]
    for output_dir in output_dirs:
        corpus_pipeline.main([str(tmp_path), output_dir, "--work", f"{tmp_path}/work"])
        assert re.findall(r"(\d+) documents", capsys.readouterr().out) == [
            "6",
            "4",
            "3",
            "3",
        ]
    first_run_rows, second_run_rows = (
        read_packed(spark, output_dir).collect() for output_dir in output_dirs
    )
    assert first_run_rows and first_run_rows == second_run_rows
    assert len(list(tmp_path.glob("work/*-*"))) == len(corpus_pipeline.STAGES) - 1
