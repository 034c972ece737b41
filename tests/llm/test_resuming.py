"""Tests for resuming a pipeline from checkpoints, using stub stages, synthetic documents and an injected failure."""

import pytest
from pyspark.sql.functions import col, raise_error, upper, when

from kerbside.llm.resuming import run_with_checkpoints
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents


def drop_nulls(spark, docs, folder):
    return docs.dropna()


def shout(spark, docs, folder):
    return docs.withColumn("text", upper("text"))


def fail_while_writing(spark, docs, folder):
    return docs.withColumn(
        "text",
        when(col("doc_id") == 2, raise_error("disk lost")).otherwise(col("text")),
    )


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    make_documents(spark, ["one", None, "three"]).write.parquet(
        f"{tmp_path}/corpus/documents.parquet"
    )
    return f"{tmp_path}/corpus"


def test_rerun_skips_completed_stages(spark, corpus, tmp_path):
    checkpoint_dir = f"{tmp_path}/work"
    with pytest.raises(Exception, match="disk lost"):
        run_with_checkpoints(
            spark,
            [("first", drop_nulls), ("second", fail_while_writing)],
            corpus,
            checkpoint_dir,
        )
    results = run_with_checkpoints(
        spark,
        [("first", fail_while_writing), ("second", shout)],
        corpus,
        checkpoint_dir,
    )
    assert {name: collect_sorted_rows(df) for name, df in results.items()} == {
        "first": [(0, "one"), (2, "three")],
        "second": [(0, "ONE"), (2, "THREE")],
    }


def test_rejects_checkpoints_from_different_input(
    spark, corpus, empty_corpus, tmp_path
):
    checkpoint_dir = f"{tmp_path}/work"
    assert run_with_checkpoints(
        spark, [("first", drop_nulls), ("second", shout)], empty_corpus, checkpoint_dir
    )["second"].isEmpty()
    with pytest.raises(ValueError, match="stage first"):
        run_with_checkpoints(spark, [("first", drop_nulls)], corpus, checkpoint_dir)
    with pytest.raises(ValueError, match="stage second"):
        run_with_checkpoints(spark, [("second", shout)], empty_corpus, checkpoint_dir)
