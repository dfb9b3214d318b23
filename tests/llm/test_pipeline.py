"""Tests for the corpus pipeline, where each stage consumes the previous stage's output. All documents are synthetic."""

import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from cohortmill.llm import queries
from cohortmill.llm.jaccard.tiles import compare
from cohortmill.llm.quality import HashedFeatures
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import CLASHING_NAMES, make_documents_df, generate_words

DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_chars"], pa.int64())
    | dict.fromkeys(["text", "source", *CLASHING_NAMES], pa.string())
)
BENCHMARK_ITEM = " ".join(generate_words("item", 25))


def make_document_text(seed: object) -> str:
    return "\n".join(
        " ".join(generate_words((seed, line_index), 40)) for line_index in range(4)
    )


def write_corpus(corpus_dir, texts: dict, labels: dict) -> str:
    rows = [
        {
            "doc_id": doc_id,
            "n_chars": len(text or ""),
            "text": text,
            "source": ("web", "books", None)[i % 3],
        }
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: make_document_text(doc_id) for doc_id in range(60)} | {
        None: make_document_text("no id")
    }
    low_quality_docs = {
        doc_id: make_document_text(doc_id).replace(" ", "### ")
        for doc_id in range(100, 130)
    } | dict.fromkeys(range(130, 145))
    footer_docs = {
        doc_id: f"{make_document_text(doc_id)}\nPage {doc_id} of 999"
        for doc_id in (200, 201, 202)
    }
    duplicate_docs = {
        300: make_document_text(0),
        301: make_document_text(1).replace(" ", " inserted ", 1),
        302: make_document_text(2),
        303: make_document_text(2),
    }
    contaminated_docs = {400: f"{make_document_text(400)} {BENCHMARK_ITEM}"}
    labels = dict.fromkeys(range(50), 1) | dict.fromkeys(range(105, 143), 0)
    corpus_dir = write_corpus(
        tmp_path,
        clean_docs
        | low_quality_docs
        | footer_docs
        | duplicate_docs
        | contaminated_docs,
        labels,
    )

    docs_df, removed_ids = queries.read_table(spark, corpus_dir, "documents"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/stage{i}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{corpus_dir}/stage{i}")
        assert docs_df.schema == previous_df.schema
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in set(collect_sorted_rows(previous_df, "doc_id"))
                - set(collect_sorted_rows(docs_df, "doc_id"))
            }
        )
    assert removed_ids == [set(low_quality_docs), {302, 303}, {300, 301}, {400}]
    assert dict(collect_sorted_rows(docs_df, "doc_id", "text")) == clean_docs | {
        200: footer_docs[200],
        201: make_document_text(201),
        202: make_document_text(202),
    }
    assert docs_df.where("n_chars <> length(text)").isEmpty()

    copy_counts = Counter(
        collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "text")
    )
    assert copy_counts.keys() <= set(collect_sorted_rows(docs_df, "doc_id", "text"))
    assert max(copy_counts.values()) == 2
    assert copy_counts.total() == pytest.approx(1.5 * docs_df.count(), abs=2)


def test_mix_is_unchanged_when_shuffle_output_is_lost_before_every_checkpoint(
    spark, tmp_path, monkeypatch
):
    texts = {
        doc_id: f"{make_document_text(doc_id)}\nPage {doc_id} of 999"
        for doc_id in range(30)
    }
    texts |= {
        30: make_document_text(1).replace(" ", " inserted ", 1),
        31: f"{make_document_text(31)} {BENCHMARK_ITEM}",
    }
    corpus_dir = write_corpus(tmp_path, texts, dict.fromkeys(range(20), 1))
    baseline_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "text", "copy"
    )

    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def checkpoint_after_shuffle_loss(df):
        """Run the DataFrame's shuffles, unregister their output to simulate executor loss, then checkpoint."""
        df._jdf.queryExecution().toRdd()
        map_output_tracker.removeOutputsOnExecutor("driver")
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_after_shuffle_loss)
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, corpus_dir), "doc_id", "text", "copy"
        )
        == baseline_rows
    )
    assert baseline_rows and len(checkpointed_dfs) > len(corpus_pipeline.STAGES)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, {}, {}))
    assert (mixed_df.columns, mixed_df.count()) == (
        [*DOCUMENTS_SCHEMA.names, "copy"],
        0,
    )


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.texts_with_surrogates, queries.benchmark_overlap],
)
def test_selected_query_plans_have_no_python_udfs_or_cross_joins(
    spark, tmp_path, stored_plans, query
):
    query(
        spark,
        write_corpus(
            tmp_path, {1: f"192.0.2.1 {BENCHMARK_ITEM}", 2: make_document_text(2)}, {}
        ),
    ).write.parquet(f"{tmp_path}/result")
    assert len(stored_plans) > 1
    forbidden_operators = (
        "Python",
        "Arrow",
        "Pandas",
        "CartesianProduct",
        "NestedLoop",
    )
    assert [
        operator
        for plan in stored_plans
        for operator in forbidden_operators
        if operator in plan
    ] == []


def test_task_code_deserializes_without_library_installed(tmp_path):
    loader_script = "import pickle, sys; sys.modules['cohortmill'] = None; pickle.load(sys.stdin.buffer)"
    pickled_code = cloudpickle.dumps([compare, HashedFeatures])
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=pickled_code,
        cwd=tmp_path,
        check=True,
    )


def test_near_duplicate_is_dropped_when_shared_passage_is_stripped(spark):
    shared_passage, unique_passage = (
        " ".join(generate_words(seed, 100)) for seed in ("passage", "other")
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{shared_passage}\nfirst"),
            (2, f"{shared_passage}\nsecond"),
            (3, f"{shared_passage}\n{unique_passage}"),
        ],
    )
    stripped_df = corpus_pipeline.strip_recurring_lines(spark, docs_df, "")
    assert sorted(map(tuple, stripped_df.collect())) == [
        (1, f"{shared_passage}\nfirst"),
        (3, unique_passage),
    ]
