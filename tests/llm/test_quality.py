"""Tests for the quality classifier, which uses only text features and is evaluated on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortmill.llm import queries
from cohortmill.llm.quality import HashedFeatures, SubwordClassifier, TrainingConfig
from cohortmill.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    clashing_columns_preserved,
    make_documents_df,
    generate_words,
    read_table_rows,
    with_clashing_columns,
)

SMALL_TRAINING_CONFIG = TrainingConfig(buckets=1 << 14, shards=2)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


def sample(seed: int, num_words: int = 30) -> str:
    """Generate clean text for odd seeds and deliberately corrupted text for even seeds."""
    return " ".join(
        word if seed % 2 else f"{word}$$" for word in generate_words(seed, num_words)
    )


@pytest.fixture(scope="module")
def examples():
    return [(doc_id, sample(doc_id)) for doc_id in range(120)], [
        (doc_id, doc_id % 2) for doc_id in range(120)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return SubwordClassifier.fit(
        make_documents_df(spark, examples[0]),
        make_labels_df(spark, examples[1]),
        SMALL_TRAINING_CONFIG,
    )


def test_predicts_held_out_sample_labels_without_leakage(spark, data_dir, tmp_path):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert len(scores) == len(read_table_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    labels = read_table_rows(data_dir, "labels")
    held_out_labels = [row for row in labels if scores[row["doc_id"]].held_out]
    for quality, min_recall in ((1, 0.98), (0, 0.8)):
        is_correct = [
            scores[row["doc_id"]].predicted == quality
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall

    for row in held_out_labels:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    text_only_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_table, tmp_path / "documents.parquet")
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_scores_unseen_words_by_subwords_and_long_texts_without_truncation(
    spark, model
):
    text_with_corrupted_tail = f"{sample(1, 5_000)} {sample(2, 60_000)}"
    docs_df = make_documents_df(
        spark,
        [
            *[(doc_id, sample(doc_id)) for doc_id in range(500, 520)],
            (0, text_with_corrupted_tail),
        ],
    )
    assert collect_sorted_rows(model.keep_accepted(docs_df), "doc_id") == [
        (doc_id,) for doc_id in range(501, 520, 2)
    ]


def test_score_matches_softmax_of_averaged_embeddings(spark, model):
    texts = ["", "a", "né né né", sample(7), sample(8)]
    features = HashedFeatures(pa.array(texts), SMALL_TRAINING_CONFIG.buckets)
    logits = [
        model.output @ (weights @ model.embeddings[indices])
        for indices, weights in map(features.bag, range(len(texts)))
    ]
    expected = [
        np.exp(doc_logits[1]) / np.exp(doc_logits).sum() for doc_logits in logits
    ]
    scores = collect_sorted_rows(
        model.score(make_documents_df(spark, enumerate(texts))), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-5)


def test_scores_edge_case_rows(spark, model):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(1, None), (1, None), (None, ""), (3, " \n")]),
        "score",
    )
    (score,), *other_scores = collect_sorted_rows(model.score(docs_df), "score")
    assert 0 <= score <= 1
    assert other_scores == [(score,)] * 3
    assert clashing_columns_preserved(model.keep_accepted(docs_df, min_score=0))
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    rows, labels = examples
    edge_case_rows = [
        *rows[::-1],
        *rows[:9],
        (None, "x"),
        (200, None),
        (201, "y"),
        (202, "z"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_rows), "label")
    labels_df = make_labels_df(
        spark,
        [
            *labels,
            *labels[:5],
            (None, 1),
            (200, None),
            (201, 7),
            (202, 0),
            (202, 1),
            (999, 1),
        ],
    )
    assert np.array_equal(
        SubwordClassifier.fit(docs_df, labels_df, SMALL_TRAINING_CONFIG).embeddings,
        model.embeddings,
    )


@pytest.mark.parametrize(("labels", "bound"), [([], 10), ([(1, 1)], 0)])
def test_score_is_one_half_without_training_examples(spark, labels, bound):
    docs_df = make_documents_df(spark, [(1, "some text")])
    untrained_model = SubwordClassifier.fit(
        docs_df,
        make_labels_df(spark, labels),
        TrainingConfig(max_examples=bound, epochs=1, shards=2),
    )
    assert collect_sorted_rows(untrained_model.score(docs_df), "score") == [(0.5,)]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded_model = SubwordClassifier.load(spark, f"{tmp_path}/model")
    assert np.array_equal(loaded_model.embeddings, model.embeddings)
    assert np.array_equal(loaded_model.output, model.output)
