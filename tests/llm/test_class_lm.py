"""Test the language model against reference counts, and its clustering on a synthetic language with known classes."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cohortmill.llm import queries
from cohortmill.llm.class_lm import ClassBigramModel, Settings, exchange, vocabulary
from cohortmill.llm.class_lm.exchange import gains, log_likelihood
from cohortmill.llm.class_lm.vocabulary import HeadVocabulary, encode
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    read_table_rows,
    with_clashing_columns,
    words_of,
)

# A synthetic language whose sentences cycle through article, noun and verb.
PARTS_OF_SPEECH = [
    generate_words("article", 3),
    generate_words("noun", 12),
    generate_words("verb", 8),
]
SMALL_SETTINGS = Settings(classes=6, min_count=1, shards=2)


def generate_sentence(seed: int, num_words: int = 9) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(PARTS_OF_SPEECH[position % 3]) for position in range(num_words)
    )


def tokens(text: str | None) -> list[str]:
    return [*words_of(text), ""]


@pytest.fixture(scope="module")
def corpus():
    return [
        *[(doc_id, generate_sentence(doc_id)) for doc_id in range(200)],
        (0, generate_sentence(0)),
        (None, None),
        (201, " "),
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return ClassBigramModel.fit(
        with_clashing_columns(make_documents_df(spark, corpus)), SMALL_SETTINGS
    )


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, data_dir
):
    tokens_by_doc = {
        row["doc_id"]: tokens(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens_by_doc)
    for row in rows:
        doc_tokens = tokens_by_doc[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        unigram_probs = [
            (counts[token] + 1) / (total + len(counts) + 1) for token in doc_tokens
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, unigram_probs)))
        assert row.score < 0
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.85


def test_no_class_mixes_parts_of_speech(model):
    classes = [
        {model.word_classes()[word] for word in words} for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))


def test_scores_match_class_bigram_formula(spark, corpus, model):
    word_to_class = model.word_classes() | {"": 0}
    all_tokens = [token for _, text in corpus for token in tokens(text)]
    word_counts = Counter(all_tokens)
    class_sizes = Counter(word_to_class.values())
    class_counts = Counter(word_to_class[token] for token in all_tokens)
    transitions = Counter(
        (word_to_class[a], word_to_class[b])
        for a, b in zip(["", *all_tokens], all_tokens, strict=False)
    )

    def bigram_prob(prev_word: str, word: str) -> float:
        a = word_to_class[prev_word]
        b = word_to_class[word]
        transition_prob = (
            transitions[a, b]
            + 10 * (class_counts[b] + 1) / (len(all_tokens) + SMALL_SETTINGS.classes)
        ) / (class_counts[a] + 10)
        return (
            transition_prob
            * (word_counts[word] + 0.5)
            / (class_counts[b] + 0.5 * (class_sizes[b] + (word != "")))
        )

    assert 0.99 < sum(bigram_prob(all_tokens[0], word) for word in word_to_class) <= 1
    texts = [
        generate_sentence(900),
        " ".join(generate_sentence(900).split()[::-1]),
        generate_sentence(901, 90_000).upper(),
        "",
        None,
    ]
    expected = [
        sum(math.log10(bigram_prob(a, b)) for a, b in zip(["", *t], t, strict=False))
        for t in map(tokens, texts)
    ]
    scored_df = model.score(
        with_clashing_columns(make_documents_df(spark, enumerate(texts)), "score")
    )
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)
    assert expected[0] > expected[1] + 10


def test_joined_and_broadcast_counts_produce_same_scores(spark, corpus, as_if_large):
    docs_df = make_documents_df(spark, corpus)
    settings = replace(SMALL_SETTINGS, clustered_words=4, steps=1)
    eval_df = make_documents_df(
        spark,
        [
            (1, f"{generate_sentence(5)} unseen"),
            (1, f"{generate_sentence(5)} unseen"),
            (None, generate_sentence(6)),
        ],
    )
    joined_rows, broadcast_rows = (
        collect_sorted_rows(
            ClassBigramModel.fit(
                docs_df, replace(settings, head_words=head_size)
            ).score(eval_df)
        )
        for head_size in (4, 100)
    )
    assert [row[:3] for row in joined_rows] == [
        (None, 10, 10),
        (1, 11, 10),
        (1, 11, 10),
    ]
    assert np.allclose(
        [row[1:] for row in joined_rows], [row[1:] for row in broadcast_rows]
    )


@pytest.mark.parametrize("head_words", [23, 27, 100])
def test_words_beyond_clustering_limit_are_classified_by_context(
    spark, corpus, head_words
):
    # Synthetic nouns and verbs that share a suffix and are rarer than all other words.
    nouns, verbs = (
        [f"{word}ing" for word in generate_words(seed, 4)]
        for seed in ("rare noun", "rare verb")
    )
    texts = [
        f"{generate_sentence(seed, 1)} {noun} {PARTS_OF_SPEECH[2][seed]}"
        for noun in nouns
        for seed in range(6)
    ]
    texts += [
        f"{generate_sentence(seed, 2)} {verb} {generate_sentence(seed, 3)}"
        for verb in verbs
        for seed in range(6)
    ]
    texts += [
        f"{generate_sentence(0, 1)} {nouns[0]} {nouns[0]} {verbs[0]}",
        *[text for _, text in corpus],
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    model = ClassBigramModel.fit(
        docs_df, replace(SMALL_SETTINGS, clustered_words=23, head_words=head_words)
    )
    eval_texts = [
        f"{generate_sentence(0, 1)} {a} {b}"
        for a, b in ((nouns[1], verbs[1]), (verbs[1], nouns[1]))
    ]
    grammatical_score, swapped_score = (
        score
        for _, score in collect_sorted_rows(
            model.score(make_documents_df(spark, enumerate(eval_texts))),
            "doc_id",
            "score",
        )
    )
    assert grammatical_score > swapped_score + 3

    all_tokens = [token for text in texts for token in tokens(text)]
    word_to_class = dict(
        zip(
            all_tokens,
            model.class_of[
                encode(pa.array(texts), HeadVocabulary(*model.head.value)).units
            ],
            strict=True,
        )
    )
    word_to_class |= dict(collect_sorted_rows(model.moved, "word", "target"))
    classes = [word_to_class[token] for token in all_tokens]
    expected_transitions = np.zeros_like(model.transitions)
    np.add.at(expected_transitions, (np.roll(classes, 1), classes), 1)
    assert (model.transitions == expected_transitions).all()
    assert (
        model.words_per_class
        == np.bincount([*word_to_class.values()], minlength=SMALL_SETTINGS.classes)
    ).all()
    doc_tokens = tokens(eval_texts[0])
    class_terms = model._class_terms()
    bigrams = zip(["", *doc_tokens], doc_tokens, strict=False)
    expected_score = sum(
        class_terms[word_to_class[a], word_to_class[b]]
        + math.log10(all_tokens.count(b) + 0.5)
        for a, b in bigrams
    )
    assert grammatical_score == pytest.approx(expected_score)


@pytest.fixture(scope="module")
def crowded(spark):
    """Return synthetic texts with mostly tail vocabulary, a model fitted on them, and its number of corpus scans."""
    rng = random.Random(3)
    words = generate_words("crowd", 60)
    texts = [
        " ".join(f"{word} " * rng.choice([1, 1, 1, 3]) for word in rng.sample(words, 6))
        for _ in range(60)
    ]
    texts += [generate_sentence(seed) for seed in range(200)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_documents_df(spark, enumerate(texts))
    settings = replace(SMALL_SETTINGS, clustered_words=23, head_words=30, steps=2)
    return (
        texts,
        ClassBigramModel.fit(docs_df.mapInArrow(count_rows, docs_df.schema), settings),
        rows_read.value / len(texts),
    )


def test_reassigned_words_add_no_extra_scans_or_explodes(spark, crowded):
    texts, model, num_scans = crowded
    assert model.moved.filter("rank < 0").count() > 10
    assert num_scans == 3
    plan = (
        model.score(make_documents_df(spark, enumerate(texts)))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("Generate ") == 1


def test_consecutive_reassigned_words_are_counted_and_scored_exactly(spark, crowded):
    texts, model, _ = crowded
    eval_texts = [*texts, *[text.replace("  ", " unseen ", 2) for text in texts[:10]]]
    eval_tokens = [token for text in eval_texts for token in tokens(text)]
    word_to_class = dict(
        zip(
            eval_tokens,
            model.class_of[
                encode(pa.array(eval_texts), HeadVocabulary(*model.head.value)).units
            ],
            strict=True,
        )
    )
    word_to_class |= dict(collect_sorted_rows(model.moved, "word", "target"))
    train_tokens = [token for text in texts for token in tokens(text)]
    classes = [word_to_class[token] for token in train_tokens]
    expected_transitions = np.zeros_like(model.transitions)
    np.add.at(expected_transitions, (np.roll(classes, 1), classes), 1)
    assert (model.transitions == expected_transitions).all()

    word_counts = Counter(train_tokens)
    class_terms = model._class_terms()
    bigrams_per_doc = [
        zip(["", *doc_tokens], doc_tokens, strict=False)
        for doc_tokens in map(tokens, eval_texts)
    ]
    expected_scores = [
        sum(
            class_terms[word_to_class[a], word_to_class[b]]
            + math.log10(word_counts[b] + 0.5)
            for a, b in bigrams
        )
        for bigrams in bigrams_per_doc
    ]
    scored_rows = collect_sorted_rows(
        model.score(make_documents_df(spark, enumerate(eval_texts))), "doc_id", "score"
    )
    assert [score for _, score in scored_rows] == pytest.approx(expected_scores)


def test_reassignment_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(0)
    token_ids = rng.integers(0, 12, 400)
    word_to_class = rng.integers(0, 4, 12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    membership = np.eye(4)[word_to_class]
    likelihoods = []
    for target in np.eye(4):
        membership[0] = target
        likelihoods.append(log_likelihood(membership.T @ bigrams @ membership))
    membership[0] = 0
    gain = gains(
        membership.T @ bigrams @ membership,
        bigrams[0] @ membership,
        bigrams[:, 0] @ membership,
        bigrams[0, 0],
    )
    assert np.diff(gain) == pytest.approx(np.diff(likelihoods))


def test_exchange_pass_reassigns_greedily_with_at_most_one_xlogx_call_per_unit(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    num_units = 300
    num_classes = 5
    unit_ids = rng.integers(0, num_units, 6000)
    unit_to_class = rng.integers(1, num_classes, num_units)
    bigrams = np.zeros((num_units, num_units))
    membership = np.eye(num_classes)[unit_to_class]
    np.add.at(bigrams, (np.roll(unit_ids, 1), unit_ids), 1)
    self_loops = np.diag(bigrams.diagonal())
    transitions = membership.T @ bigrams @ membership
    profiles = np.stack(
        [
            (bigrams - self_loops) @ membership,
            (bigrams - self_loops).T @ membership,
            self_loops @ membership,
        ],
        axis=1,
    )
    order = rng.permutation(num_units)
    expected = unit_to_class.copy()
    counts = transitions
    for unit in order:
        outgoing, incoming, self_counts = profiles[unit]
        contributions = [
            np.outer(one_hot, outgoing)
            + np.outer(incoming + self_counts.sum() * one_hot, one_hot)
            for one_hot in np.eye(num_classes)
        ]
        candidate_counts = counts - contributions[unit_to_class[unit]] + contributions
        expected[unit] = 1 + np.argmax([*map(log_likelihood, candidate_counts[1:])])
        counts = candidate_counts[expected[unit]]

    monkeypatch.setattr(exchange, "_xlogx", xlogx_spy := Mock(wraps=exchange._xlogx))
    assert (
        exchange.run_exchange_pass(profiles, unit_to_class, transitions, order)
        == expected
    ).all()
    assert xlogx_spy.call_count <= num_units


def test_encode_does_not_reindex_head_vocabulary_per_batch(model, monkeypatch):
    head = HeadVocabulary(*model.head.value)
    text = f"{generate_sentence(1, 300)} unseen"
    ranks = {word: rank for rank, word in enumerate(head.words.to_pylist())}
    monkeypatch.setattr(pc, "index_in", index_in_spy := Mock(wraps=pc.index_in))
    encoded = encode(pa.array([text]), head)
    assert encoded.rank[encoded.word_of].tolist() == [
        ranks.get(token, -1) for token in tokens(text)
    ]
    index_in_spy.assert_not_called()


@pytest.mark.parametrize("text", ["a ccc", "a b", "z dd ccc"])
def test_encode_handles_hash_collisions(spark, monkeypatch, text):
    counts_df = spark.createDataFrame(
        [("", 1), ("a", 4), ("b", 3), ("ccc", 2)], "word string, count bigint"
    )
    monkeypatch.setattr(
        vocabulary, "hash_strings", lambda words: pc.binary_length(words).to_numpy()
    )
    encoded = encode(
        pa.array([text]),
        vocabulary.build_head_vocabulary(
            counts_df, vocabulary.compute_frequency_spectrum(counts_df), 3, 3, 1
        ),
    )
    ranks = {"": 0, "a": 1, "b": 2, "ccc": 3}
    assert encoded.rank[encoded.word_of].tolist() == [
        ranks.get(token, -1) for token in tokens(text)
    ]


@pytest.mark.parametrize("head_words", [0, 2, 4, 9])
def test_head_vocabulary_has_end_token_and_top_words_with_alphabetical_tiebreak(
    spark, head_words
):
    counts_df = vocabulary.count_words(
        make_documents_df(spark, [(1, "e e e e d d d c c c b b b a a")])
    )
    head = vocabulary.build_head_vocabulary(
        counts_df, vocabulary.compute_frequency_spectrum(counts_df), head_words, 0, 1
    )
    expected = [("", 1), ("e", 4), ("b", 3), ("c", 3), ("d", 3), ("a", 2)][
        : head_words + 1
    ]
    assert [*zip(head.words.to_pylist(), head.counts.tolist(), strict=True)] == expected


def test_word_counts_are_preaggregated_across_batches_up_to_size_limit(monkeypatch):
    def compute_partial_counts() -> list[dict[str, int]]:
        batches = [
            pa.record_batch({"text": pa.array([text], pa.string())})
            for text in ("a B a", "b " * 50, None)
        ]
        tables = [
            pa.table(counts_batch).to_pylist()
            for counts_batch in vocabulary._count(iter(batches))
        ]
        return [{row["word"]: row["count"] for row in rows} for rows in tables]

    assert compute_partial_counts() == [{"a": 2, "b": 51, "": 3}]
    monkeypatch.setattr(vocabulary, "TOKEN_BYTES_PER_TALLY", 100)
    assert compute_partial_counts() == [{"a": 2, "b": 51, "": 2}, {"": 1}]


def test_fit_and_score_handle_empty_input(spark):
    empty_model = ClassBigramModel.fit(
        make_documents_df(spark, []), replace(SMALL_SETTINGS, steps=1)
    )
    (row,) = empty_model.score(make_documents_df(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -math.inf < row.score < 0
    assert empty_model.score(make_documents_df(spark, [])).collect() == []
