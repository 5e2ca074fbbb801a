import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_rows_equal, make_dataframe
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from wordmill.llm.quality import (
    QualityModel,
    classify_quality,
    drop_low_quality,
    fit_quality_model,
)
from wordmill.llm.queries import quality_classifier
from wordmill.llm.weak_labels import (
    ABSTAIN,
    GOOD,
    JUNK,
    LABELLERS,
    LabelModel,
    TextProfile,
)


def junk(rng: random.Random, kind: int) -> str:
    """Generate low-quality text by applying one of three synthetic corruptions to prose."""
    words = generate_prose(rng, 60).split()
    return [" >> ".join(words), "!!! ".join(words).upper(), f"{words[0]} " * 60][
        kind % 3
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    is_good = rng.random(50_000) < 0.7
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    votes = np.where(
        is_good[:, None] == (rng.random((50_000, 5)) < accuracies), GOOD, JUNK
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = votes.mean(axis=1) >= ABSTAIN
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.03


def test_posteriors_match_reference_expectation_maximisation():
    rng = random.Random(0)
    rows = [
        rng.choices(
            [JUNK, ABSTAIN, GOOD], rng.choice([[1, 3, 9], [1, 3, 9], [7, 3, 2]]), k=4
        )
        for _ in range(300)
    ]
    posteriors = [float(row.count(JUNK) < 2) for row in rows]

    def compute_likelihoods(weights: list[float], true_label: int) -> list[float]:
        def estimate_accuracy(labeller_index: int) -> float:
            weighted_votes = [
                (weight, row[labeller_index])
                for weight, row in zip(weights, rows, strict=True)
                if row[labeller_index] != ABSTAIN
            ]
            return (
                sum(weight for weight, vote in weighted_votes if vote == true_label)
                + 1.5
            ) / (sum(w for w, _ in weighted_votes) + 2)

        vote_probs = [
            {
                ABSTAIN: 1,
                true_label: estimate_accuracy(i),
                GOOD + JUNK - true_label: 1 - estimate_accuracy(i),
            }
            for i in range(4)
        ]
        return [
            math.prod(vote_probs[i][vote] for i, vote in enumerate(row)) for row in rows
        ]

    for _ in range(300):
        prior = (sum(posteriors) + 2) / (len(rows) + 3)
        likelihoods = zip(
            compute_likelihoods(posteriors, GOOD),
            compute_likelihoods([1 - weight for weight in posteriors], JUNK),
            strict=True,
        )
        posteriors = [
            prior
            * good_likelihood
            / (prior * good_likelihood + (1 - prior) * junk_likelihood)
            for good_likelihood, junk_likelihood in likelihoods
        ]
    model = LabelModel.fit(*np.unique(rows, axis=0, return_counts=True))
    assert model.posterior(np.array(rows)) == pytest.approx(posteriors, abs=1e-5)


def test_scores_match_reference_scorer(spark):
    rng = random.Random(0)
    weights = np.random.default_rng(0).normal(size=101)

    def hash_feature(namespace: int, value: int) -> int:
        return (
            (value + (namespace << 20)) * 0x9E37_79B9_7F4A_7C15 % 2**64 >> 32
        ) % len(weights)

    def score_text(text: str | None) -> float:
        words = split_words(text)
        last_seen = {}
        total = 0.0
        for pos, word in enumerate(words):
            shape = (
                int(TextProfile(pa.array([word])).classes[0]) << 4
                | min(len(word.encode()), 12) // 3
            )
            recency, last_seen[word] = (
                pos - last_seen.get(word, pos)
            ).bit_length(), pos
            total += weights[
                [
                    xxh64_intdigest(word.encode()) % len(weights),
                    hash_feature(1, shape),
                    hash_feature(2, recency),
                ]
            ].sum()
        return 1 / (1 + math.exp(-total / len(words) - 0.25)) if words else 0.0

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 150) for _ in range(5)),
        *(junk(rng, kind) for kind in range(3)),
    ]
    scored_df = classify_quality(
        make_documents_df(spark, texts), QualityModel({}, weights, 0.25)
    )
    assert_rows_equal(
        scored_df.select("doc_id", "quality_score"), enumerate(map(score_text, texts))
    )


def test_model_fitted_on_sample_classifies_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [generate_prose(rng, rng.randint(1, 120)) for _ in range(800)] + [
        junk(rng, kind) for kind in range(200)
    ]
    model = fit_quality_model(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS, *[texts[0]] * 500]),
        sample_size=500,
    )
    assert list(model.accuracies) == [labeller.name for labeller in LABELLERS]

    clean_texts = [generate_prose(rng, n_words) for n_words in (30, 80, 100_000)]
    rows = [
        *enumerate(
            [
                *clean_texts,
                *clean_texts,
                *(junk(rng, kind) for kind in range(3)),
                None,
                "",
                " ",
            ]
        ),
        (None, clean_texts[0]),
    ]
    docs_df = with_conflicting_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    scores = dict(
        classify_quality(docs_df, model).select("doc_id", "quality_score").collect()
    )
    assert (
        scores[0] == scores[3] == scores[None]
        and scores[9] == scores[10] == scores[11] == 0
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.filter("kept = 'clash'").collect()} == {
        *range(6),
        None,
    }


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(1)
    assert (
        drop_low_quality(
            make_documents_df(
                spark, [generate_prose(rng, rng.randint(1, 80)) for _ in range(300)]
            )
        ).count()
        == 300
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_returns_no_rows(spark, texts):
    assert drop_low_quality(make_documents_df(spark, texts)).isEmpty()


def test_quality_classifier_query_agrees_with_held_out_labels(spark, data_root):
    predictions = dict(
        quality_classifier(spark, f"{data_root}/sf0.01")
        .select("doc_id", "kept")
        .collect()
    )
    labels = pq.read_table(f"{data_root}/sf0.01/labels.parquet").to_pylist()
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"]]) > 0.99
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if not row["quality"]])
        < 0.08
    )
