"""Test GRU gradients and toxicity classifier predictions. The insults used here are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm.gru import ForwardPass, initial_weights
from clickledger.llm.queries import toxicity_scores, fit_and_score_toxicity
from clickledger.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from tests.inputs import make_df
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read_table_rows,
    sort_rows,
)

INSULTS = ["zorpwick", "zorphead", "qwyxer"]


def labelled_corpus(spark):
    insults = {n: INSULTS[n % 3] if n % 4 == 0 else "" for n in range(1_000, 1_200)}
    rows = [
        (n, f"{generate_text(n, n % 50 + 5)}{word} {generate_text(9 * n, 20)}")
        for n, word in insults.items()
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows]
    labels += [(0, 1), (1, 0), (101, 0), (101, 0), (102, None), (None, 1), (5_000, 1)]
    docs = documents(spark, rows + edge_case_documents())
    return docs, make_df(spark, "doc_id bigint, toxic int", labels)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*labelled_corpus(spark), steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 5]
    d_logits = rng.normal(size=4)
    d_weights, d_inputs = ForwardPass(weights, inputs, mask, training=True).gradients(
        d_logits
    )

    def objective():
        return ForwardPass(weights, inputs, mask).logits @ d_logits

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = objective()
            values[index] += 1e-7
            assert (objective() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_detects_insults_at_any_position_in_long_document(spark, model):
    words = generate_text(7, 20_000).split()
    positions = [0, 23, 24, 31, 32, 9_999, len(words)]
    texts = [" ".join([*words[:pos], *INSULTS[:2], *words[pos:]]) for pos in positions]
    scored_df = score_toxicity(
        documents(spark, enumerate([" ".join(words), *texts])), model
    )
    assert [row.predicted for row in sorted(scored_df.collect())] == [0] + [1] * len(
        positions
    )


def test_character_features_generalize_to_unseen_spellings(spark, model):
    texts = [
        f"{generate_text(8, 20)} {word} {generate_text(9, 20)}"
        for word in ("ZORPWICKS", "harmless")
    ]
    scored_rows = sorted(
        score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    assert scored_rows[0].score > 5 * scored_rows[1].score


def test_scores_all_edge_case_documents(spark, model):
    scored_rows = score_toxicity(
        documents(spark, edge_case_documents()), model
    ).collect()
    assert sort_rows(row[:2] for row in scored_rows) == sort_rows(edge_case_documents())
    assert all(0 <= row.score < 0.5 for row in scored_rows)
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0}


def test_held_out_labels_and_partitioning_do_not_affect_scores(spark):
    docs, labels = labelled_corpus(spark)
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - labels.toxic).otherwise(labels.toxic)
    )
    baseline_scores, perturbed_scores = (
        [
            row.score
            for row in fit_and_score_toxicity(*inputs)
            .orderBy("doc_id", "text")
            .collect()
        ]
        for inputs in ((docs, labels), (docs.repartition(3), flipped_labels))
    )
    assert baseline_scores == pytest.approx(perturbed_scores, abs=1e-5)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, labels, predicted):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    model = fit_toxicity(docs, make_df(spark, "doc_id bigint, toxic int", labels))
    assert {row.predicted for row in score_toxicity(docs, model).collect()} == {
        predicted
    }


def test_toxicity_job_meets_held_out_recall_and_precision_targets(spark, large_tables):
    labels_by_id = dict(read_table_rows(large_tables, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, large_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    outcomes = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.85 * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
