"""Tests for the toxicity classifier. The offensive words are fictitious."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ledgerdock.llm import jobs, toxicity
from ledgerdock.llm.linear import (
    SparseRows,
    fit_linear,
    logistic_loss,
    squared_hinge_loss,
)
from ledgerdock.llm.toxicity import (
    category_probabilities,
    fit_toxicity_chain,
    remove_toxic,
)
from ledgerdock.runtime.metadata import create_metadata_table
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import to_multiset, evaluate

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_DDL = "doc_id long, insult int, threat int, toxic int"


def generate_labelled_example(seed):
    rng = random.Random(seed)
    insult = int(rng.random() < 0.2)
    threat = int(rng.random() < 0.2)
    toxic_terms = [f"grubwort{rng.randrange(3) * 's'}"] * 2 * insult + [
        "BLYX, you!"
    ] * 2 * threat
    return " ".join([generate_text(seed, rng.randint(20, 150)), *toxic_terms]), (
        insult,
        threat,
        insult | threat,
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows = [(n, generate_labelled_example(n)[0]) for n in range(400)]
    labels = [(n, *generate_labelled_example(n)[1]) for n in range(400)]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (1000, 1, 1, 1),
        (1001, None, 0, None),
        (9999, 1, 1, 1),
    ]
    docs = documents(spark, rows + edge_case_rows())
    return fit_toxicity_chain(
        docs, create_metadata_table(spark, labels, LABELS_DDL), CATEGORIES, 350
    )


def test_chain_learns_each_category_and_uses_earlier_predictions_as_features(
    spark, chain
):
    held_out = dict(generate_labelled_example(n) for n in range(2000, 2200))
    scores = evaluate(spark, held_out, lambda text: category_probabilities(chain, text))
    assert {
        text: tuple(int(p > 0.5) for p in row) for text, row in scores.items()
    } == held_out
    assert [len(weights) - len(chain.terms) for weights in chain.links] == [1, 2, 3]
    assert (chain.links[-1][-3:-1] > 0.5).all()


def test_filter_keeps_non_toxic_edge_case_rows(spark, chain):
    toxic_rows = [
        (1, "grubworts, grubwort"),
        (1, "grubworts, grubwort"),
        (None, "blyx, you! blyx"),
    ]
    toxic_rows.append((2, generate_text(1, 50_000) + " grubwort" * 1500))
    filtered_docs = remove_toxic(
        documents(spark, edge_case_rows() + toxic_rows), chain, "toxic"
    )
    assert to_multiset(filtered_docs) == to_multiset(documents(spark, edge_case_rows()))


def test_feature_selection_keeps_terms_for_rare_category(spark):
    labels_by_id = {n: (int(n % 2 == 0), int(n % 15 == 0)) for n in range(300)}
    spam_text = generate_text(-5, 30)
    rows = [
        (
            n,
            f"{generate_text(n + 10, 40)} {spam_text * is_spam} {'blyx ' * 3 * is_toxic}",
        )
        for n, (is_spam, is_toxic) in labels_by_id.items()
    ]
    label_rows = [(n, *doc_labels) for n, doc_labels in labels_by_id.items()]
    labels = create_metadata_table(
        spark, label_rows, "doc_id long, spam int, toxic int"
    )
    chain = fit_toxicity_chain(
        documents(spark, rows), labels, ["spam", "toxic"], max_terms=20
    )
    held_out = documents(
        spark, [(1, f"{generate_text(900, 40)} blyx blyx blyx"), (2, spam_text)]
    )
    assert [row.doc_id for row in remove_toxic(held_out, chain, "toxic").collect()] == [
        2
    ]


def test_model_fitted_without_labels_keeps_all_documents(spark):
    docs = documents(spark, edge_case_rows())
    untrained = fit_toxicity_chain(
        docs, create_metadata_table(spark, [], LABELS_DDL), CATEGORIES
    )
    assert remove_toxic(docs, untrained, "toxic").count() == docs.count()


def test_out_of_fold_predictions_do_not_leak_labels():
    num_rows = 200
    one_hot = SparseRows(
        np.arange(num_rows + 1), np.arange(num_rows), np.ones(num_rows), num_rows
    )
    features = one_hot.beside(np.ones((num_rows, 1)))
    labels = np.arange(num_rows) // 4 % 2.0
    fold_ids = np.arange(num_rows) % 4
    assert (
        np.ptp(toxicity._predict_out_of_fold(features, labels, num_rows, fold_ids))
        < 1e-6
    )


@pytest.mark.parametrize("loss", [logistic_loss, squared_hinge_loss])
def test_solver_converges_to_minimum(loss):
    rng = np.random.default_rng(0)
    signs = np.tile([1, -1], 100)
    dense = rng.normal(size=(200, 6)) + 0.4 * signs[:, None]
    rows = SparseRows(np.arange(201) * 6, np.tile(np.arange(6), 200), dense.ravel(), 6)

    def objective(weights):
        return weights @ weights / 2 + loss(signs * (dense @ weights))[0].sum()

    optimum = fit_linear(rows, signs > 0, loss, cost=1)
    assert all(
        objective(optimum) < objective(optimum + d)
        for d in rng.normal(0, 0.01, (200, 6))
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    docs, labels = (
        jobs.read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    chain = jobs.train_toxicity_model(docs, labels.filter("doc_id % 3 > 0"))
    flagged = category_probabilities(chain, col("text"))["toxic"] > toxicity.THRESHOLD
    held_out = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    rates = dict(held_out.groupBy("toxic").agg(avg(flagged.cast("int"))).collect())
    assert rates[1] > 0.9 and rates[0] < 0.01
