"""Score toxicity with a classifier chain (Read et al., "Classifier chains", 2011).

Each category has a logistic regression model whose features are a text's terms and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions, so later models
learn how reliable earlier ones are on unseen text rather than on their training data.

Terms are whole words and word prefixes, so inflected forms share features. Spark counts terms over
the training sample and selects those significantly associated with a category. Each model is fitted
on its own category's small vocabulary and depends on other categories only through their
probabilities. Scoring processes full texts without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    log,
    lower,
    regexp_replace,
    when,
    xxhash64,
)

from ledgerdock.llm.arrays import (
    RollingHasher,
    iter_code_points,
    lengths_to_offsets,
    iter_batch_slices,
)
from ledgerdock.llm.linear import (
    SPARSE_ROW,
    SparseRows,
    fit_linear,
    logistic_loss,
    sigmoid,
)
from ledgerdock.runtime.workspace import materialize

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 4096
FOLDS = 4
THRESHOLD = 0.5

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_REGULARIZATION_C = 3.0

# Minimum likelihood-ratio statistic for selecting a term (p = 0.001).
_CHI2_CRITICAL_VALUE = 10.83

# Minimum word count for length normalization, so a single word cannot dominate a short text.
_SHORT_TEXT_WORDS = 100


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain: term hashes and per-category model weights in chain order."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: list[np.ndarray]

    def predict(self, rows: SparseRows) -> pa.StructArray:
        probs = np.empty((len(rows), 0))
        for weights in self.links:
            probs = np.column_stack(
                [probs, sigmoid(_build_features(rows, probs).times(weights))]
            )
        return pa.StructArray.from_arrays(list(probs.T), self.categories)


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    folds: int = FOLDS,
) -> ToxicityChain:
    """Fit a classifier chain over ``categories``, in order.

    ``labels`` is keyed by ``doc_id`` and has one column per category, holding 0, 1 or null.
    Training uses at most ``max_rows`` labelled documents, selected by lowest ID hash. Texts are
    deduplicated to prevent leakage across folds, and conflicting labels resolve to 1. A null label
    excludes a row from that category's model; a null ID or text excludes it from all models. A
    category with no positive examples is never predicted. ``max_terms`` applies per category, so a
    common category cannot displace the terms of a rare one.
    """
    sample = materialize(
        _sample_training_texts(docs, labels, categories, max_rows), "toxicity-sample"
    )
    vocabularies = _select_discriminative_terms(sample, len(categories), max_terms)
    terms = np.unique(np.concatenate(vocabularies))

    @arrow_udf(SPARSE_ROW)
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [rows.to_arrow() for rows in _term_weights(texts, terms)]
        )

    table = sample.select("draw", "labels", featurize("words").alias("row")).toArrow()
    table = table.sort_by("draw")
    rows = SparseRows.from_arrow(table["row"], len(terms))
    label_matrix = np.array(table["labels"].to_pylist(), float).reshape(
        -1, len(categories)
    )
    fold_ids = table["draw"].to_numpy() % folds
    model_weights = []
    oof_probs = np.empty((len(rows), 0))
    for targets, vocabulary in zip(label_matrix.T, vocabularies):
        in_vocabulary = np.isin(terms, vocabulary)
        features = _build_features(
            rows.with_values(rows.values * in_vocabulary[rows.columns]), oof_probs
        )
        model_weights.append(_fit_category_model(features, targets, len(terms)))
        if len(model_weights) < len(categories):
            oof_probs = np.column_stack(
                [
                    oof_probs,
                    _predict_out_of_fold(features, targets, len(terms), fold_ids),
                ]
            )
    return ToxicityChain(tuple(categories), terms, model_weights)


def category_probabilities(chain: ToxicityChain, text: Column) -> Column:
    """Return a struct of per-category probabilities. Null text is scored as empty text."""

    @arrow_udf(", ".join(f"`{name}` double" for name in chain.categories))
    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chain.predict(rows) for rows in _term_weights(texts, chain.terms)]
        )

    return score(_words(text))


def remove_toxic(
    docs: DataFrame, chain: ToxicityChain, category: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``category`` probability is at most ``threshold``, preserving all columns."""
    return docs.filter(
        category_probabilities(chain, col("text"))[category] <= threshold
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    names = [f"label_{n}" for n in range(len(categories))]
    label_cols = [
        col(category).cast("int").alias(n) for category, n in zip(categories, names)
    ]
    max_label_exprs = [F.max(name).alias(name) for name in names]
    labels_by_id = (
        labels.select("doc_id", *label_cols).groupBy("doc_id").agg(*max_label_exprs)
    )
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(_words(col("text")).alias("words"))
        .agg(*max_label_exprs)
        .select("words", xxhash64("words").alias("draw"), array(*names).alias("labels"))
    )


def _select_discriminative_terms(
    sample: DataFrame, num_categories: int, limit: int
) -> list[np.ndarray]:
    """Select terms overrepresented in each category's positive texts, adjusting for text size."""
    doc_terms = sample.select(
        "labels",
        explode(arrow_udf(_distinct_terms, "array<long>")("words")).alias("term"),
    )
    count_exprs = {
        f"{kind}_{n}": count_if(col("labels")[n] == value)
        for n in range(num_categories)
        for kind, value in (("positive", 1), ("negative", 0))
    }
    counts = doc_terms.groupBy("term").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    counts = materialize(counts, "term-counts")
    totals = counts.agg(*(F.sum(name).alias(name) for name in count_exprs)).first()

    def select_top_terms(pos: str, neg: str) -> list[int]:
        if not (totals[pos] and totals[neg]):
            return []
        ratio = _likelihood_ratio(
            col(pos), col(neg), totals[pos] / (totals[pos] + totals[neg])
        )
        ranked = counts.filter(ratio >= _CHI2_CRITICAL_VALUE).orderBy(
            ratio.desc(), "term"
        )
        return [row.term for row in ranked.limit(limit).collect()]

    return [
        np.array(select_top_terms(f"positive_{n}", f"negative_{n}"), np.int64)
        for n in range(num_categories)
    ]


def _likelihood_ratio(positive: Column, negative: Column, pos_rate: float) -> Column:
    def g_test_term(observed: Column, expected_rate: float) -> Column:
        expected = (positive + negative) * expected_rate
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    is_overrepresented = positive > (positive + negative) * pos_rate
    return when(
        is_overrepresented,
        g_test_term(positive, pos_rate) + g_test_term(negative, 1 - pos_rate),
    )


def _build_features(rows: SparseRows, previous_probs: np.ndarray) -> SparseRows:
    """Append the preceding categories' probabilities and an intercept to the term features.

    The intercept column is scaled up so that regularization barely affects it.
    """
    return rows.beside(np.column_stack([previous_probs, np.full(len(rows), 10.0)]))


def _fit_category_model(
    features: SparseRows, targets: np.ndarray, num_terms: int
) -> np.ndarray:
    """Fit logistic regression on terms scaled by log-count ratio (Wang and Manning, ACL 2012)."""
    has_label = ~np.isnan(targets)
    features, is_positive = features.where(has_label), targets[has_label] == 1
    if not is_positive.any():
        return np.append(np.zeros(features.width - 1), -10.0)
    pos_mask = features.per_entry(is_positive)
    pos_counts, neg_counts = (
        np.bincount(features.columns, mask, features.width)
        for mask in (pos_mask, ~pos_mask)
    )
    pos_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    scale = np.log(
        (pos_counts / pos_rate + 1) / (neg_counts / (1 - pos_rate) + 1)
    ).clip(0)
    scale[num_terms:] = 1
    scaled = features.with_values(features.values * scale[features.columns])
    return scale * fit_linear(scaled, is_positive, logistic_loss, _REGULARIZATION_C)


def _predict_out_of_fold(
    features: SparseRows, targets: np.ndarray, num_terms: int, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    probabilities = np.zeros(len(features))
    for holdout_mask in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        weights = _fit_category_model(
            features.where(~holdout_mask), targets[~holdout_mask], num_terms
        )
        probabilities[holdout_mask] = sigmoid(
            features.where(holdout_mask).times(weights)
        )
    return probabilities


def _words(text: Column) -> Column:
    """Lowercase text and surround each run of letters or of other symbols with whitespace."""
    spaced = regexp_replace(lower(text), r"[^\p{L}\p{M}\s]+", " $0 ")
    return concat_ws("", lit(" "), spaced, lit(" "))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each term, and the word count of each text."""
    chunks = starmap(_extract_chunk_terms, iter_code_points(texts))
    rows, terms, word_rows = map(np.concatenate, zip(*chunks))
    return rows, terms, np.bincount(word_rows, minlength=len(texts))


def _extract_chunk_terms(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    is_space = codes <= ord(" ")
    starts, ends = (np.flatnonzero(is_space[:-1] != is_space[1:]) + 1).reshape(-1, 2).T
    hasher = RollingHasher(np.where(is_space, np.uint32(ord(" ")), codes))
    stems = [(starts[ends - starts >= n], n) for n in _STEM_LENGTHS]
    term_starts = np.concatenate([starts, *(stem_starts for stem_starts, _ in stems)])
    term_ends = np.concatenate(
        [ends + 1, *(stem_starts + n for stem_starts, n in stems)]
    )
    return (
        rows[term_starts],
        hasher.hashes(term_starts, term_ends).view(np.int64),
        rows[starts],
    )


def _distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for span in iter_batch_slices(texts):
            rows, terms, word_counts = _extract_terms(texts[span])
            doc_terms = pa.table({"row": rows, "term": terms}).group_by(
                ["row", "term"], False
            )
            doc_terms = doc_terms.aggregate([]).sort_by("row")
            offsets = lengths_to_offsets(
                np.bincount(doc_terms["row"], minlength=len(word_counts))
            )
            yield pa.ListArray.from_arrays(offsets, doc_terms["term"].combine_chunks())


def _term_weights(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[SparseRows]:
    """Yield ``sqrt(term count / word count)`` for vocabulary terms, one batch slice at a time."""
    index = pd.Index(vocabulary)
    for span in iter_batch_slices(texts):
        rows, terms, word_counts = _extract_terms(texts[span])
        columns = index.get_indexer(terms)
        in_vocabulary = columns >= 0
        counts = SparseRows.counting(
            [(rows[in_vocabulary], columns[in_vocabulary])],
            len(word_counts),
            len(index),
        )
        lengths = counts.per_entry(np.maximum(word_counts, _SHORT_TEXT_WORDS))
        yield counts.with_values(np.sqrt(counts.values / lengths))
