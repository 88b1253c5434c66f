"""Hierarchical language identification: predict the family, then the language within it.

Each stage is a one-vs-one ensemble of linear SVMs over hashed character n-grams. The SVM for two
similar languages is trained on only those two, so its weights focus on the features that separate
them. Models are fitted on a bounded sample. Prediction uses the full text and needs no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    create_map,
    explode,
    lit,
    lower,
    pmod,
    regexp_replace,
    size,
    split,
    trim,
    when,
    xxhash64,
)

from ledgerdock.llm.arrays import iter_code_points, iter_batch_slices
from ledgerdock.llm.linear import (
    SPARSE_ROW,
    SparseRows,
    fit_linear,
    sigmoid,
    squared_hinge_loss,
)
from ledgerdock.runtime.session import get_shuffle_partitions

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 500
MIN_SCORE = 0.4

# ISO 639 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "finnic": "et fi",
    "germanic": "af da de en is nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk tr uz",
}

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_REGULARIZATION_C = 3.0

# Scale decision values so that a text on the SVM margin is assigned a probability of 0.98.
_MARGIN_TO_LOG_ODDS = 4.0

# Augment each training text with excerpts of these word counts to improve accuracy on short texts.
_EXCERPT_WORDS = (1, 2, 4, 8)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one SVM per label pair. Predicts the label with the most votes."""

    labels: list[str]
    machines: list[np.ndarray]

    @classmethod
    def fit(cls, rows: SparseRows, labels: np.ndarray):
        classes, pair_weights = sorted(set(labels)), []
        for first, second in combinations(classes, 2):
            in_pair = (labels == first) | (labels == second)
            is_first = labels[in_pair] == first
            weights = fit_linear(
                rows.where(in_pair), is_first, squared_hinge_loss, _REGULARIZATION_C
            )
            pair_weights.append(weights.astype(np.float32))
        return cls(classes, pair_weights)

    def play(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Predict each row's label and its lowest pairwise probability, which also breaks ties."""
        votes = np.zeros((len(self.labels), len(rows)))
        min_probs = np.ones_like(votes)
        for pair, weights in zip(
            combinations(range(len(self.labels)), 2), self.machines
        ):
            first_prob = sigmoid(_MARGIN_TO_LOG_ODDS * rows.times(weights))
            for label_idx, prob in zip(pair, (first_prob, 1 - first_prob)):
                votes[label_idx] += prob > 0.5
                min_probs[label_idx] = np.minimum(min_probs[label_idx], prob)
        best_idx = (votes + min_probs).argmax(axis=0)
        return (
            np.array(self.labels, object)[best_idx],
            min_probs[best_idx, np.arange(len(rows))],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, rows: SparseRows) -> pa.StructArray:
        langs = np.full(len(rows), UNDETERMINED, object)
        scores = np.zeros(len(rows))
        if self.languages:
            families, family_scores = self.families.play(rows)
            for family, classifier in self.languages.items():
                in_family = (families == family) & (np.diff(rows.offsets) > 0)
                langs[in_family], scores[in_family] = classifier.play(
                    rows.where(in_family)
                )
            scores *= family_scores
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    About ``texts_per_language`` rows per language are sampled by a hash of ``doc_id``, then
    deduplicated. The sample is capped at that number times the number of languages, and does not
    depend on partitioning. With no training data, the model always predicts ``und``.
    """
    sample = _sample_training_texts(
        docs.filter(col("lang").isNotNull()), texts_per_language
    )
    words = split(trim("letters"), " ")
    excerpts = (
        array_join(
            F.slice(words, pmod(F.hash("letters", lit(n)), size(words)) + 1, n), " "
        )
        for n in _EXCERPT_WORDS
    )
    texts = sample.select("lang", explode(array("letters", *excerpts)).alias("text"))
    featurize = arrow_udf(_featurize, SPARSE_ROW)
    table = texts.select(
        "lang",
        xxhash64("text").alias("order"),
        featurize(_normalize_text(col("text"))).alias("row"),
    ).toArrow()
    table = table.sort_by([("lang", "ascending"), ("order", "ascending")])
    rows = SparseRows.from_arrow(table["row"], 1 << _FEATURE_BITS)
    langs = np.array(table["lang"].to_pylist(), object)
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_labels = np.array([family_by_lang.get(lang, lang) for lang in langs], object)
    classifiers = {
        f: OneVsOneClassifier.fit(
            rows.where(family_labels == f), langs[family_labels == f]
        )
        for f in set(family_labels)
    }
    return LanguageModel(OneVsOneClassifier.fit(rows, family_labels), classifiers)


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Return a struct with the predicted ``lang`` of the full text and a ``score`` from 0 to 1.

    Null text or text with no letters yields ``und`` with score 0. Exact ties are broken by
    alphabetical label order. Text unlike any training language gets a low score.
    """

    @arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.predict(_ngram_features(texts[chunk]))
                for chunk in iter_batch_slices(texts)
            ]
        )

    return predict(_normalize_text(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    All columns are preserved. By default every training language is allowed. Undetermined texts are
    dropped, except that a model fitted on no data drops only texts with no letters.
    """
    if not model.languages:
        return docs.filter(_normalize_text(col("text")) != "")
    prediction = predict_language(model, col("text"))
    is_allowed = (
        prediction["lang"] != UNDETERMINED
        if languages is None
        else prediction["lang"].isin(languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _sample_training_texts(docs: DataFrame, texts_per_language: int) -> DataFrame:
    counts = dict(docs.groupBy("lang").count().collect())
    count_by_lang = create_map(*(lit(item) for pair in counts.items() for item in pair))
    hash_fraction = pmod(xxhash64("doc_id"), lit(2**32)) / 2**32
    rank = hash_fraction * count_by_lang.cast("map<string, long>")[col("lang")]
    return (
        docs.filter(rank < texts_per_language)
        .groupBy("lang", _normalize_text(col("text")).alias("letters"))
        .agg(F.min(rank).alias("rank"))
        .filter("letters <> ''")
        .orderBy("rank", "lang", "letters")
        .limit(texts_per_language * len(counts))
        .repartition(get_shuffle_partitions(docs.sparkSession))
    )


def _normalize_text(text: Column) -> Column:
    """Return lowercase words delimited and padded by spaces, or an empty string if no letters."""
    padded = regexp_replace(concat(lit(" "), text, lit(" ")), r"[^\p{L}\p{M}]+", " ")
    return when(text.rlike(r"\p{L}"), lower(padded)).otherwise("")


def _featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield from (
            _ngram_features(texts[chunk]).to_arrow()
            for chunk in iter_batch_slices(texts)
        )


def _ngram_features(texts: pa.Array) -> SparseRows:
    """Return the square roots of each text's relative n-gram frequencies (unit L2 norm)."""
    index_batches = starmap(_ngram_indices, iter_code_points(texts))
    counts = SparseRows.counting(index_batches, len(texts), 1 << _FEATURE_BITS)
    totals = counts.per_entry(counts.row_sums(counts.values))
    return counts.with_values(np.sqrt(counts.values / totals))


def _ngram_indices(
    codes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.ones(len(codes), np.uint32)
    all_rows = []
    all_columns = []
    for shift in range(min(_MAX_NGRAM_LENGTH, len(codes) + 1)):
        n_windows = len(codes) - shift
        hashes = (hashes[:n_windows] ^ codes[shift:]) * np.uint32(0x9E3779B1)
        in_same_text = rows[:n_windows] == rows[shift:]
        all_rows.append(rows[:n_windows][in_same_text])
        all_columns.append(hashes[in_same_text] >> (32 - _FEATURE_BITS))
    return np.concatenate(all_rows), np.concatenate(all_columns)
