"""Language identification that models each document as a mixture of languages.

Spark counts the byte n-grams of each language's words over the whole training corpus, which gives
every word a likelihood per language. Expectation-maximisation (EM) then estimates a document's
mixture proportions, and a language is added to the document's set only if it improves the
log-likelihood by more than a penalty (Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents", 2014).
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.arrays import lengths_to_bounds, concat_ranges, to_utf8_buffer
from roadflow.llm.tasks import (
    SLICE_BYTES,
    Columns,
    slice_by_weight,
    map_partitions,
    release_memory,
    split_batches,
)
from roadflow.llm.words import NOT_ALPHABETIC, TokenizedTexts, split_words
from roadflow.sources.files import ship_library

UNDETERMINED = "und"
# Standard threshold for web corpora. Below it, a text is too mixed or short to assign one language.
MIN_SCORE = 0.65
# Each language adds 1 MiB to the model, so this limits the data collected and broadcast.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 18
_SMOOTHING = 0.01
# Cap on one word's evidence against a language, in nats, since it may be a name or a quotation.
_MAX_EVIDENCE = 8.0
# Log-likelihood gain in nats required to add a language, on top of log(word count) / 2.
_LANGUAGE_PENALTY = 12.0
_EM_TOLERANCE = 1e-3
_MAX_LIKELIHOODS_PER_BATCH = 1 << 24
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "proportions": "map<string, double>",
}


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), NOT_ALPHABETIC)


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all words' n-grams and their per-word offsets, for each order.

    Words are padded with spaces. One n-gram ends at each byte of a word and at its trailing space.
    """
    data, bounds = to_utf8_buffer(vocabulary)
    lengths = np.diff(bounds)
    max_order = max(_NGRAM_ORDERS)
    starts = bounds[:-1] + max_order * np.arange(1, len(lengths) + 1)
    padded = np.full(len(data) + max_order * (len(lengths) + 1), ord(" "), np.uint32)
    padded[concat_ranges(starts, lengths)] = data
    ends = concat_ranges(starts, lengths + 1)
    packed = padded[ends]
    for order in range(2, max_order + 1):
        packed = packed << 8 | padded[ends - order + 1]
        if order in _NGRAM_ORDERS:
            yield packed * np.uint32(0x9E3779B1) >> (
                32 - _BUCKET_BITS
            ), lengths_to_bounds(lengths + 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts_by_language = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in split_batches(batches):
        for language in batch["lang"].unique():
            words = _tokenize_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            for buckets, bounds in _hash_ngrams(words.vocabulary):
                weights = np.repeat(word_counts, np.diff(bounds))
                counts_by_language[language.as_py()] += np.bincount(
                    buckets, weights, 1 << _BUCKET_BITS
                )
    for language, counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(language, len(nonzero_buckets)),
            "bucket": nonzero_buckets,
            "n": counts[nonzero_buckets].astype(int),
        }


def _fit_proportions(
    likelihoods: np.ndarray, lengths: np.ndarray, initial_weights: np.ndarray
):
    """Run EM on a batch of documents until each document's mixture proportions converge.

    `likelihoods` has one row per language and one column per word, and document `i` spans the next
    `lengths[i]` columns. A language with zero initial weight stays at zero. Returns the
    proportions, with one column per document, and each document's log-likelihood.
    """
    proportions = (initial_weights / initial_weights.sum(axis=0)).astype(np.float32)
    log_likelihoods = np.zeros(len(lengths))
    active = np.arange(len(lengths))
    while len(active):
        doc_starts = lengths_to_bounds(lengths)[:-1]
        joint = np.repeat(proportions[:, active], lengths, axis=1) * likelihoods
        marginal = joint.sum(axis=0)
        joint /= marginal
        updated = np.add.reduceat(joint, doc_starts, axis=1) / lengths
        unconverged = abs(updated - proportions[:, active]).max(axis=0) > _EM_TOLERANCE
        log_likelihoods[active] = np.add.reduceat(
            np.log(marginal), doc_starts, dtype=float
        )
        proportions[:, active] = updated
        if not unconverged.all():
            likelihoods = likelihoods.take(
                concat_ranges(doc_starts[unconverged], lengths[unconverged]), axis=1
            )
            active = active[unconverged]
            lengths = lengths[unconverged]
    return proportions, log_likelihoods


def _select_languages(
    evidence: np.ndarray, lengths: np.ndarray, log_priors: np.ndarray
):
    """Choose each document's languages by greedy forward selection.

    Starts with the best single language, then adds others in order of their proportion in the full
    mixture while the log-likelihood gain exceeds the penalty. Returns the proportions over the
    selected languages, and each language's monolingual log-likelihood plus its log prior.
    """
    likelihoods = np.exp(evidence)
    doc_starts = lengths_to_bounds(lengths)[:-1]
    doc_indices = np.arange(len(lengths))
    monolingual_ll = np.add.reduceat(evidence, doc_starts, axis=1, dtype=float)
    best_language = (monolingual_ll + log_priors[:, None]).argmax(axis=0)
    proportions = np.zeros_like(monolingual_ll)
    proportions[best_language, doc_indices] = 1
    current_ll = monolingual_ll[best_language, doc_indices]
    penalties = _LANGUAGE_PENALTY + np.log(lengths) / 2
    full_mixture, full_ll = _fit_proportions(
        likelihoods, lengths, proportions + 0.1 / len(monolingual_ll)
    )

    active = doc_indices
    for _ in range(len(monolingual_ll) - 1):
        active = active[full_ll[active] - current_ll[active] > penalties[active]]
        selected = proportions[:, active] > 0
        candidate = np.where(selected, -1, full_mixture[:, active]).argmax(axis=0)
        selected[candidate, np.arange(len(active))] = True
        active_likelihoods = likelihoods.take(
            concat_ranges(doc_starts[active], lengths[active]), axis=1
        )
        initial_weights = selected * (full_mixture[:, active] + _EM_TOLERANCE)
        new_proportions, new_ll = _fit_proportions(
            active_likelihoods, lengths[active], initial_weights
        )
        accepted = new_ll - current_ll[active] > penalties[active]
        active = active[accepted]
        proportions[:, active], current_ll[active] = (
            new_proportions[:, accepted],
            new_ll[accepted],
        )
    return proportions / proportions.sum(axis=0), monolingual_ll + log_priors[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket log-probabilities, with log priors from corpus frequencies."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "LanguageModel":
        """Train on the full `text` of every row with a non-null `lang`.

        Rows are not deduplicated, and other columns are ignored. A language whose texts contain no
        words is excluded from the model.
        """
        labelled = documents.select(
            F.make_valid_utf8("text").alias("text"), "lang"
        ).dropna()
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        counts = map_partitions(
            labelled, _count_ngrams, "lang string, bucket int, n long"
        )
        counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
        languages = sorted(counts["lang"].unique().to_pylist())
        count_matrix = np.zeros((len(languages), 1 << _BUCKET_BITS))
        lang_indices = pc.index_in(
            counts["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        count_matrix[lang_indices, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
        totals = count_matrix.sum(axis=1)
        smoothed = (1 - _SMOOTHING) * count_matrix / totals[
            :, None
        ] + _SMOOTHING / count_matrix.shape[1]
        return cls(
            languages,
            np.log(smoothed).astype(np.float32),
            np.log(totals / totals.sum()),
        )

    def _evidence(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood per language, relative to its most likely language."""
        total = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        for buckets, bounds in _hash_ngrams(vocabulary):
            for row, log_probabilities in zip(total, self.log_probabilities):
                row += np.add.reduceat(log_probabilities.take(buckets), bounds[:-1])
        # All n-gram orders cover the same bytes, so average them rather than summing.
        return np.maximum(
            (total - total.max(axis=0)) / len(_NGRAM_ORDERS), -_MAX_EVIDENCE
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scorable = np.flatnonzero(
            has_letters.to_numpy(zero_copy_only=False) & bool(self.languages)
        )
        predicted = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        weights = np.zeros((len(texts), len(self.languages)))
        if len(scorable):
            words = _tokenize_words(texts.take(scorable))
            evidence = self._evidence(words.vocabulary).take(words.codes, axis=1)
            proportions, logits = _select_languages(
                evidence, np.diff(words.bounds), self.log_priors
            )
            predicted[scorable], weights[scorable] = (
                proportions.argmax(axis=0),
                proportions.T,
            )
            predicted_logit = logits[predicted[scorable], np.arange(len(scorable))]
            unselected_logit = np.logaddexp.reduce(
                np.where(proportions > 0, -np.inf, logits), axis=0
            )
            scores[scorable] = proportions.max(axis=0) * np.exp(
                predicted_logit - np.logaddexp(predicted_logit, unselected_logit)
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        doc_indices, lang_indices = np.nonzero(weights)
        bounds = lengths_to_bounds(np.count_nonzero(weights, axis=1))
        mixtures = pa.MapArray.from_arrays(
            bounds, labels.take(lang_indices), weights[doc_indices, lang_indices]
        )
        return pa.StructArray.from_arrays(
            [labels.take(predicted), scores, mixtures], list(_PREDICTION_FIELDS)
        )

    def _prediction(self, spark: SparkSession) -> Column:
        """Return a struct column with the prediction for each row's `text`."""
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)
        slice_bytes = min(
            SLICE_BYTES, _MAX_LIKELIHOODS_PER_BATCH // (len(self.languages) + 1)
        )

        @F.arrow_udf(
            ", ".join(f"{name} {dtype}" for name, dtype in _PREDICTION_FIELDS.items())
        )
        def identify_language(texts: pa.Array) -> pa.Array:
            chunks = slice_by_weight(
                pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
            )
            predictions = [
                broadcast_model.value._identify(texts[chunk]) for chunk in chunks
            ]
            release_memory()
            return pa.concat_arrays(predictions)

        return identify_language(F.make_valid_utf8("text"))

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, primary language `lang_pred`, `score` and `proportions`.

        `proportions` maps each selected language to its share of the words. The score is the
        primary language's share times its posterior probability against the unselected languages.
        Ties go to the language that sorts first. A text that is null or has no letters gets `und`
        with score 0 and empty proportions, as does every text if the model has no languages.
        Predictions depend only on `text`, and each row is scored independently.
        """
        prediction = self._prediction(documents.sparkSession).alias("prediction")
        return documents.select("doc_id", prediction).select("doc_id", "prediction.*")


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter `documents` by predicted language without a shuffle, preserving all columns.

    Drops rows that score below `min_score` or whose primary language is not in `languages`, which
    defaults to all of the model's languages.
    """
    prediction = model._prediction(documents.sparkSession)
    is_allowed = prediction.lang_pred.isin(
        list(model.languages if languages is None else languages)
    )
    return documents.filter(is_allowed & (prediction.score >= min_score))
