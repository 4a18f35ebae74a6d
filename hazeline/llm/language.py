"""Language identification by multinomial naive Bayes over hashed character n-grams.

Text is normalized to lower-case letters, with a single space between words. Training counts n-grams per
language over all labelled documents; prediction multiplies the sparse n-gram matrix of a batch by the
broadcast matrix of log probabilities. Neither truncates the text.

Scoring also includes a noise class with a uniform n-gram distribution, so a text in an unseen script, or
a run of random letters, gets a low score whichever language is nearest.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from hazeline.llm import batches
from hazeline.llm.corpus import unique_column_name, text_or_empty, with_struct_fields

UNDETERMINED = "und"

# Maximum number of float32 weights in the broadcast model, e.g. 256 languages with 2**17 buckets each.
MAX_MODEL_CELLS = 2**25

# Each byte of text needs about 50 bytes of working memory.
_SLICE_BYTES = 2**20
# An odd multiplier near 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class CharacterNgrams:
    """Feature extractor that hashes n-grams of 1 to `longest` characters into 2**`bits` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def buckets(self) -> int:
        """The number of features."""
        return 2**self.bits

    def of(self, code_points: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hash bucket of the n-gram at every position, as one array per n-gram length.

        N-grams that cross a text boundary get the sentinel value `buckets`. With `offsets` as row pointers,
        each array holds the column indices of a CSR matrix of ones.
        """
        hashes = np.zeros(len(code_points), np.uint32)
        for length in range(1, self.longest + 1):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(code_points, 1 - length)
            ) * _MULTIPLIER
            features = (hashes >> (32 - self.bits)).astype(np.intp)
            for offset_from_end in range(1, length):
                features[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])] = (
                    self.buckets
                )
            yield features


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: log priors and one row of log probabilities per language, padded with a final zero."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: CharacterNgrams

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most probable language of each text and its probability."""
        code_points, offsets, has_letter = _normalize_to_code_points(texts)
        best_index = np.full(len(texts), -1)
        probability = np.zeros(len(texts))
        if self.languages:
            log_likelihoods = np.zeros((len(self.languages), len(texts)))
            for features in self.ngrams.of(code_points, offsets):
                for total, weights in zip(
                    log_likelihoods, self.log_probabilities, strict=True
                ):
                    total += np.add.reduceat(
                        weights.take(features), offsets[:-1], dtype=np.float64
                    )
            counts = np.maximum(
                np.diff(offsets)[:, None] - np.arange(self.ngrams.longest), 0
            ).sum(axis=1)
            log_likelihoods = np.vstack(
                [log_likelihoods, -counts * np.log(self.ngrams.buckets)]
            )[:, has_letter]
            # Rescale, as each character was counted once per n-gram length. Noise uses the lowest language prior.
            scores = (
                np.append(self.log_priors, self.log_priors.min())[:, None]
                + log_likelihoods / self.ngrams.longest
            )
            best_index[has_letter] = scores[:-1].argmax(axis=0)
            probability[has_letter] = np.exp(
                scores[:-1].max(axis=0) - np.logaddexp.reduce(scores, axis=0)
            )
        predicted_labels = pa.array(
            np.array([*self.languages, UNDETERMINED], object)[best_index], pa.string()
        )
        return pa.StructArray.from_arrays(
            [predicted_labels, probability], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame, ngrams: CharacterNgrams = CharacterNgrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on all rows with a non-null `lang` and at least one letter in `text`.

    Rows are not deduplicated. If no rows qualify, the model has no languages. Raises `ValueError` if there
    are too many languages to fit within `MAX_MODEL_CELLS`.
    """
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty("text").alias("text")
    ).dropna()
    max_languages = MAX_MODEL_CELLS // ngrams.buckets
    labels = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(labels) > max_languages:
        raise ValueError(
            f"A model of 2**{ngrams.bits} buckets has room for {max_languages} languages; use fewer bits."
        )

    partial_counts = labelled.mapInArrow(
        lambda partition: _count_ngrams(partition, labels, ngrams), "cell long, n long"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(labels), ngrams.buckets + 1))
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    trained_indices = np.flatnonzero(counts[:, -1])
    doc_counts = counts[trained_indices, -1]
    smoothed = counts[trained_indices, :-1] + smoothing
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    # Give unseen n-grams the same weight in every language; smoothing alone would favour the rarest one.
    unseen = counts[:, :-1].sum(axis=0) == 0
    log_probabilities[:, unseen] = log_probabilities.min(initial=0)
    return LanguageModel(
        [labels[index] for index in trained_indices],
        np.log(doc_counts / doc_counts.sum()),
        np.pad(log_probabilities, ((0, 0), (0, 1))).astype(np.float32),
        ngrams,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most probable language of `text`, and `score`, its probability.

    Only the text is used for prediction. A text that is null or has no letters gets `und` and 0, as do all
    texts if the model has no languages. Ties go to the language that sorts first.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all in the model) with a score of at least `min_score`."""
    prediction_col = unique_column_name(docs, "prediction")
    allowed_languages = list(model.languages if languages is None else languages)
    is_accepted = col(prediction_col)["lang_pred"].isin(allowed_languages) & (
        col(prediction_col)["score"] >= min_score
    )
    return (
        docs.withColumn(prediction_col, _predict_language(docs, model))
        .filter(is_accepted)
        .drop(prediction_col)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    languages = model.languages
    log_priors = model.log_priors
    ngrams = model.ngrams
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(
            languages, log_priors, broadcast_weights.value, ngrams
        )
        return pa.concat_arrays(
            [
                local_model.predict(texts[rows])
                for rows in batches.iter_text_slices(texts, _SLICE_BYTES)
            ]
        )

    return arrow_udf(predict, "lang_pred string, score double")(text_or_empty("text"))


def _normalize_to_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points of the normalized, space-padded texts, their offsets, and a has-letter mask."""
    padded = [f" {text} " for text in texts.to_pylist()]
    starts = batches.lengths_to_offsets(np.fromiter(map(len, padded), np.int64))[:-1]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.intp)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    normalization_table = np.full(distinct_codes[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(distinct_codes[-1] + 1, bool)
    for code in distinct_codes.tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            normalization_table[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    normalized = normalization_table.take(codes)
    keep_mask = normalized != _SPACE
    keep_mask |= np.roll(keep_mask, 1)
    keep_mask[starts] = True
    offsets = batches.lengths_to_offsets(np.add.reduceat(keep_mask, starts))
    return (
        normalized[keep_mask],
        offsets,
        np.logical_or.reduceat(is_letter.take(codes), starts),
    )


def _count_ngrams(
    partition: Iterator[pa.RecordBatch], labels: Sequence[str], ngrams: CharacterNgrams
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts per cell of the language-by-bucket matrix, whose last column counts documents."""
    width = ngrams.buckets + 1
    counts = defaultdict(lambda: np.zeros(width, np.int64))
    for batch in partition:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in batches.iter_text_slices(texts, _SLICE_BYTES):
                code_points, offsets, has_letter = _normalize_to_code_points(
                    texts[rows]
                )
                for features in ngrams.of(code_points, offsets):
                    features[offsets[:-1][~has_letter]] = ngrams.buckets
                    counts[language][:-1] += np.bincount(features, minlength=width)[:-1]
                counts[language][-1] += has_letter.sum()
    for language, row in counts.items():
        nonzero_indices = np.flatnonzero(row)
        yield pa.record_batch(
            {
                "cell": labels.index(language) * width + nonzero_indices,
                "n": row[nonzero_indices],
            }
        )
