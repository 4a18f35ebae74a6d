"""Tests for training the language classifier on labelled data and predicting on unseen text."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hazeline.llm import queries
from hazeline.llm.corpus import read_corpus_table
from hazeline.llm.language import (
    CharacterNgrams,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import collect_rows

TRAINING_SAMPLES = [
    ("en", "The weather is nice, and the children play in the garden."),
    ("en", "We think that this is the right thing."),
    ("de", "Das Wetter ist schön, und die Kinder spielen im Garten."),
    ("ru", "Погода хорошая, и дети играют в саду."),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_SAMPLES, (None, "no label here"), ("xx", None), ("xx", "123")]
    return train_language_model(
        spark.createDataFrame(rows, "lang string, text string"),
        CharacterNgrams(bits=22),
    )


def reference_posteriors(text):
    def ngrams(text):
        normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        return [
            normalized[start : start + n]
            for n in range(1, 5)
            for start in range(len(normalized) - n + 1)
        ]

    priors = Counter(lang for lang, _ in TRAINING_SAMPLES)
    counts = {
        lang: Counter(
            g
            for label, sample in TRAINING_SAMPLES
            if label == lang
            for g in ngrams(sample)
        )
        for lang in priors
    }
    totals = {
        lang: ngram_counts.total() + 0.1 * 2**22
        for lang, ngram_counts in counts.items()
    }

    def probability(ngram, lang):
        in_vocabulary = any(ngram in ngram_counts for ngram_counts in counts.values())
        return (counts[lang][ngram] + 0.1) / (
            totals[lang] if in_vocabulary else max(totals.values())
        )

    weights = {
        lang: priors[lang]
        * math.prod(probability(g, lang) ** 0.25 for g in ngrams(text))
        for lang in priors
    }
    noise_weight = min(priors.values()) * 2 ** (-22 * len(ngrams(text)) / 4)
    return {
        lang: weight / (sum(weights.values()) + noise_weight)
        for lang, weight in weights.items()
    }


def test_scores_match_reference_naive_bayes_posteriors(spark, model):
    texts = ["THE thing", "die  Kinder!", "в саду", "garten 12 garden", "s", "日本"]
    predictions = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:3]] == ["en", "de", "ru"]
    for row in predictions:
        posteriors = reference_posteriors(row.text)
        assert row.score == pytest.approx(posteriors[row.lang_pred], abs=1e-4)
        assert posteriors[row.lang_pred] == max(posteriors.values())


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (3, " 42 + 7! "), (4, "😀́")]
    predictions = identify_languages(
        corpora.with_clashing_columns(documents(spark, rows)), model
    )
    assert (
        collect_rows(predictions.select("lang_pred", "score", "key"))
        == [("und", 0.0, "mine")] * 5
    )
    assert model.languages == ["de", "en", "ru"]


def test_long_text_is_not_truncated(spark, model):
    text = "the children play " * 20_000 + "die Kinder spielen " * 80_000
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_filter_keeps_requested_languages_and_preserves_schema(spark, model):
    docs = corpora.with_clashing_columns(
        documents(spark, [(1, "the thing"), (2, "die Kinder"), (3, "7"), (4, None)])
    )
    assert filter_by_language(docs, model).dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        1,
        2,
    ]
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["de"]).collect()
    ] == [2]


def test_handles_empty_prediction_and_training_input(spark, model):
    empty_docs = documents(spark, []).withColumn("lang", lit("en"))
    assert identify_languages(empty_docs, model).collect() == []
    assert (
        identify_languages(
            documents(spark, [(1, "text")]), train_language_model(empty_docs)
        )
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_model_too_large_to_broadcast(spark):
    docs = documents(spark, enumerate("abc")).withColumn("lang", col("text"))
    with pytest.raises(ValueError, match="room for 2 languages"):
        train_language_model(docs, CharacterNgrams(bits=24))


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    docs = read_corpus_table(spark, medium_data, "documents")
    labelled = queries.language_id(spark, medium_data).join(docs, "doc_id")
    held_out = labelled.filter(col("held_out") & col("text").rlike(r"\p{L}")).collect()
    assert len(held_out) > 100
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)


def test_filter_drops_unknown_scripts_and_noise_but_keeps_prose(spark, medium_data):
    docs = read_corpus_table(spark, medium_data, "documents")
    trained_model = train_language_model(docs)
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + " ", k=400))
    out_of_distribution = documents(
        spark, enumerate([TRAINING_SAMPLES[3][1], "日本語のテキストです。", noise])
    )
    assert filter_by_language(out_of_distribution, trained_model).collect() == []
    assert (
        filter_by_language(docs, trained_model).count()
        == docs.filter(col("text").rlike(r"\p{L}")).count()
    )
