"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the documents output by the previous stage, and the dataset directory.
All stages except the last preserve the input columns. See the operators' docstrings for how nulls and
duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.llm import decontamination, jaccard, language, packing, substrings
from hazeline.llm.corpus import read_corpus_table
from hazeline.llm.queries import SEQUENCE_END_ID, VOCABULARY_FILE
from hazeline.llm.tokenization import Vocabulary, vocabulary_path
from hazeline.session import materialize, workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop documents that match no known language.

    If no document is labelled, only documents that contain no letters are dropped.
    """
    model = language.train_language_model(docs)
    return (
        language.filter_by_language(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate an earlier 20-word span, drop emptied documents, and recompute `n_chars`."""
    return substrings.drop_repeated_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the dataset's benchmark."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths up to 2048."""
    return packing.pack_sequences(
        docs, Vocabulary.load(spark, vocabulary_path(VOCABULARY_FILE), SEQUENCE_END_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with workspace(spark, "corpus") as write_staging:
        for _, stage in filter_stages:
            docs = write_staging(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
