"""Named queries over a corpus. Each applies one operator to a whole table and returns a summary per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from hazeline.llm import (
    corpus,
    decontamination,
    html_text,
    jaccard,
    language,
    licenses,
    packing,
    substrings,
)
from hazeline.llm.corpus import read_corpus_table
from hazeline.llm.token_shards import read_token_shards, write_token_shards
from hazeline.llm.tokenization import Vocabulary, vocabulary_path
from hazeline.llm.url_filters import (
    ALLOW,
    BLOCK,
    LOW_QUALITY_RULES,
    UrlRule,
    filter_urls,
)
from hazeline.session import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_END_ID = 1
SHARD_END_ID = 0

SITE_RULES = (
    UrlRule.site(ALLOW, "org", "/"),
    UrlRule.site(BLOCK, "example.org", "/es/"),
    UrlRule.site(BLOCK, "example.org", "/en/1"),
    UrlRule.site(ALLOW, "com", "/fr/"),
    UrlRule.site(BLOCK, "com", "/de/"),
)

# The license phrases whose exact matches are counted.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose sets of four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% `held_out` split."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's sequence assignment. A chunk fills its sequence, so `offset` is always 0."""
    vocabulary = Vocabulary.load(
        spark, vocabulary_path(VOCABULARY_FILE), SEQUENCE_END_ID
    )
    chunks = packing.pack_sequences(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    with_checksums = chunks.withColumns(
        {"ids_crc32": crc32("ids"), "offset": lit(0).cast("long")}
    )
    return with_checksums.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and summarize their contents."""
    vocabulary = Vocabulary.load(spark, vocabulary_path(VOCABULARY_FILE), SHARD_END_ID)
    folder = create_scratch_folder(spark, "token-shards")
    write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, folder
    )
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words; return per-document word counts and a checksum of the rest."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_text = array_join(
        corpus.extract_words(
            corpus.text_or_empty("text"), corpus.NON_WHITESPACE_PATTERN
        ),
        " ",
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict from the site rules, falling back to low-quality URL patterns."""
    verdicts = filter_urls(
        read_corpus_table(spark, data_dir, "pages"), [*SITE_RULES, *LOW_QUALITY_RULES]
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's exact matches of the base phrases and the labels of all exact or fuzzy matches."""
    scanned = licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_matches = F.filter(
        "notices",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        array_join(licenses.distinct_labels(base_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
