"""Corpus tables and the conventions shared by all operators.

A documents table has an integer `doc_id` column and a `text` column. Operators that add columns overwrite
existing columns of the same name and preserve all others. Spark doesn't validate UTF-8 and crawled text
can be malformed, so every operator reads invalid bytes as the replacement character U+FFFD.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
    xxhash64,
)

# Patterns for whitespace-delimited words, and for words without ASCII punctuation (apply after `lower_ascii`).
NON_WHITESPACE_PATTERN = r"[\x00-\x08\x0E-\x1F\x21-\x{10FFFF}]+"
ALNUM_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

_MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table of a dataset."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_utf8(col_name: str) -> Column:
    """Return the named column as a string, with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string"))


def text_or_empty(col_name: str) -> Column:
    """Apply `sanitize_utf8` to the named column and replace nulls with the empty string."""
    return coalesce(sanitize_utf8(col_name), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str) -> Column:
    """Return all matches of `pattern`, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def document_key(docs: DataFrame) -> Column:
    """Build a non-null (`id`, `variant`) struct key that identifies and orders the documents in `docs`.

    Documents are ordered by id, nulls last. Different texts with the same id get different variants, in
    an arbitrary but deterministic order; rows with the same id and text share a key. Ids are checked for
    uniqueness first, because unique ids allow a constant variant of 0, which takes no space in a shuffle.
    """
    doc_id = col("doc_id").cast("long")
    sort_id = coalesce(doc_id, lit(_MAX_ID)).alias("id")
    has_unique_ids = docs.groupBy(sort_id).count().filter(col("count") > 1).isEmpty()
    variant = (
        lit(0).cast("long")
        if has_unique_ids
        else xxhash64(doc_id, text_or_empty("text"))
    )
    return F.struct(sort_id, variant.alias("variant"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
