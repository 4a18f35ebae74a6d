"""Small synthetic corpora and reference implementations for testing the operators."""

import os
import random
import re
import string
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cache
from importlib import resources
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import collect_rows

Document = tuple[int | None, str | None]

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two\r\nthree",
    "a\xa0b c \x00 É é 😀 ",
    "日本語のテキスト",
    "42",
    "x " * 45,
]

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = """key _key _fields _rank _dropped _cut _prediction id variant start count words window shingle
position digest node label hash score n_words length ids part host path labels a.b""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: object, n_words: int) -> list[str]:
    """Generate seeded random words; different seeds are unlikely to share a word sequence."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(50_000)}" for _ in range(n_words)]


def replace_random_words(words: Sequence[str], seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words and return the space-joined text."""
    positions = set(random.Random(str(seed)).sample(range(len(words)), n_edits))
    return " ".join(
        f"e{seed}x{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Document],
    names: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Create a DataFrame with three partitions from (id, text) rows."""
    rows = list(rows)
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    return spark.createDataFrame(pa.table(columns, list(names))).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CLASHING_NAMES`."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("mine")))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the set of word shingles in a text."""
    words = split_on_whitespace((text or "").translate(_LOWER))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_clusters(
    rows: Sequence[Document], width: int, threshold: str
) -> list[tuple]:
    """Return each row's ID, shingle count and the smallest ID in its connected component."""
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    labels, min_similarity = {doc_id: doc_id for doc_id, _ in rows}, Fraction(threshold)
    for (a, set_a), (b, set_b) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        if labels[a] != labels[b] and len(set_a & set_b) >= min_similarity * len(
            set_a | set_b
        ):
            merged = {labels[a], labels[b]}
            labels = {
                doc_id: min(merged) if label in merged else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, eos_id: int, path: str = VOCABULARY) -> list[int]:
    """Encode the full text with the `tokenizers` library and append the EOS token ID."""
    return [*_tokenizer(path).encode(text or "", add_special_tokens=False).ids, eos_id]


def sql_rows(data_dir: str, query_name: str) -> list[tuple]:
    """Run a packaged SQL query on a dataset with DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        statement = (
            resources.files("hazeline.llm") / "sql" / f"{query_name}.sql"
        ).read_text("utf-8")
        return collect_rows(connection.sql(statement).to_arrow_table())
