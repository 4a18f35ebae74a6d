"""Tests that each pipeline stage removes the content it targets and leaves clean documents unchanged."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from hazeline.llm.tokenization import TOKEN_DTYPE
from hazeline.session import materialize
from tests.llm import corpora
from tests.llm.corpora import documents, replace_random_words, random_words, token_ids
from tests.support import group_by_key

ORIGINAL = random_words("original", 300)
PASSAGE = random_words("passage", 60)
QUESTION = random_words("question", 15)
TEXTS = {
    1: " ".join(ORIGINAL),
    2: " ".join(ORIGINAL),
    3: replace_random_words(ORIGINAL, 1, 3),
    4: " ".join(random_words(4, 90) + PASSAGE),
    5: " ".join(PASSAGE + random_words(5, 90)),
    6: " ".join(random_words(6, 40) + QUESTION),
    7: "12345",
    8: None,
    9: "",
    10: "\n".join(random_words(10, 20_000)),
    11: " ".join(PASSAGE),
    None: " ".join(random_words("nameless", 30)),
}


def write_corpus(data_dir, rows):
    fields = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
    }
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id == 4 else "en",
            "n_chars": len(text or ""),
        }
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, pa.schema(fields)), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(QUESTION)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [*TEXTS.items(), (4, TEXTS[4])])
    docs = corpora.with_clashing_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = set(TEXTS)
    for (name, stage), dropped_ids in zip(
        filter_stages, [{7, 8, 9}, {2, 3}, {11}, {6}], strict=True
    ):
        input_docs, docs, remaining_ids = (
            docs,
            materialize(stage(spark, docs, data_dir), name),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == input_docs.dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    expected = {doc_id: TEXTS[doc_id] for doc_id in remaining_ids} | {
        5: " ".join(random_words(5, 90))
    }
    assert {row.doc_id: row.text for row in docs.collect()} == expected
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    sequences_by_doc = group_by_key(
        (row.doc_id, row.ids)
        for row in pack(spark, docs, data_dir).orderBy("start").collect()
    )
    tokens = {
        doc_id: np.frombuffer(b"".join(ids), TOKEN_DTYPE).tolist()
        for doc_id, ids in sequences_by_doc.items()
    }
    assert tokens == {doc_id: token_ids(text, 1) for doc_id, text in expected.items()}


def test_run_applies_all_stages(spark, tmp_path):
    sequences_df = corpus_pipeline.run(spark, write_corpus(tmp_path, TEXTS.items()))
    assert {row.doc_id for row in sequences_df.collect()} == {1, 4, 5, 10, None}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "é"), (2, "42"), (3, None)]).withColumn(
        "lang", lit(None).cast("string")
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]
