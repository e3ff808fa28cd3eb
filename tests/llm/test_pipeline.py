"""Tests for the five-stage corpus pipeline, per stage and end to end."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from callmetrics.llm.vocabularies import WORD_TOKENIZER, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_random_words
from tests.support.compare import assert_same_rows

LANG_COLUMN_DDL = ", lang string"
RNG = random.Random(14)
ESSAY = generate_random_words(RNG, 200)
QUESTION = generate_random_words(RNG, 15)


@pytest.fixture
def folder(tmp_path) -> str:
    benchmark = pa.table({"item_id": [1], "text": [" ".join(QUESTION)]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_exact_dedup_keeps_each_text_once_with_duplicate_ids(spread, folder):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (5, "e"),
        (6, "e"),
    ]
    rows += [(6, "f"), (7, None), (7, ""), (8, "G"), (None, "h"), *[(8, "g")] * 50]
    deduplicated_df = corpus_pipeline.drop_exact_copies(
        spread, make_documents(spread, rows), folder
    )
    expected = [
        (1, "b"),
        (2, "a"),
        (3, "c"),
        (4, "d"),
        (6, "e"),
        (6, "f"),
        (7, None),
        (8, "G"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, folder, name, stage):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [*rows[:4], (None, None, None), (99, " ".join(ESSAY), "ap")]
    doc_ids = {
        row.doc_id
        for row in stage(
            spark, make_documents(spark, rows, LANG_COLUMN_DDL), folder
        ).collect()
    }
    assert 99 in doc_ids and None not in doc_ids


def test_pipeline_packs_exactly_the_tokens_of_clean_documents(spark, folder):
    clean_docs = {2: ESSAY, 5: generate_random_words(RNG, 1500), 6: QUESTION[:9]}
    rejected_docs = {0: [], 1: ESSAY, 3: ESSAY[2:], 4: QUESTION[3:], 7: ["12345"]}
    rows = [
        (doc_id, " ".join(words), "ap")
        for doc_id, words in (clean_docs | rejected_docs).items()
    ]
    make_documents(spark, rows, LANG_COLUMN_DDL).write.parquet(
        f"{folder}/documents.parquet"
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, words in clean_docs.items():
        token_ids = np.array(
            [*tokenizer.encode(" ".join(words), add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    plan = corpus_pipeline.run(spark, folder).toPandas()
    pieces = plan[["doc_id", "piece", "start", "length", "ids_crc32"]]
    assert_same_rows(pieces.itertuples(index=False), expected)
    assert plan["sequence_id"].nunique() == -(-plan["length"].sum() // 2048)


def test_empty_corpus_returns_empty_packing_plan(spark, folder):
    make_documents(spark, [], LANG_COLUMN_DDL).write.parquet(
        f"{folder}/documents.parquet"
    )
    plan = corpus_pipeline.run(spark, folder)
    assert plan.isEmpty() and {"doc_id", "sequence_id", "offset"} <= set(plan.columns)
