"""Helpers for building small corpora with edge-case rows. All texts are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "two words",
    "TWO\n\nwords ",
    "École ÉCOLE école straße İstanbul ΟΔΟΣ",
    "日本語のテキスト 🙂🙂 é a b c\x85d\x1fe\x00f",
    "12345 !!! ...",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor block component_id digest end grade head ids item keep_id kept lang_pred length n_hit"
    " n_tokens node offset row score size spans start token turn words _route _turn"
).split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and conflicting columns."""
    docs = frame(spark, f"doc_id bigint, text string{extra_schema}", rows).repartition(
        3
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` replacements, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1)
        )
    return words


def get_sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(
    *columns: str, table: str = "documents", scale: str = "sf0.01"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_sample_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
