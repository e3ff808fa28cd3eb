"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last are filters that return the passing documents with their columns unchanged. Rows with
a null ``doc_id`` cannot be tracked and are dropped by the first stage they reach. Near duplicates
and contaminated texts are dropped by id, along with any other row sharing that id. Every stage
returns an empty table for empty input. Texts are evaluated in full, without truncation.

Stages that run Python code first shrink the executor heaps to free the previous stage's memory.
"""

from pyspark.sql import DataFrame, SparkSession

from callmetrics.llm.decontamination import find_benchmark_passages
from callmetrics.llm.digest_index import DigestIndex, select_retained_rows
from callmetrics.llm.jaccard_join import find_similarity_clusters
from callmetrics.llm.jobs import build_packing_plan, read_table
from callmetrics.llm.language import filter_by_language_score, fit_language_model
from callmetrics.llm.memory import shrink_executor_heaps
from callmetrics.llm.vocabularies import (
    MULTILINGUAL_PIECES,
    WORD_TOKENIZER,
    read_pieces,
    tokenizer_path,
)
from callmetrics.sources.scratch import materialize, new_folder, workspace

MIN_LANGUAGE_SCORE = 0.5
SEQUENCE_TOKENS = 2048


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or whose top language score is below the threshold.

    The model is trained on the documents' own labels. If there are no labels, every text containing
    a letter is kept. Null and empty texts are always dropped.
    """
    shrink_executor_heaps(spark)
    model = fit_language_model(docs, read_pieces(tokenizer_path(MULTILINGUAL_PIECES)))
    return filter_by_language_score(
        docs.dropna(subset="doc_id"), model, MIN_LANGUAGE_SCORE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case, and keep one row with the largest id for each.

    Different texts sharing an id are handled separately, so each distinct text is kept exactly
    once. Null and empty texts count as equal, so only one of them is kept.
    """
    return select_retained_rows(docs, DigestIndex(spark, new_folder(spark)).admit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id in each cluster.

    Texts are linked when their five-word shingles have a Jaccard similarity of at least 0.8. Null
    and empty texts match nothing and are kept, as are duplicate rows of a retained id.
    """
    shrink_executor_heaps(spark)
    clusters_df = find_similarity_clusters(docs, shingle_words=5, threshold=0.8)
    return _drop_rejected_docs(docs, clusters_df.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts have no words and are kept, as are duplicate uncontaminated rows.
    """
    shrink_executor_heaps(spark)
    matches_df = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _drop_rejected_docs(docs, matches_df.filter("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of each document to a sequence and an offset within it.

    A null or empty text yields one piece containing only the end token.
    """
    shrink_executor_heaps(spark)
    return build_packing_plan(docs, tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))


def _drop_rejected_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose id is null or appears in ``rejected_df``.

    The ids are materialized first so Spark knows their size and can broadcast a small set instead
    of shuffling the texts.
    """
    rejected_ids_df = materialize(rejected_df.select("doc_id"))
    return docs.join(
        rejected_ids_df, docs["doc_id"] == rejected_ids_df["doc_id"], "left_anti"
    ).dropna(subset="doc_id")
