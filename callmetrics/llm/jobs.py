"""Jobs that run each operator on a dataset's full ``documents``, ``pages`` or ``embeddings`` table.

The results are compact reports for auditing a corpus: large outputs, such as token ids or cleaned
text, are replaced by checksums. Call the operators directly to get the full outputs.
"""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    transform,
)

from callmetrics.llm.decontamination import find_benchmark_passages
from callmetrics.llm.digest_index import DigestIndex
from callmetrics.llm.infilling import fill_in_middle, restore_text
from callmetrics.llm.jaccard_join import find_similarity_clusters
from callmetrics.llm.language import identify_languages, fit_language_model
from callmetrics.llm.packing import pack_pieces
from callmetrics.llm.pii import find_pii_spans
from callmetrics.llm.pii_labelers import FINDERS
from callmetrics.llm.repeats import remove_repeated_substrings
from callmetrics.llm.secret_scan import SECRET_FORMATS, find_secrets
from callmetrics.llm.token_counting import count_tokens
from callmetrics.llm.tokenizing import tokenize_into_pieces
from callmetrics.llm.toxicity import fit_severity_model, score_severity
from callmetrics.llm.vocabularies import (
    BYTE_TOKENIZER,
    MULTILINGUAL_PIECES,
    WORD_TOKENIZER,
    read_pieces,
    tokenizer_path,
)
from callmetrics.llm.web_archive import WebArchive, resolve_revisits
from callmetrics.llm.whitening import (
    exact_squared_deviation,
    fit_whitening,
    quantize_embedding,
    whiten,
)
from callmetrics.plans.facts import DEFAULT_LOAD_TIME
from callmetrics.sources.dataset import table_path
from callmetrics.sources.output import resolve_output_folder
from callmetrics.sources.scratch import materialize


def exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 2,
    files_per_bucket: int = 4,
) -> DataFrame:
    """Flag exact duplicates within the input or against the digest index in the output folder.

    The index is compacted first if earlier runs left more than ``files_per_bucket`` files per
    bucket.
    """
    index = DigestIndex(
        spark, f"{resolve_output_folder(spark, data_dir, output_dir)}/digest_index"
    )
    index.compact(files_per_bucket)
    dedup_results = index.admit(read_table(spark, data_dir), instalments)
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    vocabulary = read_pieces(tokenizer_path(MULTILINGUAL_PIECES, tokenizer_dir))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the tokens of all documents into as few training sequences as possible."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return build_packing_plan(read_table(spark, data_dir), tokenizer, capacity)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passwords, access keys and high-entropy strings in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir)), [fmt.kind for fmt in SECRET_FORMATS]
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 4,
    threshold: Fraction = Fraction(85, 100),
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return find_similarity_clusters(
        read_table(spark, data_dir), shingle_words, threshold
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity from 0 to 3 with a model trained on the labelled documents.

    The labels are binary, so a flagged document is treated as mild with up to three distinct
    marker words, strong with up to seven and severe with more.
    """
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    scores = score_severity(docs, fit_severity_model(docs, labels, marker_steps=(4, 8)))
    return scores.withColumn("toxic", col("grade") > 0)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Measure each document's overlap with the benchmark items to detect contamination."""
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(
        read_table(spark, data_dir), benchmark_items, window
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII (addresses, numbers and person names) in each document."""
    high_confidence_kinds = [finder.kind for finder in FINDERS if finder.certain]
    return _build_span_report(
        find_pii_spans(read_table(spark, data_dir)), high_confidence_kinds
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 100
) -> DataFrame:
    """Report the bytes removed per document by deduplicating long substrings, keeping the first."""
    return remove_repeated_substrings(read_table(spark, data_dir), window).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = DEFAULT_LOAD_TIME,
    revisit_from_bytes: int = 0,
) -> DataFrame:
    """Write all pages to WARC bundles, deduplicating payloads, and report the records read back."""
    archive = WebArchive(
        spark, f"{resolve_output_folder(spark, data_dir, output_dir)}/web_archive"
    )
    archive.write(read_table(spark, data_dir, "pages"), captured_at, revisit_from_bytes)
    with_sizes = archive.records().withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    records = materialize(with_sizes.drop("payload", "url", "date"))
    return resolve_revisits(records, "payload_bytes", "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = 16,
    scale: int = 64,
    offset: int = 1_000_000,
) -> DataFrame:
    """Quantize each embedding to integers, then whiten it along the top principal components."""
    embeddings = read_table(spark, data_dir, "embeddings")
    # Materialize so that Spark does not quantize each vector again for every filter predicate.
    quantized = materialize(
        embeddings.select(
            "vec_id", quantize_embedding(scale, offset).alias("embedding")
        )
    )
    model = fit_whitening(quantized, components)
    return (
        whiten(quantized, model, deviation=exact_squared_deviation(model))
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def infilling_examples(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Apply the fill-in-the-middle transform to most documents and report round-trip checksums."""
    return fill_in_middle(read_table(spark, data_dir), seed).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


JOBS = (
    exact_duplicates,
    near_duplicates,
    repeated_passages,
    benchmark_overlap,
    document_languages,
    toxicity_grades,
    personal_data,
    leaked_secrets,
    token_counts,
    packed_sequences,
    infilling_examples,
    archived_pages,
    whitened_embeddings,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def build_packing_plan(
    docs: DataFrame, tokenizer_file: str, capacity: int
) -> DataFrame:
    """Return each piece's packed position, with its token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(docs, tokenizer_file, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a checksum of the rule-based spans, plus all spans as a single string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
