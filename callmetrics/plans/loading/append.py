"""Append insert batches to stored tables with exactly-once semantics.

A load has three steps, each of which is safe to retry after an interruption:

1. Validate the batches that have no receipt yet, and write every row with its verdict and new id to
   ``intake``. The outcome is final from here on, and rejected rows stay there with their reason.
2. Append the accepted rows to their tables.
3. Write one row per batch to ``receipts``.

A batch with a receipt is closed. A row that arrives for it afterwards is a duplicate if its
``seq_no`` is in ``intake``. Otherwise it is stored there as ``late`` and must be resubmitted in a
new batch.

Keys are looked up in ``key_index``, so a load reads only the table files added since the previous
load. Reads of ``intake`` and ``receipts`` are limited to the submitted ``seq_no`` and ``batch_id``
ranges. An output folder supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from callmetrics.functions.clock import timestamp_literal
from callmetrics.model import TABLES, Table
from callmetrics.model.tables import TIPS
from callmetrics.operators.frames import Result, run_concurrently, union_by_name
from callmetrics.operators.joins import (
    with_existence_flags,
    skew_safe_join,
    bloom_prefilter,
    filter_to_value_range,
)
from callmetrics.plans.facts import DEFAULT_LOAD_TIME
from callmetrics.plans.loading.batches import (
    ACCEPTED,
    BATCH_KEY_COLUMNS,
    inspect_rows,
    validate_batches,
    find_key_conflicts,
)
from callmetrics.plans.loading.key_index import KeyIndex
from callmetrics.plans.loading.submissions import (
    filter_inserts,
    parse_submissions,
    with_defaults,
)
from callmetrics.plans.reports.publish import refresh_views
from callmetrics.sources import Dataset
from callmetrics.sources.dataset import declared_schema
from callmetrics.sources.output import (
    append_to_table,
    copy_table_if_absent,
    resolve_output_folder,
    replace_table,
    retire,
)
from callmetrics.sources.parts import PART_COLUMN, AppendTable
from callmetrics.sources.scratch import materialize

LATE = "late"

_INTAKE_SCHEMA = (
    f"{declared_schema('inbound_rows')},"
    " verdict string, new_id bigint, load_time timestamp_ntz, destination string"
)
_RECEIPTS_SCHEMA = "batch_id bigint, target_table string, row_count bigint, verdict string, first_id bigint"


class BatchLoader:
    """Appends batches to tables in ``folder`` that start as copies of those in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = folder
        self.intake = AppendTable(spark, f"{folder}/intake", _INTAKE_SCHEMA)
        self.receipts = AppendTable(spark, f"{folder}/receipts", _RECEIPTS_SCHEMA)

    def tables(self) -> Dataset:
        """Return the dataset, including all rows appended so far."""
        return Dataset(self._spark, self._folder, self._data_dir)

    def inspect(
        self, submitted: DataFrame, targets: Sequence[Table], load_time: datetime
    ) -> tuple[DataFrame, DataFrame, KeyIndex]:
        """Return the results of ``inspect_rows`` and the key index, refreshed concurrently."""
        index = KeyIndex(self._spark, f"{self._folder}/key_index")
        steps = [
            partial(inspect_rows, submitted, targets, load_time),
            partial(index.refresh, self.tables(), targets),
        ]
        inspected, _ = run_concurrently(self._spark, lambda step: step(), steps)
        return *inspected, index

    def rejected(self) -> DataFrame:
        """Return every rejected row as submitted, with its batch's verdict or ``late``."""
        rejected_rows = self.intake.read().filter("destination = 'rejected'")
        return rejected_rows.drop("new_id", "destination")

    def start_over(self) -> None:
        """Reset all tables to those in ``data_dir``, and retire ``intake`` and ``receipts``."""
        for log_table in ("intake", "receipts"):
            retire(self._spark, f"{self._folder}/{log_table}")
        source = Dataset(self._spark, self._data_dir)
        run_concurrently(
            self._spark, lambda t: replace_table(source[t], self._folder, t), source
        )

    def load(
        self,
        submitted: DataFrame,
        targets: Sequence[Table],
        load_time: datetime,
        meanwhile: Callable[[], Result] = lambda: None,
    ) -> Result:
        """Resume any interrupted load, then apply the new batches.

        The ``meanwhile`` callback runs concurrently with validation and finishes before any new
        batch is appended, so it sees the tables as they were before. Its result is returned.
        """
        source = Dataset(self._spark, self._data_dir)
        run_concurrently(
            self._spark,
            lambda t: copy_table_if_absent(source[t.name], self._folder, t.name),
            targets,
        )
        previous_loads = self.intake.parts()
        if previous_loads != self.receipts.parts():
            self._apply(previous_loads[-1], resuming=True)
        late_rows = submitted.limit(0)
        if previous_loads:
            submitted, late_rows = self._unseen(submitted)

        load_number = max(previous_loads, default=-1) + 1

        def validate_and_stage() -> None:
            validated = validate_batches(
                *self.inspect(submitted, targets, load_time), targets
            )
            validated = union_by_name(
                validated, late_rows.withColumn("verdict", lit(LATE))
            ).withColumns(
                {
                    "load_time": timestamp_literal(load_time),
                    "destination": expr(
                        f"IF(verdict = '{ACCEPTED}', target_table, 'rejected')"
                    ),
                }
            )
            self.intake.write(validated, load_number, partition_by="destination")

        _, result = run_concurrently(
            self._spark, lambda step: step(), [validate_and_stage, meanwhile]
        )
        self._apply(load_number, resuming=False)
        refresh_views(self._spark, self._folder)
        return result

    def recorded(self, submitted: DataFrame) -> DataFrame:
        """Return each submitted ``seq_no`` already in ``intake``, plus a few false positives."""
        seq_nos = submitted.select("seq_no")
        in_range = filter_to_value_range(
            self.intake.read().select("seq_no"), seq_nos, "seq_no"
        )
        return bloom_prefilter(in_range, seq_nos)

    def _unseen(self, submitted: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows not yet in ``intake`` into those of new and of closed batches."""
        recorded = self.recorded(submitted)
        unseen = materialize(
            skew_safe_join(submitted, recorded, "seq_no", "left_anti").distinct()
        )
        receipts = filter_to_value_range(self.receipts.read(), unseen, "batch_id")
        flagged = with_existence_flags(
            unseen, closed=receipts.select(*BATCH_KEY_COLUMNS)
        )
        return flagged.filter("NOT closed").drop("closed"), flagged.filter(
            "closed"
        ).drop("closed")

    def _apply(self, number: int, *, resuming: bool) -> None:
        validated = self.intake.read([number])
        current_tables = self.tables()

        def append(destination: tuple[str, datetime]) -> None:
            name, load_time = destination
            table = TABLES[name]
            rows = _to_table_schema(
                validated.filter(f"destination = '{name}'"), table, load_time
            )
            if resuming:
                # Accepted keys did not exist before this load, so any match was appended by it.
                rows = rows.join(
                    current_tables[name], list(table.primary_key.columns), "left_anti"
                )
            append_to_table(rows.select(*table.columns), self._folder, name)

        # Safe to collect: at most one row per model table.
        destinations = validated.filter("destination != 'rejected'").select(
            "destination", "load_time"
        )
        run_concurrently(self._spark, append, destinations.distinct().collect())
        on_time_rows = validated.filter(f"verdict != '{LATE}'")
        receipts = on_time_rows.groupBy(*BATCH_KEY_COLUMNS, "verdict").agg(
            count("*").alias("row_count"), F.min("new_id").alias("first_id")
        )
        self.receipts.write(receipts, number)


def _to_table_schema(
    accepted: DataFrame, table: Table, load_time: datetime
) -> DataFrame:
    rows = with_defaults(parse_submissions(accepted, table), table, load_time)
    if table.assigned_id:
        rows = rows.withColumn(table.assigned_id, col("new_id"))
    return rows.select(*table.columns)


def bulk_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Apply the submitted insert batches to all tables, accepting or rejecting each as a whole.

    Writes the 13 tables, ``intake`` and ``receipts``, and returns every batch's receipt.
    """
    loader = BatchLoader(
        spark, data_dir, resolve_output_folder(spark, data_dir, output_dir)
    )
    submitted = filter_inserts(Dataset(spark, data_dir)["inbound_rows"])
    loader.load(submitted, list(TABLES.values()), load_time)
    return loader.receipts.read().drop(PART_COLUMN)


def append_tip_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append the valid batches to the ``tips`` table, and return the new tips as stored.

    Writes ``tips``, ``intake`` and ``receipts``.
    """
    loader = BatchLoader(
        spark, data_dir, resolve_output_folder(spark, data_dir, output_dir)
    )
    tips_filter = f"target_table = '{TIPS.name}'"
    submitted = filter_inserts(Dataset(spark, data_dir)["inbound_rows"])
    loader.load(submitted.filter(tips_filter), [TIPS], load_time)
    first_new_id = (
        loader.receipts.read().filter(tips_filter).agg(F.min("first_id")).first()[0]
    )
    return loader.tables()[TIPS.name].filter(col("id") >= lit(first_new_id))


def submitted_key_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report submitted rows that reference a missing parent or duplicate an existing key.

    Returns one row per insert and violated rule, with the normalized key as ``value``. Rows that
    fail row-level validation are not looked up, and nothing is appended. Given the output folder of
    earlier loads, it checks against the tables there, using their ``key_index``.
    """
    loader = BatchLoader(
        spark, data_dir, resolve_output_folder(spark, data_dir, output_dir)
    )
    submitted = filter_inserts(Dataset(spark, data_dir)["inbound_rows"])
    targets = list(TABLES.values())
    _, row_results, index = loader.inspect(submitted, targets, DEFAULT_LOAD_TIME)
    return find_key_conflicts(row_results, index).selectExpr(
        "seq_no",
        *BATCH_KEY_COLUMNS,
        "rule_name",
        "fault",
        "substr(key, instr(key, ':') + 1) AS value",
    )
