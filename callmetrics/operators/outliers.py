"""Outlier scores based on the empirical tail probabilities of several signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, log

# Log-scale bins, each about 6% wider than the last. A 64-bit count needs at most 700 bins.
_BINS_PER_LOG_UNIT = 16


def _log_bin_sql(signal: str) -> str:
    return f"int(log1p({signal}) * {_BINS_PER_LOG_UNIT})"


def with_tail_scores(df: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Add ``score``, the sum of ``-ln P(X >= x)`` over the non-negative ``signals``.

    ``main_signal`` names the largest term, or is null if all terms are zero. The fitted tail scores
    form a lookup table of bounded size, so scoring needs no shuffle. ``df`` is read twice.
    """
    stack_args = ", ".join(f"'{signal}', {_log_bin_sql(signal)}" for signal in signals)
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("bin")))
    bin_scores = (
        df.selectExpr(f"stack({len(signals)}, {stack_args}) AS (signal, bin)")
        .groupBy("signal", "bin")
        .count()
        .select("signal", "bin", log(F.sum("count").over(signal_window) / tail_count))
        .collect()
    )

    def build_score_sql(signal: str) -> str:
        score_by_bin = {
            bin_index: score for name, bin_index, score in bin_scores if name == signal
        }
        literals = ", ".join(
            f"{score_by_bin.get(bin_index, 0)}D"
            for bin_index in range(max(score_by_bin, default=0) + 1)
        )
        return f"array({literals})[{_log_bin_sql(signal)}]"

    terms = {f"_{signal}": expr(build_score_sql(signal)) for signal in signals}
    when_clauses = " ".join(f"WHEN _{signal} THEN '{signal}'" for signal in signals)
    return df.withColumns(terms).selectExpr(
        *df.columns,
        f"{' + '.join(terms)} AS score",
        f"CASE greatest(0D, {', '.join(terms)}) WHEN 0D THEN NULL {when_clauses} END AS main_signal",
    )
