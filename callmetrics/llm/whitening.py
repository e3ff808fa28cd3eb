"""PCA whitening of embeddings: decorrelate the leading components and scale them to unit variance.

This keeps a few high-variance directions from dominating distances; see Su et al., "Whitening
Sentence Representations for Better Semantics and Faster Retrieval" (2021). Spark aggregates the
mean and then the scatter matrix over all distinct vectors. Only these aggregates, whose size
depends on the dimensionality alone, are collected to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    forall,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_add,
    when,
)
from pyspark.sql.types import IntegralType

from callmetrics.llm.spectrum import leading_eigenpairs
from callmetrics.llm.texts import Columns, to_list_array, map_batches
from callmetrics.sources.scratch import workspace

# Products of larger entries could overflow a double when summed over a table.
_MAX_ABS_ENTRY = 1e100


class WhiteningModel(NamedTuple):
    count: int  # number of distinct vectors used in the fit
    sums: list[int] | list[float]  # per dimension; exact for integer vectors
    variances: np.ndarray  # per component, in descending order
    components: np.ndarray  # one unit vector per column
    total_variance: float
    identity_error: (
        float  # max absolute deviation of the whitened covariance from the identity
    )

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]


def fit_whitening(embeddings: DataFrame, n_components: int = 16) -> WhiteningModel:
    """Fit and validate the top ``n_components`` principal components of the ``embedding`` column.

    Vectors are deduplicated, and covariances are computed on centred data and divided by the number
    of distinct vectors. Vectors that are null or empty, or contain an entry that is null,
    non-finite or above 1e100 in magnitude, are excluded. So are vectors whose length differs from
    the most common length among distinct vectors; ties go to the greatest length. Other columns
    are ignored.

    Zero-variance directions cannot be whitened and are dropped, so fewer than two distinct vectors
    yield no components. Components with equal variance are mutually orthogonal.
    """
    is_integral = isinstance(
        embeddings.schema["embedding"].dataType.elementType, IntegralType
    )
    entry = col("entry").cast("decimal(38,0)" if is_integral else "double")
    with workspace(embeddings.sparkSession) as scratch:
        distinct_vectors = scratch.store(
            _filter_valid_vectors(embeddings.select("embedding")).distinct()
        )
        length_counts = distinct_vectors.groupBy(
            size("embedding").alias("length")
        ).count()
        count, dim = length_counts.agg(F.max(struct("count", "length"))).first()[0] or (
            0,
            0,
        )
        vectors = distinct_vectors.filter(size("embedding") == dim)

        entries = vectors.select(posexplode("embedding").alias("place", "entry"))
        totals = sorted(entries.groupBy("place").agg(F.sum(entry)).collect())
        sums = [int(total) if is_integral else total for _, total in totals]
        mean = np.array([total / count for total in sums])
        covariance = _compute_scatter_matrix(vectors, mean) / max(count, 1)
        eigenpairs = leading_eigenpairs(covariance, n_components)
        model = WhiteningModel(count, sums, *eigenpairs, float(covariance.trace()), 0.0)

        whitened_cov = _compute_scatter_matrix(vectors, mean, model.projection) / max(
            count, 1
        )
        error = np.abs(whitened_cov - np.eye(len(whitened_cov))).max(initial=0)
    return model._replace(identity_error=float(error))


def whiten(
    embeddings: DataFrame, model: WhiteningModel, **extra_cols: Column
) -> DataFrame:
    """Return ``vec_id``, any ``extra_cols`` and ``whitened`` (one entry per component) per row.

    Rows whose vector would have been excluded from the fit are dropped. The rest are transformed
    independently, so null and duplicate ids are preserved and empty input yields empty output.
    """
    mean, projection = model.mean, model.projection
    valid_df = (
        _filter_valid_vectors(embeddings.select("vec_id", "embedding"))
        .filter(size("embedding") == len(mean))
        .withColumns(extra_cols)
    )
    passthrough_schema = valid_df.drop("embedding").schema

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            whitened = _centre_batch(batch, mean) @ projection
            offsets = np.arange(len(batch) + 1) * projection.shape[1]
            yield *(batch[name] for name in passthrough_schema.names), to_list_array(
                offsets, whitened.ravel()
            )

    return map_batches(
        valid_df,
        whiten_batches,
        f"{passthrough_schema.toNullable().toDDL()}, whitened array<double>",
    )


def quantize_embedding(scale: int, offset: int) -> Column:
    """Quantize ``embedding`` as ``floor(scale * entry) + offset``; overflowing entries are null."""

    def quantize_entry(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(offset)))

    return transform("embedding", quantize_entry)


def exact_squared_deviation(model: WhiteningModel) -> Column:
    """Return an integer ``embedding``'s squared distance from the mean, times the squared count.

    The result is computed exactly in integer arithmetic, and is null on 64-bit overflow.
    """
    # Subtract the mean's integer part first, so no intermediate value greatly exceeds the result.
    parts = [divmod(total, model.count) for total in model.sums]
    quotients, remainders = (
        f"array({', '.join(f'{part[n]}L' for part in parts)})" for n in (0, 1)
    )
    deviation = f"try_subtract(try_multiply(try_subtract(x, {quotients}[at]), {model.count}L), {remainders}[at])"
    deviations = f"transform(embedding, (x, at) -> {deviation})"
    return expr(
        f"aggregate({deviations}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    in_range = forall(
        "embedding", lambda entry: F.abs(entry.cast("double")) <= _MAX_ABS_ENTRY
    )
    return df.filter(in_range & (size("embedding") > 0))


def _centre_batch(batch: pa.RecordBatch, mean: np.ndarray) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().reshape(len(batch), len(mean)) - mean


def _compute_scatter_matrix(
    vectors: DataFrame, mean: np.ndarray, projection: np.ndarray | None = None
) -> np.ndarray:
    """Sum the outer products of the centred vectors, applying ``projection`` first if given."""
    dim = len(mean) if projection is None else projection.shape[1]

    def sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((dim, dim))
        for batch in batches:
            block = _centre_batch(batch, mean)
            block = block if projection is None else block @ projection
            total += block.T @ block
        rows, columns = np.nonzero(np.triu(total))
        yield rows, columns, total[rows, columns]

    scatter = np.zeros((dim, dim))
    if dim:
        partial_sums = map_batches(
            vectors, sum_outer_products, "row int, column int, product double"
        )
        totals = partial_sums.groupBy("row", "column").sum("product").toArrow()
        rows, columns, values = (column.to_numpy() for column in totals.columns)
        scatter[rows, columns] = scatter[columns, rows] = values
    return scatter
