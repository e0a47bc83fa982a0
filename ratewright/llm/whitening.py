"""PCA whitening: center embeddings, project them onto their principal components and scale to unit variance.

The first pass computes the mean and the second sums the outer products of the centered vectors, which avoids
precision loss when the mean is far from zero. Each task emits one partial sum, and these are merged element-wise.
Only the covariance, whose size is independent of the row count, is collected to the driver, where `feast`
computes its eigenvectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from ratewright.llm.columns import with_python_column
from ratewright.llm.feast import leading_eigenpairs
from ratewright.llm.words import lengths_to_offsets, to_list_array
from ratewright.sizing import create_local_df
from ratewright.storage.versions import VersionedDirectory

DEFAULT_N_COMPONENTS = 8

_PARTIAL_SUMS_SCHEMA = "size bigint, sums array<double>"
_MODEL_SCHEMA = "n bigint, totals array<double>, total_variance double, variances array<double>, components array<double>"


class Moments(NamedTuple):
    """The count, per-dimension sums and population covariance of a set of vectors."""

    n: int
    totals: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A model fitted by `fit_whitening` on `n` vectors. Column k of `components` has variance `variances[k]`."""

    n: int
    totals: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(
        self, df: DataFrame, input_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add the whitened vector as `output_col`, replacing any existing column of that name. Does not shuffle.

        The output is null for invalid vectors (see `fit_whitening`). Duplicate rows and other columns are preserved.
        """
        mean = self.totals / max(self.n, 1)
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
            offsets = pa.array(
                lengths_to_offsets(is_valid * projection.shape[1]), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets,
                ((matrix - mean) @ projection).ravel(),
                mask=pa.array(~is_valid),
            )

        return with_python_column(df, output_col, whiten, col(input_col))

    def identity_error(
        self, whitened_df: DataFrame, output_col: str = "whitened"
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        On the training data this is only rounding error. On new data it measures drift.
        """
        n_components = len(self.variances)
        moments = compute_moments(whitened_df, output_col, np.zeros(n_components))
        return float(np.abs(moments.covariance - np.eye(n_components)).max(initial=0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model, replacing any at `path`, so that new vectors can be projected into the same space."""
        row = (
            self.n,
            self.totals,
            self.total_variance,
            self.variances,
            self.components.ravel(),
        )
        with VersionedDirectory(spark, path).publish() as version_dir:
            create_local_df(spark, [row], _MODEL_SCHEMA).write.parquet(
                f"{version_dir}/fit"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the latest complete model version from `path`."""
        row = (
            spark.read.schema(_MODEL_SCHEMA)
            .parquet(f"{VersionedDirectory(spark, path).current()}/fit")
            .first()
        )
        components = np.reshape(row.components, (len(row.totals), len(row.variances)))
        return cls(
            row.n,
            np.array(row.totals),
            row.total_variance,
            np.array(row.variances),
            components,
        )


def fit_whitening(
    df: DataFrame,
    input_col: str = "embedding",
    n_components: int = DEFAULT_N_COMPONENTS,
) -> Whitening:
    """Fit a whitening model on the valid vectors of an array column, in two scans.

    A vector is invalid if it is null, has a null or non-finite element, or does not have the most common length
    (ties go to the longer). Duplicates are counted and other columns are ignored.

    Zero-variance directions are dropped, so empty input or a single vector yields no components. Components with
    equal variance form an arbitrary orthonormal basis of their eigenspace. Signs are normalized so that each
    component's largest-magnitude element is positive. Any dimension d is supported, provided a few d x d matrices
    fit in memory.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    n, totals, covariance = compute_moments(df, input_col, _compute_mean(df, input_col))
    variances, components = leading_eigenpairs(covariance, n_components)
    signs = [
        np.sign(component[np.abs(component).argmax()]) for component in components.T
    ]
    return Whitening(
        n, totals, float(np.trace(covariance)), variances, components * signs
    )


def compute_moments(df: DataFrame, input_col: str, center: np.ndarray) -> Moments:
    """Compute the moments of the finite vectors with the same length as `center`, which should be near their mean."""
    dim = len(center)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(dim)
        gram_matrix = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            matrix = _filter_valid_vectors(batch[0], dim)[1]
            # Prepend a column of ones so the Gram matrix also holds the count and the centered sums.
            centered = np.column_stack([np.ones(len(matrix)), matrix - center])
            totals += matrix.sum(axis=0)
            gram_matrix += centered.T @ centered
        if gram_matrix[0, 0]:
            yield _to_partial_sums_batch(
                dim, np.concatenate([totals, gram_matrix[np.triu_indices(dim + 1)]])
            )

    sums = _merge_partial_sums(
        df.select(input_col).mapInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
    ).get(dim)
    if sums is None:
        return Moments(0, np.zeros(dim), np.zeros((dim, dim)))
    n = int(sums[dim])
    means = np.zeros((dim + 1, dim + 1))
    means[np.triu_indices(dim + 1)] = sums[dim:] / n
    covariance = (means + np.triu(means, 1).T - np.outer(means[0], means[0]))[1:, 1:]
    # For identical vectors, any remaining variance is rounding error from the mean.
    is_constant = np.trace(covariance) <= np.finfo(float).eps ** 2 * (center @ center)
    return Moments(n, sums[:dim], np.zeros((dim, dim)) if is_constant else covariance)


def _compute_mean(df: DataFrame, input_col: str) -> np.ndarray:
    """Compute the mean of the finite vectors that have the most common length."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for dim in (
                pc.unique(pc.list_value_length(batch[0])).drop_null().to_pylist()
            ):
                matrix = _filter_valid_vectors(batch[0], dim)[1]
                sums[dim] = sums.get(dim, 0) + np.append(
                    len(matrix), matrix.sum(axis=0)
                )
        yield from (
            _to_partial_sums_batch(dim, values)
            for dim, values in sums.items()
            if values[0]
        )

    sums_by_dim = _merge_partial_sums(
        df.select(input_col).mapInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
    )
    sums = max(
        sums_by_dim.values(),
        key=lambda values: (values[0], len(values)),
        default=np.ones(1),
    )
    return sums[1:] / sums[0]


def _filter_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors of length `dim`, and a matrix with those vectors as rows."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dim
    flat_values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = flat_values.astype(float).reshape(is_valid.sum(), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return is_valid, matrix[is_finite]


def _to_partial_sums_batch(dim: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"size": [dim], "sums": to_list_array(np.array([0, len(sums)]), sums)}
    )


def _merge_partial_sums(partials_df: DataFrame) -> dict[int, np.ndarray]:
    """Add up the per-task `sums` for each `size`. Grouping by array position spreads the merge across tasks."""
    grouped = partials_df.select(
        "size", posexplode("sums").alias("cell", "value")
    ).groupBy("size", "cell")
    totals = grouped.agg(F.sum("value").alias("total")).toArrow().sort_by("cell")
    dims = totals["size"].to_numpy()
    values = totals["total"].to_numpy()
    return {int(dim): values[dims == dim] for dim in np.unique(dims)}
