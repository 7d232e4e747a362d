"""Whitening of embedding vectors along the main axes of their covariance.

The covariance matrix is never built. Its eigenvectors come from
:func:`largest_eigenpairs`, which only asks for its products with a few
columns; each product is one pass over the stored, centred vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from matchlab.llm.corpus import read_corpus
from matchlab.llm.eigenpairs import largest_eigenpairs
from matchlab.session import cut_lineage

SCALE = 256
COMPONENTS = 4


@dataclass(frozen=True)
class Whitening:
    """Mean, axes and variances of the fitted vectors.

    ``axes`` has one unit eigenvector a column. ``identity_error`` is the
    largest absolute entry of the whitened vectors' covariance minus the
    identity. Axes without variance are left out.
    """

    rows: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def scaled_integers(vector: Column, scale: int) -> Column:
    """Every entry as floor(scale * entry); null for a null vector and for one with null, NaN or infinite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))))


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vectors`` with the integer vector ``x`` in place of ``embedding``, without the unusable rows.

    Unusable are null vectors, vectors with null or non-finite entries, empty
    ones, and those whose length isn't the one that most vectors have (the
    longer one on a tie).
    """
    scaled = vectors.withColumn("x", scaled_integers(F.col("embedding"), scale)).drop("embedding").where(F.size("x") > 0)
    sizes = scaled.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return scaled.where(F.size("x") == (sizes["size"] if sizes else 0))


def matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    """A batch of equally long integer vectors as a two-dimensional array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def stored_blocks(distinct: DataFrame) -> DataFrame:
    """The vectors packed into blocks of many rows, in the narrowest integer type, with their sums."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"), batch.num_rows)
                kind = next(k for k in ("<i2", "<i4", "<i8") if np.iinfo(k).min <= x.min() and x.max() <= np.iinfo(k).max)
                yield pa.record_batch([pa.array([kind]), pa.array([x.astype(kind).tobytes()], pa.binary()), pa.array([batch.num_rows]),
                                       pa.array([x.sum(axis=0).tolist()]), pa.array([int((x * x).sum())])], ["kind", "data", "n", "sums", "squares"])

    return cut_lineage(distinct.select("x").mapInArrow(pack, "kind string, data binary, n long, sums array<long>, squares long"))


def centred_product(blocks: DataFrame, mean: np.ndarray, rows: int) -> Callable[[np.ndarray], np.ndarray]:
    """The covariance's product with the columns of an array, as one job over the blocks.

    Each task returns one small matrix, and there are at most a few tasks a core.
    """
    blocks = blocks.select("kind", "data").coalesce(blocks.sparkSession.sparkContext.defaultParallelism * 4)

    def product(columns: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(columns)
            for batch in batches:
                for kind, data in zip(batch.column("kind"), batch.column("data")):
                    x = np.frombuffer(data.as_buffer(), kind.as_py()).reshape(-1, len(mean)) - mean
                    total += x.T @ (x @ columns)
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["part"])

        parts = [np.frombuffer(r.part).reshape(columns.shape) for r in blocks.mapInArrow(partial, "part binary").collect()]
        return np.sum(parts, axis=0) / rows

    return product


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every distinct vector ``x`` once; None if there is none.

    Copies of a vector meet as partial groups in their own tasks first, so a very
    common vector costs no more than others.
    """
    blocks = stored_blocks(vectors.select("x").distinct())
    totals = blocks.agg(F.sum("n").alias("n"), F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares")).first()
    if not totals.n:
        return None
    sums = [int(r.s) for r in blocks.select(F.posexplode("sums").alias("at", "s")).groupBy("at").agg(F.sum("s").alias("s")).orderBy("at").collect()]
    n = totals.n
    product = centred_product(blocks, np.array([s / n for s in sums]), n)
    total = (n * int(totals.squares) - sum(s * s for s in sums)) / n ** 2
    variances, axes = largest_eigenpairs(product, len(sums), components) if total else (np.zeros(0), np.zeros((len(sums), 0)))
    kept = variances > 1e-12 * total
    variances, axes = variances[kept], axes[:, kept]
    scaled = axes / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max() if len(variances) else 0.0
    return Whitening(n, tuple(sums), axes, variances, float(total), float(error))


def with_whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, one number an axis, and ``deviation`` in place of ``x``.

    ``deviation`` is the sum of (rows * x - sums) ** 2 over all dimensions, exact;
    it is null where it doesn't fit a long. Columns that already have these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    kept = [c for c in vectors.columns if c != "x"]
    schema = StructType([*vectors.select(kept).schema, *StructType().add("whitened", ArrayType(DoubleType())).add("deviation", "long")])
    mean, scaled = np.array([s / model.rows for s in model.sums]), model.axes / np.sqrt(model.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), batch.num_rows) if batch.num_rows else np.zeros((0, len(mean)), np.int64)
            size = (((x - mean) * float(model.rows)) ** 2).sum(axis=1)
            deviation = ((x * np.int64(model.rows) - np.array(model.sums, np.int64)) ** 2).sum(axis=1)
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())),
                                   pa.array(deviation, pa.int64(), mask=size > 9.2e18)], [*kept, "whitened", "deviation"])

    return vectors.mapInArrow(whiten, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per usable embedding and component, with the fit's size and quality.

    ``explained`` is the component's share of the total variance. If all vectors
    are equal, no component has variance and there are no rows.
    """
    vectors = usable_vectors(read_corpus(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    empty = Whitening(1, (0,), np.zeros((1, 0)), np.zeros(0), 1.0, 0.0)
    model = fit_whitening(vectors) or empty
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (with_whitened(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
