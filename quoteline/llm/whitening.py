"""Whitening embeddings with an exact covariance.

Entries become fixed-point integers. Each dimension's distance from its least
value is split into bit planes, one bit a row, packed into 64-bit words; the
cross-product of two dimensions is the weighted number of bits that their
planes share. So the covariance is a sum of integers: it is exact, and the
same however the rows are dealt out. Tasks send back one number for each pair
of dimensions, and only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32

LARGEST = 2**44  # entries beyond this fixed-point value count as this value
_ROWS = 1 << 15
_SAFE = 2**62


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has finite entries only and the usual length (the most frequent, of these the greatest)."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)
    usual = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(vector) == (usual["size"] if usual else 0))


def fixed_point(column: pa.Array, scale: int = SCALE, shift: int = SHIFT) -> np.ndarray:
    """One row of integers for each vector: ``floor(scale * entry) + shift``."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.clip(np.floor(entries * scale), -LARGEST, LARGEST).astype(np.int64) + shift
    return values.reshape(len(column), -1)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column sums of ``x`` and the sums of the products of any two columns, as Python integers."""
    rows, dims = x.shape
    least = x.min(0)
    above = (x - least).astype(np.uint64)
    bits = max(1, int(above.max()).bit_length())
    planes = np.zeros((dims * bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        planes[bit::bits, :-(-rows // 8)] = np.packbits((above >> np.uint64(bit)).astype(np.uint8) & 1, axis=0).T
    planes = planes.view(np.uint64)
    weight = np.array([1 << bit for bit in range(bits)], object)
    products = np.zeros((dims, dims), object)
    for at in range(dims * bits):
        dim, bit = divmod(at, bits)
        shared = np.bitwise_count(planes[at] & planes[dim * bits:]).sum(1, dtype=np.int64)
        products[dim, dim:] += shared.reshape(-1, bits).astype(object) @ weight * (1 << bit)
    products = np.triu(products) + np.triu(products, 1).T
    low, sums = least.astype(object), above.astype(object).sum(0) if rows * 2**bits > _SAFE else above.sum(0).astype(object)
    return sums + rows * low, products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


@dataclass
class Whitening:
    """Rows seen, sums of their fixed-point entries, unit eigenvectors (columns) and eigenvalues, and each one's share of the variance."""

    rows: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    scale: int = SCALE
    shift: int = SHIFT

    def centred(self, column: pa.Array) -> np.ndarray:
        """``rows * x - sums`` for each vector, exactly."""
        x = fixed_point(column, self.scale, self.shift)
        if self.rows * 4 * max(LARGEST if not x.size else int(np.abs(x).max()), 1) < _SAFE and max(map(abs, self.sums)) < _SAFE:
            return x * self.rows - np.array(self.sums, np.int64)
        return x.astype(object) * self.rows - np.array(self.sums, object)

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.rows).astype(np.float64) @ self.vectors / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE, shift: int = SHIFT) -> Whitening:
    """Eigenvectors of the covariance of all rows of ``vectors``; they need finite entries and one length (see ``usable``).

    Repeated rows count as often as they occur. Directions without variance
    are left out, so one row, or equal rows only, give no component.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, first, second = 0, 0, 0
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                x = fixed_point(batch.column(0).slice(at, _ROWS), scale, shift)
                one, two = cross_products(x)
                count, first, second = count + len(x), first + one, second + two
        if count:
            dims = len(first)
            i, j = np.triu_indices(dims)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([[-1], np.full(dims, -1), i]), pa.int32()), pa.array(np.concatenate([[-1], np.arange(dims), j]), pa.int32()),
                 pa.array([str(v) for v in (count, *first, *second[i, j])])], ["i", "j", "total"])

    parts = vectors.select(vector).mapInArrow(sums, "i int, j int, total string")
    found = {(r["i"], r["j"]): int(r["total"]) for r in parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    if not found:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), scale, shift)
    rows, dims = found[-1, -1], max(j for _, j in found) + 1
    first = [found[-1, j] for j in range(dims)]
    scatter = np.array([[rows * found[min(i, j), max(i, j)] - first[i] * first[j] for j in range(dims)] for i in range(dims)], object)
    values, axes = np.linalg.eigh((scatter / rows**2).astype(np.float64))
    values, axes = values[::-1], axes[:, ::-1]
    some = values > max(values[0], 0) * dims * np.finfo(float).eps
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(dims)])
    return Whitening(rows, first, axes[:, some], values[some], values[some] / max(values.sum(), np.finfo(float).tiny), scale, shift)


def whitened(vectors: DataFrame, model: Whitening, components: int = COMPONENTS, vector: str = "embedding") -> DataFrame:
    """``vectors`` with the columns ``whitened`` (one number for each component) and ``deviation``.

    ``deviation`` is the sum of the squares of ``rows * x - sums`` over the
    dimensions, exactly. Columns of these two names are replaced.
    """
    model = _first(model, components)

    @F.arrow_udf("struct<whitened: array<double>, deviation: string>")
    def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            centred = model.centred(column)
            short = centred.dtype != object and float(np.abs(centred).max(initial=0)) ** 2 * max(centred.shape[1], 1) < _SAFE
            squares = (centred if short else centred.astype(object)) ** 2
            out = model.project(centred)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))
            yield pa.StructArray.from_arrays([lists, pa.array([str(v) for v in squares.sum(1)], pa.string())], ["whitened", "deviation"])

    found = vectors.drop("whitened", "deviation").withColumn("whitened", project(vector))
    return found.withColumns({"deviation": F.col("whitened.deviation").cast("decimal(38,0)"), "whitened": F.col("whitened.whitened")})


def identity_error(vectors: DataFrame, model: Whitening, components: int = COMPONENTS, vector: str = "embedding") -> float:
    """The largest absolute entry of the covariance of the whitened rows, minus the identity; 0 without components."""
    model = _first(model, components)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.values), len(model.values)))
        for batch in batches:
            out = model.project(model.centred(batch.column(0)))
            total += out.T @ out
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], ["i", "j", "total"])

    parts = vectors.select(vector).mapInArrow(products, "i int, j int, total double")
    error = F.abs(F.sum("total") / model.rows - (F.col("i") == F.col("j")).cast("int"))
    return parts.groupBy("i", "j").agg(error.alias("error")).agg(F.max("error")).first()[0] or 0.0


def _first(model: Whitening, components: int) -> Whitening:
    return Whitening(model.rows, model.sums, model.vectors[:, :components], model.values[:components], model.explained[:components], model.scale, model.shift)
