"""Whitening of embeddings by an incremental eigendecomposition.

Each task keeps the spectrum of the vectors it has seen: their number, sums,
and the eigenvalues and eigenvectors of their centred scatter. A new centred
vector is a rank-one update: its eigenvalues are the roots of a secular
equation, between the old ones, and its eigenvectors follow from them.
Directions that the vector doesn't touch, and all but one of those with equal
eigenvalues, are deflated: they stay as they are. A block of vectors is first
reduced to as many vectors as there are dimensions, with the same scatter
(the triangle of its QR factors), so updates cost little per row.

Spectra of tasks are combined by the same updates, in groups of ``FAN_IN``
until one is left. One more pass over the data, the Rayleigh-Ritz step,
projects the exact covariance on the eigenvectors found and turns them to
double precision. A last pass measures the covariance of what came out.

Entries are first rounded down to steps of 1/256, and each distinct vector
counts once in the fit, so copies carry no weight. Vectors that are NULL,
or hold NULL, infinite or NaN entries, are left out; so are those of another
length than most distinct vectors have. A direction without variance gets
whitened values of 0. No vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.sources.output import write_once

STEPS = 256
BLOCK_ROWS = 4096
FAN_IN = 16
#: Share of the largest eigenvalue below which a difference is taken for rounding.
ROUNDING = 1e-15
#: Share of all variance below which a direction has none.
NO_VARIANCE = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[i] - root[j]`` for the roots of ``1 + sum(weights / (poles - x)) = 0``.

    Poles ascend and differ, weights are positive. Root j lies between pole j
    and the next; it is sought as a distance from the nearer of the two, by
    fitting a curve with these two poles, or else by halving the interval.
    """
    size = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + above) / 2
    low_half = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(0) >= 0
    nearest = np.minimum(np.arange(size) + ~low_half, size - 1)
    gaps = poles[:, None] - poles[nearest]
    low = np.where(low_half, poles, middle) - poles[nearest]
    high = np.where(low_half, middle, above) - poles[nearest]
    at, left = (low + high) / 2, np.tri(size, dtype=bool).T
    own, following = gaps.diagonal(), np.append(gaps.diagonal(-1), np.inf)
    for _ in range(100):
        away = gaps - at
        terms = weights[:, None] / away
        value, slopes = 1 + terms.sum(0), terms / away
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        before, behind = np.where(left, slopes, 0).sum(0), np.where(left, 0, slopes).sum(0)
        a, b = own - at, following - at
        with np.errstate(all="ignore"):
            constant = value - before * a - np.where(behind > 0, behind * b, 0)
            linear, last = (a + b) * value - a * b * (before + behind), a * b * value
            root = np.sqrt(np.maximum(linear**2 - 4 * last * constant, 0))
            step = np.where(linear <= 0, (linear - root) / (2 * constant), 2 * last / (linear + root))
            step[-1] = a[-1] + before[-1] * a[-1] ** 2 / constant[-1]
        new = at + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = (np.abs(new - at) <= 4e-16 * np.abs(new)) | (np.abs(value) <= 2e-16 * (1 + np.abs(terms).sum(0)))
        at = np.where(done, at, new)
        if done.all():
            break
    return gaps - at


def rank_one_update(values: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(new, new)``."""
    parts = vectors.T @ new
    small = ROUNDING * max(values[-1], float(new @ new))
    edges = np.flatnonzero(np.diff(values) > small) + 1
    if len(edges) + 1 < len(values):  # directions of equal eigenvalues: turn them so that one alone takes part
        vectors = vectors.copy()
        for first, end in zip([0, *edges], [*edges, len(values)]):
            length = np.linalg.norm(parts[first:end])
            if end - first > 1 and length:
                mirror = parts[first:end].copy()
                length = np.copysign(length, mirror[-1])
                mirror[-1] += length
                vectors[:, first:end] -= np.outer(vectors[:, first:end] @ mirror, 2 * mirror / (mirror @ mirror))
                parts[first:end] = 0
                parts[end - 1] = -length
    active = parts**2 > small * ROUNDING
    active &= np.append(np.diff(values) > 0, True)
    if not active.any():
        return values, vectors
    poles, weights = values[active], parts[active] ** 2
    away = secular_roots(poles, weights)
    # The weights that have exactly these roots: eigenvectors made from them are orthogonal.
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, 1)
    ratios = away / np.where(np.eye(len(poles), dtype=bool), -1, apart)
    exact = np.sqrt(np.abs(ratios.prod(1))) * np.where(parts[active] < 0, -1, 1)
    turn = exact[:, None] / away
    turn /= np.linalg.norm(turn, axis=0)
    values, vectors = values.copy(), vectors.copy()
    vectors[:, active] = vectors[:, active] @ turn
    values[active] = poles - away.diagonal()
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """``count`` vectors, their ``sums``, and the spectrum of their centred scatter."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions, np.int64), np.zeros(dimensions), np.eye(dimensions))

    def _grow(self, count: int, sums: np.ndarray, centred: np.ndarray) -> None:
        """Take in vectors with these sums, whose centred scatter is that of the rows of ``centred``."""
        if self.count:
            apart = sums / count - self.sums / self.count
            centred = np.vstack([centred, apart * np.sqrt(self.count * count / (self.count + count))])
        for row in centred:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.count, self.sums = self.count + count, self.sums + sums

    def add(self, block: np.ndarray) -> None:
        """Take in the rows of a block of whole numbers."""
        centred = block - block.mean(0)
        self._grow(len(block), block.sum(0), np.linalg.qr(centred, "r") if len(block) > block.shape[1] else centred)

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        self._grow(other.count, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


SPECTRUM = "part int, count bigint, sums array<bigint>, eigenvalues array<double>, eigenvectors array<double>"


def _row(part: int, found: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()), "count": pa.array([found.count], pa.int64()), "sums": pa.array([found.sums], pa.list_(pa.int64())),
        "eigenvalues": pa.array([found.values], pa.list_(pa.float64())), "eigenvectors": pa.array([found.vectors.ravel()], pa.list_(pa.float64()))})


def _spectrum(row: dict) -> Spectrum:
    size = len(row["sums"])
    return Spectrum(row["count"], np.array(row["sums"]), np.array(row["eigenvalues"]), np.array(row["eigenvectors"]).reshape(size, size))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    """Full blocks of vectors, however few rows a batch has."""
    held = []
    for batch in batches:
        held.append(_matrix(batch.column(0), dimensions))
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield np.concatenate(held)
            held = []
    if sum(map(len, held)):
        yield np.concatenate(held)


def fit_spectrum(fit: DataFrame, dimensions: int) -> Spectrum:
    """The spectrum of a table of whole-number vectors (its one column)."""
    from pyspark import TaskContext

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(dimensions)
        for block in _blocks(batches, dimensions):
            found.add(block)
        if found.count:
            yield _row(TaskContext.get().partitionId(), found)

    def merged(table: pa.Table) -> pa.Table:
        first, *others = sorted(table.to_pylist(), key=lambda row: row["part"])
        found = _spectrum(first)
        for other in others:
            found.merge(_spectrum(other))
        return pa.Table.from_batches([_row(first["part"] // FAN_IN, found)])

    spectra = write_once(fit.mapInArrow(grown, SPECTRUM), "spectra")
    parts = spectra.agg(F.max("part")).first()[0] + 1
    while parts > 1:
        spectra = write_once(spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merged, SPECTRUM), "spectra")
        parts = -(-parts // FAN_IN)
    return _spectrum(spectra.first().asDict())


def projected_covariance(fit: DataFrame, found: Spectrum) -> np.ndarray:
    """The covariance of all vectors as seen along the eigenvectors of ``found``."""
    size, count, sums, vectors = len(found.sums), found.count, found.sums, found.vectors

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for block in _blocks(batches, size):
            along = (block - sums / count) @ vectors
            total += along.T @ along
        yield pa.RecordBatch.from_pydict({"line": np.arange(size, dtype=np.int32), "products": pa.array(list(total), pa.list_(pa.float64()))})

    cells = fit.mapInArrow(products, "line int, products array<double>").select("line", F.posexplode("products").alias("place", "product"))
    total = np.zeros((size, size))
    for line, place, value in cells.groupBy("line", "place").agg(F.sum("product")).collect():  # one row for each pair of dimensions
        total[line, place] = value
    return total / count


@dataclass
class Whitening:
    """``components`` (one per row) with their ``variances``; how much of all variance each explains; and the measured error."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_steps(embedding: Column) -> Column:
    """Entries as whole steps of 1/256, rounded down; NULL for vectors that can't be used."""
    usable = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS)))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from the distinct vectors of one column of whole numbers. None if there are none."""
    fit = write_once(vectors.toDF("steps").where("size(steps) > 0").distinct(), "distinct-vectors")
    usual = fit.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return None
    fit = fit.where(F.size("steps") == usual["size"])
    found = fit_spectrum(fit, usual["size"])
    found.vectors = np.linalg.qr(found.vectors)[0]
    _, turn = np.linalg.eigh(projected_covariance(fit, found))
    found.vectors = np.linalg.qr(found.vectors @ turn[:, ::-1])[0]
    measured = projected_covariance(fit, found)
    variances, total = measured.diagonal()[:components], np.trace(measured)
    some = variances > NO_VARIANCE * total
    scale = np.where(some, 1 / np.sqrt(np.where(some, variances, 1)), 0)
    error = np.abs(measured[: len(scale), : len(scale)] * np.outer(scale, scale) - np.diag(some.astype(float))).max()
    return Whitening(found.count, found.sums, found.vectors.T[: len(scale)], variances, np.where(some, variances / (total or 1), 0), float(error))


def whiten(steps: Column, learned: Whitening) -> Column:
    """``struct(deviation, whitened)``: the squared distance of ``count * steps`` from the sums (NULL beyond 64 bits), and a value for each component."""
    count, sums, size = learned.count, learned.sums, len(learned.sums)
    some = learned.explained > 0
    scaled = learned.components.T * np.where(some, 1 / np.sqrt(np.where(some, learned.variances, 1)), 0)
    own, kind = sum(int(s) ** 2 for s in sums), pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    def body(steps: pa.Array) -> pa.Array:
        rows = _matrix(steps, size)
        wide = object if len(rows) and int(np.abs(rows).max()) * max(int(np.abs(rows).max()), int(np.abs(sums).max())) * size >= 1 << 62 else np.int64
        squares, products = (rows.astype(wide) ** 2).sum(1), rows.astype(wide) @ sums.astype(wide)
        deviations = [count * count * a - 2 * count * b + own for a, b in zip(squares.tolist(), products.tolist())]
        along = (rows - sums / count) @ scaled
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * along.shape[1], pa.int32()), pa.array(along.ravel()))
        return pa.StructArray.from_arrays([pa.array([d if d < 1 << 63 else None for d in deviations], pa.int64()), values], fields=list(kind))

    body.__annotations__ = {"steps": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, "deviation bigint, whitened array<double>")(steps)


def whitened_rows(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4) -> DataFrame:
    """A row for each usable vector and component: the id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``."""
    steps = embeddings.select(F.col(id_column).alias("id"), whole_steps(F.col(vector_column)).alias("steps")).where("steps is not null")
    learned = fit_whitening(steps.select("steps"), components)
    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if learned is None:
        kinds = ["int", "bigint", "bigint", "double", "double", "double"]
        return steps.limit(0).select("id", *(F.lit(None).cast(kind) for kind in kinds)).toDF(*names)
    own = steps.where(F.size("steps") == len(learned.sums)).select("id", whiten(F.col("steps"), learned).alias("found"))
    told = own.select("id", "found.deviation", F.posexplode("found.whitened").alias("place", "value"))
    explained = F.element_at(F.array(*map(F.lit, learned.explained.tolist())), F.col("place") + 1)
    return told.select("id", F.col("place") + 1, F.lit(learned.count).cast("bigint"), "deviation", "value", explained, F.lit(learned.identity_error)).toDF(*names)
