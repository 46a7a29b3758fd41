"""Whitened embeddings: coordinates along the principal components, each divided by its deviation.

The vectors hold whole numbers, as fixed-point embeddings do, so that sums are exact whatever the order of the rows. The
components come from Golub-Kahan-Lanczos bidiagonalisation of the centred distinct vectors X: in turn, Xv and its product
with the transposed X are taken over all rows and made orthogonal to all earlier ones. The singular vectors of the small
bidiagonal matrix give the components. A left vector has an entry for every row; it is kept as the combination of columns
that gives it, and rows work out their entries when they are read. A pass sends back a few numbers per dimension.

Vectors that are null or hold nulls are left out, as are those of another length than most. Repeated vectors count once
in the fit, and every row has its result. Components without variance are left out; without rows there is no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved

#: Vectors in a stored block, and about how many a task reads in one pass.
BLOCK = 4096
READ = 64 * BLOCK


def matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow list column without nulls, all of one length, as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def stored(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors as bytes, in the narrowest whole numbers above their least entry."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                x = matrix(batch.column(0).slice(at, BLOCK))
                above = x - x.min()
                kind = np.min_scalar_type(int(above.max()))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (int(x.min()), kind.str, above.astype(kind).tobytes())], ["least", "kind", "data"])

    return saved(vectors.mapInArrow(pack, "least long, kind string, data binary"))


def summed(blocks: DataFrame, width: int, figures: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Add up a few ``figures`` of each block, which come as one array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for least, stored_as, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = figures(np.frombuffer(data, dtype=stored_as).astype(np.int64).reshape(-1, width) + least)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "figure"])

    parts = blocks.mapInArrow(add, f"place long, figure {kind}").groupBy("place").agg(F.sum("figure").alias("figure"))
    return np.array([row["figure"] for row in parts.orderBy("place").collect()])


@dataclass
class Whitening:
    """What whitens a vector. ``sums`` are over the ``n`` distinct vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # in columns
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of n times each vector from the sums, exact; null if it exceeds 64 bits."""
        distance = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2
        if distance.max(initial=0) < 2**62:
            return ((self.n * (x - self.sums // self.n) - self.sums % self.n) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in exact]


def orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):
        columns = np.column_stack(basis)
        vector = vector - columns @ (columns.T @ vector)
    return vector


def bidiagonalised(blocks: DataFrame, centred: Callable[[np.ndarray], np.ndarray], width: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal right vectors in columns, and the upper bidiagonal matrix that X has between them and the left ones."""
    random = np.random.default_rng(1)
    right: list[np.ndarray] = []
    left: list[np.ndarray] = []  # X times one of these is a left vector
    turned: list[np.ndarray] = []  # transposed X times the left vector
    small = np.zeros((steps, steps))
    vector = random.standard_normal(width)
    for k in range(steps):
        vector = orthogonal(vector, right)
        right.append(vector / np.linalg.norm(vector))
        ways = np.column_stack([*left, right[k]])

        def products(x: np.ndarray, ways: np.ndarray = ways) -> np.ndarray:
            x = centred(x)
            seen = x @ ways
            return np.concatenate((seen.T @ seen[:, -1], x.T @ seen[:, -1]))

        found = summed(blocks, width, products)
        shares, square, back = found[:k], found[k], found[k + 1 :]
        length = np.sqrt(max(square - shares @ shares, 0.0))
        small[:k, k] = shares
        if length > 1e-9 * max(np.abs(small).max(), 1e-300):
            small[k, k] = length
            left.append((right[k] - sum((c * p for c, p in zip(shares, left, strict=True)), np.zeros(width))) / length)
            turned.append((back - sum((c * t for c, t in zip(shares, turned, strict=True)), np.zeros(width))) / length)
            vector = orthogonal(turned[k] - length * right[k], right)
        else:  # nothing new in this direction: an empty left vector keeps the places
            left.append(np.zeros(width))
            turned.append(np.zeros(width))
            vector = np.zeros(width)
        if np.linalg.norm(vector) <= 1e-9 * np.abs(small).max():  # all that is linked with the first vector is found
            vector = random.standard_normal(width)
    return np.column_stack(right), small


def fit(vectors: DataFrame, width: int, components: int = 16, steps: int | None = None) -> Whitening | None:
    """Fit on a column of vectors; ``steps`` bounds the passes, which are as many as dimensions unless given.

    All passes also find components of equal variance; fewer do for the first components of high-dimensional vectors.
    """
    blocks = stored(vectors.distinct())
    found = summed(blocks, width, lambda x: np.concatenate(([len(x)], x.sum(axis=0))), "long")
    if not len(found):
        return None
    blocks = blocks.coalesce(int(found[0]) // READ + 1)
    model = Whitening(int(found[0]), found[1:].astype(np.int64), np.zeros((width, 0)), np.zeros(0), 0.0)
    model.total_variance = float(summed(blocks, width, lambda x, fitted=model: np.array([(fitted.centred(x) ** 2).sum()]))[0]) / model.n
    right, small = bidiagonalised(blocks, model.centred, width, min(width, steps or width))
    _, deviations, turned = np.linalg.svd(small)
    kept = int((deviations[:components] > 1e-9 * deviations[0]).sum())
    model.components = (right @ turned.T)[:, :kept]
    model.variances = deviations[:kept] ** 2 / model.n
    if kept:
        covariance = summed(blocks, width, lambda x, fitted=model: (fitted.whitened(x).T @ fitted.whitened(x)).ravel()) / model.n
        model.identity_error = float(np.abs(covariance.reshape(kept, kept) - np.eye(kept)).max())
    return model


def whiten(rows: DataFrame, components: int = 16, steps: int | None = None) -> DataFrame:
    """One row for each row's ``vec_id`` and component, numbered from 1 by falling variance.

    ``rows`` has ``vec_id`` and ``vector``. ``deviation`` is the squared distance of n times the vector from the sum of
    the ``n`` distinct ones, ``explained`` the component's share of the variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity.
    """
    usable = rows.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where("vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    lengths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    model = None
    if lengths is not None:
        usable = usable.where(F.size("vector") == lengths["width"])
        model = fit(usable.select("vector"), lengths["width"], components, steps)
    schema = f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = [x.split()[0] for x in schema.split(", ")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = 0 if model is None else len(model.variances)
        for batch in batches:
            for at in range(0, len(batch) if kept else 0, BLOCK):
                part = batch.slice(at, BLOCK)
                x = matrix(part.column(1))
                each = np.repeat(np.arange(len(x)), kept)
                same = lambda value, each=each: pa.array(np.full(len(each), value))
                columns = [
                    part.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    same(model.n),
                    pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                    pa.array(model.whitened(x).ravel()),
                    pa.array(np.tile(model.variances / model.total_variance, len(x))),
                    same(model.identity_error),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return usable.mapInArrow(project, schema)
