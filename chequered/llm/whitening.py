"""Whitening of embeddings with a covariance weighted by how often each vector occurs.

Vectors are put on a grid of whole numbers, so that equal ones can be grouped. Each
distinct vector then counts with its number of copies, or once, in the mean and in
the covariance (a matrix product per batch of centred vectors). It is projected on
the leading eigenvectors, scaled to unit variance, once, and the result is joined
back to all rows that hold it. Only sums of the size of one vector or one covariance
matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm.hot_keys import join_single
from chequered.llm.stored import stored

# Grid steps in one unit, and the whole number that stands for 0.
GRID_STEPS = 64
GRID_ZERO = 1_000_000
# Larger entries count as this large, so that sums of grid numbers stay exact.
LARGEST_ENTRY = float(1 << 30)
COMPONENTS = 32


class Whitening(NamedTuple):
    """n: weight of the fit list. explained: each component's share of the variance. identity_error: largest difference
    between the whitened vectors' covariance and the identity, null without components."""
    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float | None


def on_grid(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the vector in grid numbers, of all usable rows.

    Not usable: null or empty vectors, those with a null or non-finite entry, and
    those shorter than the longest vector.
    """
    entry = lambda c: c.cast("double")
    finite = lambda c: F.coalesce(~F.isnan(entry(c)) & (F.abs(entry(c)) < float("inf")), F.lit(False))
    rows = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & F.forall("embedding", finite))
    steps = lambda c: F.floor(F.greatest(F.least(entry(c), F.lit(LARGEST_ENTRY)), F.lit(-LARGEST_ENTRY)) * GRID_STEPS)
    rows = rows.select("vec_id", F.transform("embedding", lambda c: steps(c) + GRID_ZERO).alias("x"))
    longest = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.where(F.size("x") == longest)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, column: str, terms: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``terms(vectors, weights)`` over all batches of ``rows``; one matrix a partition is shuffled."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = terms(_matrix(batch.column(column)), batch.column("weight").to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["i", "line"])

    lines = rows.select(column, "weight").mapInArrow(partial, f"i int, line array<{kind}>")
    cells = lines.select("i", F.posexplode("line").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    out = np.zeros([max((c[k] for c in cells), default=-1) + 1 for k in "ij"], np.int64 if kind == "long" else np.float64)
    for cell in cells:
        out[cell["i"], cell["j"]] = cell["v"]
    return out


def whiten(vectors: DataFrame, components: int = COMPONENTS, weighted: bool = True) -> Whitening:
    """Whiten the vectors of a table with the columns vec_id and embedding.

    The result's rows have vec_id, deviation (n squared times the vector's squared
    distance from the mean, in grid steps; exact, null if it exceeds a long) and
    whitened, an array with one number for each component, greatest variance first.
    Components without variance are left out, so a table of equal vectors has none.
    weighted: copies count each; else distinct vectors count once. Repeated rows
    stay repeated; rows without an id are kept. For unusable rows see ``on_grid``.
    """
    rows = stored(on_grid(vectors), "grid-vectors")
    copies = F.count(F.lit(1))
    distinct = stored(rows.groupBy("x").agg(copies.alias("copies"), (copies if weighted else F.lit(1).cast("long"))
                                            .alias("weight")), "distinct-vectors")
    counted = distinct.agg(F.sum("weight"), F.sum("copies")).first()
    n, total = counted[0] or 0, counted[1] or 0
    schema = "x array<long>, copies long, weight long, deviation long, whitened array<double>"
    if not n:
        return Whitening(rows.select("vec_id", F.lit(None).cast("long").alias("deviation"),
                                     F.array().cast("array<double>").alias("whitened")), 0, [], None)
    sums = _summed(distinct, "x", lambda x, w: (x * w[:, None]).sum(0, keepdims=True), "long")[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # whole numbers up to the division

    covariance = _summed(distinct, "x", lambda x, w: (centred(x) * w[:, None]).T @ centred(x), "double") / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    used = int(np.count_nonzero(values[:components] > len(values) * np.finfo(float).eps * max(values[0], 0)))
    directions = directions[:, :used] * np.sign(directions[np.abs(directions[:, :used]).argmax(0), range(used)])
    scaled = directions / np.sqrt(values[:used])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                squares = (sum(v * v for v in line) for line in (n * x - sums).tolist())
                yield pa.RecordBatch.from_arrays([
                    *batch.columns, pa.array([s if s < 1 << 63 else None for s in squares], pa.int64()),
                    pa.array((centred(x) @ scaled).tolist(), pa.list_(pa.float64()))],
                    ["x", "copies", "weight", "deviation", "whitened"])

    whitened = stored(distinct.mapInArrow(project, schema), "whitened")
    error = None
    if used:
        mean = _summed(whitened, "whitened", lambda y, w: (y * w[:, None]).sum(0, keepdims=True), "double")[0] / n
        spread = _summed(whitened, "whitened", lambda y, w: ((y - mean) * w[:, None]).T @ (y - mean), "double") / n
        error = float(np.abs(spread - np.eye(used)).max())
    joined = join_single(rows, whitened.drop("weight"), "x", "copies", total).select("vec_id", "deviation", "whitened")
    return Whitening(joined, n, (values[:used] / np.trace(covariance)).tolist() if used else [], error)
