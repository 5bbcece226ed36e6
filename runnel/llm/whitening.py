"""Whitened embeddings: uncorrelated components of equal spread.

Embeddings are laid on a grid of whole numbers, so vectors that are the same there
are grouped and counted.  The covariance is fitted to the distinct vectors, each
weighted by its copies (or by one), from products of centred matrices.  Each
distinct vector is whitened once and its result joined back to the rows.

Sums are exact; only what follows from them is computed in double precision.

Rows whose vector is null or empty, or holds components that are null, not finite
or beyond :data:`LARGEST`, give no result.  Repeated rows give theirs each.  Vectors
of different lengths have nothing in common and are fitted apart.  A component
without any spread is 0 everywhere.

Rows with one vector may be a large share of the table.  They are spread over
:data:`SPREAD` groups, which are counted first and then put together, and take the
same way back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.storage import store
from runnel.sources.tables import read_table

#: Steps of the grid in a unit, and what is added to make grid values positive.
STEPS, OFFSET = 1024, 100_000
LARGEST = 1 << 20
COMPONENTS = 8
SPREAD = 256


@dataclass
class Fit:
    """Moments of vectors of one length: their number, sums and covariance."""

    n: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def components(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Eigenvalues and unit eigenvectors (columns), by falling eigenvalue."""
        values, vectors = np.linalg.eigh(self.covariance)
        return values[::-1][:most], vectors[:, ::-1][:, :most]


def _pack(matrix: np.ndarray) -> list[bytes]:
    """Rows of 64-bit numbers as bytes.  The first byte of all numbers comes first,
    then the second: whole numbers of like size compress well so."""
    return [row.view(np.uint8).reshape(-1, 8).T.tobytes() for row in np.ascontiguousarray(matrix)]


def _unpack(raw: list[bytes], dtype: str) -> np.ndarray:
    planes = np.frombuffer(b"".join(raw), np.uint8).reshape(len(raw), 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(dtype)[:, :, 0]


def _grid_batches(batches):
    """The grid vector of each usable row."""
    for batch in batches:
        keep, raw = [], []
        for k, vector in enumerate(batch.column("vector")):
            if vector.is_valid and len(vector) and not vector.values.null_count:
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if (np.abs(values) <= LARGEST).all():
                    keep.append(k)
                    raw += _pack(np.floor(values * STEPS).astype("<i8")[None] + OFFSET)
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(keep, pa.int64())), pa.array(raw, pa.binary())], ["id", "x"])


def _matrices(batch, dtype: str):
    """The vectors of a batch, one matrix for each length, with their weights."""
    sizes = pc.binary_length(batch.column("x")).to_numpy()
    for size in np.unique(sizes):
        rows = batch.filter(pa.array(sizes == size))
        yield rows, _unpack(rows.column("x").to_pylist(), dtype), rows.column("weight").to_numpy()


def moments(vectors: DataFrame, dtype: str) -> dict[int, Fit]:
    """The fit of ``vectors`` (``x, weight``) of each length.  Two passes: sums,
    then products of what is left after the mean is taken off."""
    number = "long" if dtype == "<i8" else "double"

    def add(batches):
        total = {}
        for batch in batches:
            for _, x, weight in _matrices(batch, dtype):
                n, sums = total.get(x.shape[1], (0, 0))
                total[x.shape[1]] = (n + int(weight.sum()), sums + weight @ x)
        for size, (n, sums) in total.items():
            yield pa.RecordBatch.from_pydict({"size": np.array([size], np.int32), "n": [n], "sums": [sums.tolist()]})

    partial = vectors.mapInArrow(add, f"size int, n long, sums array<{number}>")
    summed = partial.select("size", "n", F.posexplode("sums").alias("i", "s")).groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    fits: dict[int, Fit] = {}
    for r in summed.orderBy("size", "i").collect():
        fits.setdefault(r["size"], Fit(r.n, [], np.zeros((r["size"], r["size"])))).sums.append(r.s)
    means = {size: fit.mean for size, fit in fits.items()}

    def multiply(batches):
        total = {}
        for batch in batches:
            for _, x, weight in _matrices(batch, dtype):
                centred = x - means[x.shape[1]]
                total[x.shape[1]] = total.get(x.shape[1], 0) + (centred * weight[:, None]).T @ centred
        for size, products in total.items():
            i, j = np.divmod(np.arange(size * size), size)
            yield pa.RecordBatch.from_pydict({"size": np.full(size * size, size, np.int32), "i": i.astype(np.int32), "j": j.astype(np.int32), "p": products.ravel()})

    products = vectors.mapInArrow(multiply, "size int, i int, j int, p double").groupBy("size", "i", "j").agg(F.sum("p").alias("p"))
    for r in products.collect():
        fits[r["size"]].covariance[r.i, r.j] = r.p / fits[r["size"]].n
    return fits


def _whiten_batches(fits: dict[int, Fit], most: int):
    parts = {}
    for size, fit in fits.items():
        values, vectors = fit.components(most)
        spread = values > max(values[0], 0) * size * np.finfo(float).eps
        parts[size] = (fit.mean, vectors * np.where(spread, 1 / np.sqrt(np.where(spread, values, 1)), 0))

    def whiten(batches):
        for batch in batches:
            for rows, x, _ in _matrices(batch, "<i8"):
                mean, turn = parts[x.shape[1]]
                fit = fits[x.shape[1]]
                # whole numbers of any size: these squares outgrow 64 bits in large tables
                apart = x.astype(object) * fit.n - np.array(fit.sums, object)
                deviation = [str(d) for d in (apart * apart).sum(axis=1)]
                white = pa.array(_pack((x - mean) @ turn), pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("weight"), rows.column("size"), pa.array(deviation), white], ["key", "weight", "size", "deviation", "x"])

    return whiten


def _doubles(batches):
    for batch in batches:
        lists = pa.array([_unpack([x], "<f8")[0] for x in batch.column("x").to_pylist()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*batch.select(["key", "size", "deviation"]).columns, lists], ["key", "size", "deviation", "whitened"])


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", most: int = COMPONENTS, by_copies: bool = True) -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error`` of each usable row.

    ``whitened`` holds the first ``most`` components and ``explained`` the share of
    the whole variance that each has.  ``deviation`` (decimal text) is the exact
    squared distance from the mean, times the square of ``n``, the weight of all
    vectors.  ``identity_error`` says how far the covariance of the whitened vectors
    is from the identity, at most.  With ``by_copies`` a vector weighs as much as it
    has copies, else one."""
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    usable = rows.mapInArrow(_grid_batches, f"id {rows.schema['id'].dataType.simpleString()}, x binary")
    usable = usable.withColumn("key", F.unhex(F.sha2("x", 256))).withColumn("part", F.floor(F.rand(1) * SPREAD))
    usable = store(usable)
    parts = usable.groupBy("key", "part").agg(F.first("x").alias("x"), F.count(F.lit(1)).alias("weight"))
    weight = F.sum("weight") if by_copies else F.lit(1).cast("long")
    distinct = store(parts.groupBy("key").agg(F.first("x").alias("x"), weight.alias("weight")).withColumn("size", (F.octet_length("x") / 8).cast("int")))
    fits = moments(distinct.select("x", "weight"), "<i8")
    white = store(distinct.mapInArrow(_whiten_batches(fits, most), "key binary, weight long, size int, deviation string, x binary"))

    facts = []
    for whole, fit in fits.items():
        values, _ = fit.components(most)
        trace = float(np.trace(fit.covariance))
        facts.append((whole, fit.n, [float(v) / trace if trace else 0.0 for v in values]))
    errors = {}
    for whole in fits:
        after = moments(white.filter(F.col("size") == whole).select("x", "weight"), "<f8")
        errors[whole] = max(float(np.abs(f.covariance - np.eye(len(f.covariance))).max()) for f in after.values())
    known = vectors.sparkSession.createDataFrame([(*f, errors[f[0]]) for f in facts], "size int, n long, explained array<double>, identity_error double")

    found = white.mapInArrow(_doubles, "key binary, size int, deviation string, whitened array<double>")
    back = usable.select("key", "part").distinct().join(found, "key")
    return usable.select("id", "key", "part").join(back, ["key", "part"]).join(F.broadcast(known), "size").select("id", "n", "deviation", "whitened", "explained", "identity_error")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The leading whitened components of all embeddings, a row each.  A deviation
    that outgrows 64 bits is null."""
    found = whiten(read_table(spark, base, "embeddings"))
    each = found.select("id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return each.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).cast("int").alias("component"), "n", F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error",
    )
