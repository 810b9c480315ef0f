"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

A code keeps the signs of a unit vector after a random rotation, and a factor
that corrects for what the signs lose.  Code and factor give an unbiased
estimate of the inner product with any other vector, with a bound on its error.
Only pairs whose upper bound reaches the threshold are computed exactly.

Vectors are dealt to cells around pivots.  Each vector is compared with all
vectors of its own cell and of the cells whose pivots are about as close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.components import components
from arcmirror.llm.storage import stored
from arcmirror.sources.tables import read_table

#: Standard deviations that an estimate, and a pivot's closeness, may be off.
#: Cells of links at the threshold itself are missed about once in 150 times.
CODE_BOUND, CELL_BOUND = 4.5, 2.5
#: Vectors per pivot, pivots at most, and vectors of a cell in one task.
CELL_ROWS, PIVOTS, PART_ROWS = 10_000, 4_096, 4_000


def rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign codes and correction factors."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(units.shape[1])


def may_reach(queries: np.ndarray, codes: np.ndarray, factors: np.ndarray, least: float) -> np.ndarray:
    """Whether the upper bound of each inner product reaches ``least``."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = (queries @ rotation(size)).astype(np.float32) @ signs.T / (np.sqrt(size) * factors)
    error = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / np.sqrt(max(size - 1, 1))
    return estimate + CODE_BOUND * error + 1e-5 >= least


def place(batches, pivots: np.ndarray, least: float) -> Iterator[pd.DataFrame]:
    """Unit vectors with code, factor, own cell and the cells to search."""
    slack = CELL_BOUND * np.sqrt(2 * (2 - 2 * least) / max(pivots.shape[1], 1))
    for batch in batches:
        sizes = batch["embedding"].map(len)
        for size in sizes[sizes > 0].unique():
            rows = batch[sizes == size]
            vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
            top = np.abs(vectors).max(1, keepdims=True)
            good = np.isfinite(top[:, 0]) & (top[:, 0] > 0)
            rows, vectors = rows[good], vectors[good] / top[good]
            if not len(rows):
                continue
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            codes, factors = encode(units)
            close = units @ pivots.T if size == pivots.shape[1] else np.zeros((len(units), 1))
            near = close >= close.max(1, keepdims=True) - slack
            yield pd.DataFrame({
                "vec_id": rows["vec_id"], "label": rows["label"], "size": size, "unit": list(units),
                "code": [c.tobytes() for c in codes], "factor": factors, "cell": close.argmax(1),
                "near": [np.flatnonzero(n) for n in near]})


def link_cell(table: pa.Table, least: float) -> pa.Table:
    """Each query's number of links in the cell part, and one link for each
    vector that it joins to a component."""
    stays = table["home"].to_numpy()
    ids = table["vec_id"].to_numpy()
    lists = table["unit"].combine_chunks()
    units = lists.flatten().to_numpy().reshape(len(ids), -1)
    home, queries = np.flatnonzero(stays), np.flatnonzero(~stays)
    counts, links = np.zeros(len(queries), np.int64), []
    if len(home) and len(queries):
        codes = np.frombuffer(b"".join(table["code"].take(pa.array(home)).to_pylist()), np.uint8).reshape(len(home), -1)
        factors = table["factor"].to_numpy()[home]
        for k in range(0, len(queries), 1000):
            part = queries[k:k + 1000]
            a, b = np.nonzero(may_reach(units[part], codes, factors, least))
            for j in range(0, len(a), 100_000):
                x, y = a[j:j + 100_000], b[j:j + 100_000]
                linked = np.einsum("ij,ij->i", units[part[x]], units[home[y]]) >= least
                linked &= ids[part[x]] != ids[home[y]]
                x, y = x[linked], y[linked]
                counts[k:k + 1000] += np.bincount(x, minlength=len(part))
                links.append(np.stack([part[x], home[y]]))
    pairs = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
    root = np.arange(len(ids))
    while pairs.shape[1]:
        low = np.minimum(root[pairs[0]], root[pairs[1]])
        before = root.copy()
        np.minimum.at(root, pairs[0], low)
        np.minimum.at(root, pairs[1], low)
        root = root[root]
        if (before == root).all():
            break
    joined = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"vec_id": np.concatenate([ids[queries], ids[joined]]),
                     "n": np.concatenate([counts, np.zeros(len(joined), np.int64)]),
                     "other": np.concatenate([ids[queries], ids[root[joined]]])})


def link_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Two vectors are linked when their labels are equal and not null and their
    cosine, in double precision, is ``least`` or more.  Null, zero or empty
    vectors, those with null or non-finite components, and vectors of different
    lengths are linked with nothing.  Whole-row repeats count once.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).distinct()
    usable = rows.where("vec_id is not null and label is not null and size(embedding) > 0 "
                        "and not exists(embedding, x -> x is null or isnan(x))")
    pivots = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(1 + rows.count() // CELL_ROWS, PIVOTS)).collect()
    size = len(pivots[0].embedding) if pivots else 0
    pivots = np.array([p.embedding for p in pivots if len(p.embedding) == size], float).reshape(-1, max(size, 1))
    pivots = np.nan_to_num(pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300))
    label = embeddings.schema["label"].dataType.simpleString()
    placed = stored(usable.mapInPandas(
        lambda batches: place(batches, pivots, least), f"vec_id long, label {label}, size int, unit array<double>, "
        "code binary, factor double, cell int, near array<int>"), "vector-codes")

    parts = placed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    homes = placed.join(parts, ["label", "size", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    queries = placed.withColumn("cell", F.explode("near")).join(parts, ["label", "size", "cell"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["label", "size", "cell", "part", "vec_id", "unit", "code", "factor"]
    compared = stored(homes.select(*columns, F.lit(True).alias("home")).unionByName(
        queries.select(*columns, F.lit(False).alias("home")))
        .groupBy("label", "size", "cell", "part").applyInArrow(
            lambda t: link_cell(t, least), "vec_id long, n long, other long"), "vector-links")
    counts = compared.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    roots = components(compared.where("vec_id <> other").select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(roots, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every stored embedding."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
