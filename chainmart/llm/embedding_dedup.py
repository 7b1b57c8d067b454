"""Near-duplicate vectors by cosine, found with a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction. Vectors close to a split go to
both sides, so a pair is rarely parted, and hardly ever in every tree. Vectors are compared only
within leaves, and each pair that is found is verified by its cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.components import components
from chainmart.llm.tables import in_blocks, lowest_reachable, runs, stage

TREES = 6
#: Vectors the splits are fitted on, drawn at random from all rows. Every row is then sent through the trees.
SAMPLE_ROWS = 20_000
#: Rows a leaf should hold; a leaf with more is compared in blocks.
LEAF_ROWS = 100
#: Half the width of the band around a split whose vectors go to both sides, for vectors of length 1.
SPILL = 0.12
#: A split may send at most this share of its vectors to both sides; a denser cluster stays one leaf.
MOST_SPILLED = 0.25


@dataclass
class Split:
    direction: np.ndarray
    at: float
    below: Split | int
    above: Split | int


def grow(sample: np.ndarray, leaf_share: float, rng: np.random.Generator) -> Split | int:
    """A tree over unit vectors whose leaves hold about ``leaf_share`` of the sample; leaves are random ids."""

    def node(rows: np.ndarray) -> Split | int:
        if len(rows) > max(16, leaf_share * len(sample)):
            for _ in range(4):
                direction = rng.standard_normal(sample.shape[1])
                along = np.sort(rows @ direction)
                cuts = np.quantile(along, np.linspace(0.3, 0.7, 9))
                spilled = np.searchsorted(along, cuts + SPILL) - np.searchsorted(along, cuts - SPILL)
                best = int(spilled.argmin())
                if spilled[best] <= MOST_SPILLED * len(rows):
                    side, cut = rows @ direction, float(cuts[best])
                    return Split(direction, cut, node(rows[side < cut + SPILL]), node(rows[side >= cut - SPILL]))
        return int(rng.integers(1 << 62))

    return node(sample)


def leaves(tree: Split | int, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The rows of ``vectors`` that reach each leaf."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield rows, tree
        return
    side = vectors[rows] @ tree.direction
    yield from leaves(tree.below, vectors, rows[side < tree.at + SPILL])
    yield from leaves(tree.above, vectors, rows[side >= tree.at - SPILL])


def stacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A matrix, in double precision, of an Arrow column of lists of one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def near_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable by links) and ``kept`` (true for that row). Null
    labels, and vectors that are null, empty, zero or hold a null or non-finite component, link
    with nothing. Vectors of unequal length never link. Equal vectors are one class: they are
    counted, not compared. If a vec_id stands in several rows, each row keeps its own count.
    """
    # Vectors are sent in the precision that they are stored in, and compared in double precision.
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    values = F.col(vector_col).cast("array<float>" if single else "array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), values.alias("vector"))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0)
    # Two 64-bit hashes stand for a label and vector, so that rows find their class without moving the vector.
    keys = [F.when(usable, F.xxhash64(F.lit(i), "label", "vector")).alias(f"key{i}") for i in range(2)]
    marked = rows.select("vec_id", "label", "vector", *keys)
    classes = stage(
        marked.filter("key0 is not null").groupBy("key0", "key1")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("length", F.size("vector")),
        "vector_classes",
    )
    partial = [stage(_compared(classes.filter(F.col("length") == r["length"]), r["length"], r["n"], threshold), "vector_links")
               for r in classes.groupBy("length").agg(F.count("*").alias("n")).collect()]
    found = partial[0] if partial else None
    for more in partial[1:]:
        found = found.unionByName(more)
    result = classes.select("key0", "key1", "first", "copies")
    if found is None:
        result = result.withColumns({"linked": F.lit(0), "component": F.col("first")})
    else:
        linked = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("linked"))
        joined = components(found.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "first")
        result = result.join(linked, "first", "left").join(joined, "first", "left")
    result = stage(result.select("key0", "key1", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n"), F.coalesce("component", "first").alias("component")), "vector_components")
    return marked.select("vec_id", "key0", "key1").join(result, ["key0", "key1"], "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _compared(classes: DataFrame, length: int, n: int, threshold: float) -> DataFrame:
    """``id``, ``links`` and ``low`` for the classes found in each leaf: partial counts and one link to a smaller id."""
    sample = classes.select("vector").sample(min(1.0, SAMPLE_ROWS / n), seed=11).limit(SAMPLE_ROWS * 2).toArrow()
    fitted = stacked(sample["vector"])
    fitted = fitted / np.linalg.norm(fitted, axis=1, keepdims=True) if len(fitted) else np.zeros((0, length))
    rng = np.random.default_rng(5)
    # Trees cannot be finer than the sample shows, so for more rows each tree continues in another one.
    reach = max(2.0, len(fitted) / 32)
    chained = max(1, math.ceil(math.log(max(1.0, n / LEAF_ROWS)) / math.log(reach)))
    forest = classes.sparkSession.sparkContext.broadcast(
        [[grow(fitted, max(LEAF_ROWS / n, 32 / max(1, len(fitted))), rng) for _ in range(chained)] for _ in range(TREES)]
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = stacked(batch["vector"])
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            reached = []
            for number, trees in enumerate(forest.value):
                parts = [(np.arange(len(vectors)), number)]
                for tree in trees:
                    parts = [(rows, hash((code, leaf))) for held, code in parts for rows, leaf in leaves(tree, vectors, held)]
                reached += parts
            rows = np.concatenate([r for r, _ in reached])
            codes = np.repeat(np.array([c for _, c in reached], np.int64), [len(r) for r, _ in reached])
            order = np.lexsort((codes, rows))
            rows, codes = rows[order], codes[order]
            ends = np.searchsorted(rows, np.arange(len(vectors) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["first"], batch["copies"], batch["label"], batch["vector"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes))],
                ["first", "copies", "label", "vector", "leaves"],
            )

    label_type, vector_type = (classes.schema[c].dataType.simpleString() for c in ("label", "vector"))
    routed = stage(
        classes.select("first", "copies", "label", "vector").mapInArrow(route, f"first long, copies long, label {label_type}, vector {vector_type}, leaves array<long>"),
        "routed_vectors",
    )
    return in_blocks(routed.select("*", F.explode("leaves").alias("leaf")), ["label", "leaf"], "first").select(
        "unit", "first", "copies", "vector", "leaves", "leaf", "block", "apart"
    ).mapInArrow(lambda batches: _links(batches, threshold), "id long, links long, low long")


def _links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for unit in runs(batches, "unit"):
        order = np.argsort(unit["first"].to_numpy())
        ids, copies, blocks, vectors = unit["first"].to_numpy()[order], unit["copies"].to_numpy()[order], unit["block"].to_numpy()[order], stacked(unit["vector"])[order]
        lengths = np.linalg.norm(vectors, axis=1)
        near = vectors @ vectors.T / (lengths[:, None] * lengths) >= threshold
        np.fill_diagonal(near, False)
        if unit["apart"][0].as_py():
            near &= blocks[:, None] != blocks
        if not near.any():
            continue
        low = ids[lowest_reachable(near)]
        # A pair counts in the smallest leaf that both rows reach.
        leaf = unit["leaf"][0].as_py()
        reached = unit["leaves"].combine_chunks().take(order)
        rows, codes = np.repeat(np.arange(len(ids)), reached.value_lengths().to_numpy()), reached.flatten().to_numpy()
        earlier = codes < leaf
        distinct, at = np.unique(codes[earlier], return_inverse=True)
        member = np.zeros((len(ids), len(distinct)), np.float32)
        member[rows[earlier], at] = 1
        links = (near & (member @ member.T == 0)) @ copies
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(low)], ["id", "links", "low"])
