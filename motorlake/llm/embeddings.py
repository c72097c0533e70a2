"""Near-duplicate embeddings by NN-descent.

1. Equal vectors become one node.  Nodes are sorted along several random sign
   projections, and neighbours in windows of each order start the lists of
   nearest neighbours.
2. Each round compares the neighbours of every node with each other and keeps
   what improves their lists, until a round adds hardly any link.
3. Links at or above the threshold join nodes into components.  A list that is
   full of links may lack others.  It is enlarged by places for nodes of other
   components only, and the search goes on for these nodes.  So a list stays
   short in a group of any size, yet no group hides a link to another one.
4. The search is repeated for all nodes with other projections until it finds no
   link between components.  Then a random sample of nodes is compared with all
   vectors.  If more of them than allowed have such a link, the search goes on.
5. Links are counted by comparing the members of each component in blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.components import connected_components
from motorlake.operators.ids import materialize

ORDERS = 8
WINDOW = 512
LIST_SIZE = 12
BLOCK = 256
TILE = 16
LEAST_GAIN = 0.01
AUDITED = 4096

_LISTS = "node long, near array<struct<cosine:double,node:long>>"
_NEAR = pa.list_(pa.struct([("cosine", pa.float64()), ("node", pa.int64())]))
Batches = Iterator[pa.RecordBatch]


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _ordered(seed: int) -> Callable[[Batches], Batches]:
    """Each vector once per order, with its place in it: the signs of 32 random projections."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                unit = _unit(rows.column("vector"))
                for order in range(ORDERS):
                    rng = np.random.default_rng([seed, order, int(size)])
                    signs = unit @ rng.standard_normal((int(size), 32)) > 0
                    place = signs @ (1 << np.arange(31, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), int(size) * ORDERS + order)), pa.array(place), *(rows.column(c) for c in ("node", "home", "vector"))],
                        ["part", "place", "node", "home", "vector"])
    return run


def _nearest(nodes: np.ndarray, cosines: np.ndarray) -> pa.Array:
    """Up to ``LIST_SIZE`` best of each row of cosines as lists; -2 marks pairs that don't count."""
    size = min(LIST_SIZE, cosines.shape[1])
    best = np.argpartition(-cosines, size - 1, axis=1)[:, :size]
    values = np.take_along_axis(cosines, best, 1)
    counts = values > -2
    pairs = pa.StructArray.from_arrays([pa.array(values[counts]), pa.array(nodes[best][counts])], ["cosine", "node"])
    ends = np.concatenate([[0], counts.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs).cast(_NEAR)


def _cosines(unit: np.ndarray, homes: np.ndarray) -> np.ndarray:
    """Cosines of all rows with each other, -2 within a component."""
    cosines = unit @ unit.T
    cosines[homes[:, None] == homes] = -2
    return cosines


def _windows(batches: Batches) -> Batches:
    """Neighbours from other components within windows of rows that are sorted by order and place."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(part)]):
            for at in range(a, b, WINDOW):
                rows = batch.slice(at, min(WINDOW, b - at))
                if len(rows) < 2:
                    continue
                nodes, homes = rows.column("node").to_numpy(), rows.column("home").to_numpy()
                if (homes == homes[0]).all():
                    continue
                yield pa.RecordBatch.from_arrays([pa.array(nodes), _nearest(nodes, _cosines(_unit(rows.column("vector")), homes))], ["node", "near"])


def _introduce(batches: Batches) -> Batches:
    """Compare the neighbours of each node with each other; give out pairs that improve a list."""
    for batch in batches:
        via = batch.column("via").to_numpy()
        nodes, homes, worst = (batch.column(c).to_numpy() for c in ("node", "home", "worst"))
        cuts = [0, *(np.flatnonzero(np.diff(via)) + 1).tolist(), len(via)]
        unit = _unit(batch.column("vector")) if len(batch) and len(set(np.diff(batch.column("vector").offsets.to_numpy()))) == 1 else None
        found = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            some = unit[a:b] if unit is not None else None
            if some is None:
                lengths = np.diff(batch.column("vector").slice(a, b - a).offsets.to_numpy())
                if len(set(lengths)) != 1:
                    continue
                some = _unit(batch.column("vector").slice(a, b - a))
            cosines = _cosines(some, homes[a:b])
            x, y = np.nonzero(cosines > worst[a:b, None])
            found.append((nodes[a + x], nodes[a + y], cosines[x, y]))
        if found:
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "other", "cosine"])


def _merged(lists: DataFrame) -> DataFrame:
    """One list per node with the best of all its lists."""
    merged = lists.groupBy("node").agg(F.sort_array(F.flatten(F.collect_list("near")), asc=False).alias("near"))
    # Copies lie side by side once sorted; array_distinct would compare all structs with each other.
    distinct = F.filter("near", lambda x, i: (i == 0) | (x != F.get("near", i - 1)))
    return merged.select("node", F.slice(distinct, 1, LIST_SIZE).alias("near"))


def _join_parts(asked: pa.Table, least: float) -> Callable[[Batches], Batches]:
    """Compare the nodes asked with all others: ``a``, ``b`` for a link of ``a`` to each other component.

    A node that has links in its own component gives a row with itself as ``b``.
    """
    sizes = pc.list_value_length(asked["vector"]).to_numpy()
    groups = {int(size): asked.filter(pa.array(sizes == size)).combine_chunks() for size in np.unique(sizes)}

    def run(batches: Batches) -> Batches:
        units = {size: _unit(some["vector"].combine_chunks()) for size, some in groups.items()}
        found: dict[tuple[int, int], int] = {}
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for size, some in groups.items():
                rows = batch.filter(pa.array(lengths == size))
                x, x_part = some["node"].to_numpy(), some["part"].to_numpy()
                for at in range(0, len(rows), 512):
                    others = rows.slice(at, 512)
                    y, y_part = others.column("node").to_numpy(), others.column("part").to_numpy()
                    linked = units[size] @ _unit(others.column("vector")).T >= least
                    linked &= x[:, None] != y
                    inside = linked & (x_part[:, None] == y_part)
                    found.update(((a, -1), a) for a in x[inside.any(axis=1)].tolist())
                    a, b = np.nonzero(linked ^ inside)
                    found.update(zip(zip(x[a].tolist(), y_part[b].tolist()), y[b].tolist()))
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array(list(found.values()), pa.int64())], ["a", "b"])
    return run


def _count_links(least: float) -> Callable[[Batches], Batches]:
    """For two blocks of a component, how many rows each vector of the first is linked with in the second."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for x, y, own in zip(batch.column("x"), batch.column("y"), batch.column("own")):
                x, y = x.values, y.values
                linked = _unit(x.field("vector")) @ _unit(y.field("vector")).T >= least
                if own.as_py():
                    np.fill_diagonal(linked, False)
                counts = linked @ y.field("copies").to_numpy()
                yield pa.RecordBatch.from_arrays([x.field("node"), pa.array(counts.astype(np.int64))], ["node", "links"])
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.99, most_rounds: int = 8) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and give each its component.

    Reads ``vec_id`` and ``embedding`` and returns, for every row, ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    vec_id reachable) and ``kept`` (vec_id = component_id).  Vectors that are
    null, empty or zero or hold null or non-finite parts are linked with
    nothing, and vectors of different lengths aren't linked.  Rows with equal
    vectors are linked.  The search goes on until, of about ``AUDITED`` random
    vectors that are compared with all others, a share of ``recall`` of those
    with links has none to another component that it missed; links that this
    comparison finds count too.  One search takes up to ``most_rounds`` rounds.
    """
    value = F.col("embedding")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), value).alias("vector"))
    nodes = materialize(rows.where("vector is not null").groupBy("vector")
                        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                        .withColumn("node", F.monotonically_increasing_id()))
    vector_type = nodes.schema["vector"].dataType.simpleString()

    def start(wanted: DataFrame, seed: int) -> DataFrame:
        placed = wanted.mapInArrow(_ordered(seed), f"part long, place long, node long, home long, vector {vector_type}")
        placed = placed.repartitionByRange("part", "place", "node").sortWithinPartitions("part", "place", "node")
        return placed.mapInArrow(_windows, _LISTS)

    def search(wanted: DataFrame, own: DataFrame | None, seed: int) -> DataFrame:
        """Lists of the nearest neighbours that ``wanted`` nodes have in other components; ``own`` lists help to find them."""
        lists, known_links = materialize(_merged(start(wanted, seed))), None
        for turn in range(1, most_rounds + 1):
            worst = F.when(F.size("near") < LIST_SIZE, -2.0).otherwise(F.element_at("near", -1)["cosine"])
            known = wanted.join(lists.select("node", worst.alias("worst")), "node", "left").fillna(-2.0, "worst")
            met = (lists if own is None else lists.unionByName(own)).select(
                F.col("node").alias("via"), F.explode(F.concat(F.array("node"), "near.node")).alias("node")).join(known, "node")
            met = met.repartition("via").sortWithinPartitions("via")
            better = met.select("via", "node", "home", "worst", "vector").mapInArrow(_introduce, "node long, other long, cosine double")
            better = better.select("node", F.array(F.struct("cosine", F.col("other").alias("node"))).alias("near"))
            lists = materialize(_merged(lists.unionByName(better)))
            n_links = lists.select(F.sum(F.size(F.filter("near", lambda x: x["cosine"] >= least)))).first()[0] or 0
            if known_links is not None and n_links <= (1 + LEAST_GAIN) * known_links:
                break
            known_links = n_links
            lists = materialize(_merged(lists.unionByName(start(wanted, seed + turn))))
        return lists

    def audit(placed: DataFrame, turn: int) -> DataFrame:
        """Compare about ``AUDITED`` random nodes with all vectors; see ``_join_parts``."""
        share = max(1, math.ceil(n_nodes / AUDITED))
        asked = placed.where(F.pmod(F.xxhash64("node"), F.lit(share)) == turn % share)
        asked = asked.select("node", "vector", F.col("home").alias("part")).toArrow()
        return materialize(placed.select("node", "vector", F.col("home").alias("part")).mapInArrow(_join_parts(asked, least), "a long, b long"))

    n_nodes = nodes.count()
    placed = nodes.select("node", F.col("node").alias("home"), "vector")
    wanted, of_all, own, links, audits = placed, True, None, None, 0
    for turn in itertools.count():
        lists = search(wanted, own, turn * (most_rounds + 1))
        found = lists.select(F.col("node").alias("a"), F.explode("near").alias("x")).where(F.col("x.cosine") >= least).select("a", F.col("x.node").alias("b"))
        links = found if links is None else links.unionByName(found)
        parts = materialize(connected_components(links))
        placed = materialize(nodes.select("node", "vector").join(parts, "node", "left")
                             .select("node", F.coalesce("component", "node").alias("home"), "vector"))
        own = lists if own is None else own.unionByName(lists)
        full = lists.where((F.size("near") == LIST_SIZE) & (F.element_at("near", -1)["cosine"] >= least)).select("node")
        wanted = materialize(placed.join(full, "node"))
        if not wanted.isEmpty():
            of_all = False
            continue
        # A sample that holds all nodes needs no second search.
        if n_nodes > AUDITED and not (of_all and found.isEmpty()):
            wanted, of_all = placed, True
            continue
        checked = audit(placed, audits)
        audits += 1
        links = links.unionByName(checked)
        seen = checked.groupBy("a").agg(F.max((F.col("a") != F.col("b")).cast("int")).alias("missed"))
        linked, missed = seen.agg(F.count(F.lit(1)), F.coalesce(F.sum("missed"), F.lit(0))).first()
        if missed:
            parts = materialize(connected_components(links))
        if missed <= (1 - recall) * linked or n_nodes <= AUDITED:
            break
        wanted = placed = materialize(nodes.select("node", "vector").join(parts, "node", "left")
                                      .select("node", F.coalesce("component", "node").alias("home"), "vector"))

    members = nodes.join(parts, "node")
    blocks = parts.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    member = F.struct("node", "copies", "vector")
    blocked = materialize(members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
                          .groupBy("component", "blocks", "block").agg(F.collect_list(member).alias("members")))
    # Blocks meet in tiles of a grid, so that no key holds all pairs of a large component.
    tile, tiles = F.floor(F.col("block") / TILE), F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / TILE))
    pairs = blocked.select("component", F.col("block").alias("i"), F.col("members").alias("x"), tile.alias("row"), F.explode(tiles).alias("column")).join(
        blocked.select("component", F.col("block").alias("j"), F.col("members").alias("y"), tile.alias("column"), F.explode(tiles).alias("row")),
        ["component", "row", "column"])
    counts = (pairs.select("x", "y", (F.col("i") == F.col("j")).alias("own")).mapInArrow(_count_links(least), "node long, links long")
              .groupBy("node").agg(F.sum("links").alias("links")))

    names = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    placed = parts.join(names, "component").join(counts, "node").select("node", "links", "component_id")
    found = nodes.join(placed, "node", "left").select(
        F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "vec_id").alias("least_id"))
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("least_id"))
    return (rows.join(found, F.col("vector") == F.col("_vector"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
