"""Nearest neighbours within each class, without comparing all its points.

Median cuts divide each class's space into cells of bounded size. A query first searches its own
cell, which bounds how far away its neighbours can be, and is then sent only to the cells whose
points' bounding box lies within that distance. Copies of a point are thinned out before, and a cell
with too many visitors is salted.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cabinwise.operators import arrays, trees
from cabinwise.operators.arrays import to_numpy
from cabinwise.operators.joins import salt_hot_keys
from cabinwise.operators.ordering import first_rows
from cabinwise.operators.sampling import random_key
from cabinwise.sources.tables import literal_table
from cabinwise.workspace import checkpoint, ship_library

# A cell holds at most CELL_POINTS, or as many more as keep the broadcast boxes near MAX_CELLS.
CELL_POINTS = 4096
MAX_CELLS = 1 << 18

# A crowded cell's cuts are placed by this many of its points, with no fewer to either side.
SAMPLED_POINTS = 32_768
MIN_SAMPLED_POINTS = 16

VISITS_PER_TASK = 100_000
ROUTED_QUERIES = 1024

# The distances of so many queries to a cell's points fit a processor's cache.
COMPARED_QUERIES = 64

NODE = trees.node_type("f8")
VISIT = "id bigint, label int, point array<float>, cell bigint, radius double"
FINDS = f"{VISIT}, distances array<double>, neighbors array<bigint>"


def _located(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id", "label", col("features").cast("array<float>").alias("point")
    )


def _subdivide(
    node: np.ndarray, points: np.ndarray, small_enough: float
) -> Iterator[np.ndarray]:
    """Halve the points along their widest feature, again and again."""
    feature = (points - points[0]).var(axis=0).argmax()
    values = np.sort(points[:, feature])
    steps = np.flatnonzero(np.diff(values))
    if len(points) > small_enough and len(steps) and node["depth"][0] < trees.MAX_DEPTH:
        step = steps[np.abs(steps + 1 - len(values) / 2).argmin()]
        cut = values[step : step + 2].mean()
        node["feature"], node["cut"] = feature, cut
        left, right = np.split(trees.new_children(node), 2)
        yield from _subdivide(left, points[points[:, feature] <= cut], small_enough)
        yield from _subdivide(right, points[points[:, feature] > cut], small_enough)
    yield node


def _cut_cells(
    placed: DataFrame, nodes: np.ndarray, crowded: Mapping[int, int], capacity: int
) -> np.ndarray:
    """The tree of cuts after each of the `crowded` cells, given with its size, has been divided.

    The `capacity` leaves room for no more than MAX_CELLS / 2 crowded cells to be broadcast.
    """
    names = nodes[["tree", "path", "depth"]]
    rows = ((cell, size, *names[cell].tolist()) for cell, size in crowded.items())
    schema = "cell bigint, size bigint, tree int, path bigint, depth tinyint"

    def cut_cell(sample: pa.Table) -> pa.Table:
        points = to_numpy(sample.sort_by("id")["point"]).astype(float)
        sampled_share = len(points) / sample["size"][0].as_py()
        small_enough = max(capacity / 2 * sampled_share, 2 * MIN_SAMPLED_POINTS)
        parts = _subdivide(
            arrays.table_to_records(sample.slice(0, 1), NODE), points, small_enough
        )
        return arrays.records_to_table(trees.joined(list(parts)))

    cuts = (
        placed.join(broadcast(literal_table(placed.sparkSession, rows, schema)), "cell")
        .filter(pmod(random_key("cells", "path", "id"), "size") < SAMPLED_POINTS)
        .withColumn("feature", lit(trees.LEAF))
        .groupBy("cell")
        .applyInArrow(cut_cell, arrays.schema_of(NODE))
    )
    return trees.grafted(nodes, arrays.table_to_records(cuts.toArrow(), NODE))


def _with_cell(points: DataFrame, cuts: Broadcast) -> DataFrame:
    @arrow_udf("bigint")
    def cell(label: pa.Array, point: pa.Array) -> pa.Array:
        router = cuts.value
        start = router.roots[to_numpy(label)]
        return pa.array(router.descend(to_numpy(point), np.arange(len(point)), start))

    return points.withColumn("cell", cell("label", "point"))


def _closest(visitors: pa.Table, residents: pa.Table, count: int) -> pa.Table:
    """The visitors that find a resident within their `radius`, with their closest ones.

    The residents come ordered by id. A visitor stops at its first find beyond its radius.
    """
    ids = to_numpy(residents["resident"])
    points = to_numpy(residents["at"]).astype(float)
    visitor_ids, queries, radius = (
        to_numpy(visitors[name]) for name in ("id", "point", "radius")
    )
    half_norms = (points**2).sum(axis=1) / 2
    axes = points.T.copy()
    own_place = np.searchsorted(ids, visitor_ids).clip(max=len(ids) - 1)
    found = np.zeros((len(queries), count), int)
    distances = np.full((len(queries), count), np.inf)
    for start in range(0, len(queries), COMPARED_QUERIES):
        who = np.arange(start, min(start + COMPARED_QUERIES, len(queries)))
        nearness = queries[who].astype(float) @ axes
        nearness -= half_norms
        at_home = np.flatnonzero(ids[own_place[who]] == visitor_ids[who])
        nearness[at_home, own_place[who[at_home]]] = -np.inf
        for place in range(count):
            lines = np.arange(len(who))
            best = nearness.argmax(axis=1)
            apart = ((points[best] - queries[who]) ** 2).sum(axis=1)
            apart[~(nearness[lines, best] > -np.inf)] = np.inf
            found[who, place], distances[who, place], nearness[lines, best] = (
                best,
                apart,
                -np.inf,
            )
            if not (within := apart < radius[who]).all():
                who, nearness = who[within], nearness[within]
    return (
        visitors.append_column("distances", arrays.to_arrow(distances))
        .append_column("neighbors", arrays.to_arrow(ids[found]))
        .filter(distances[:, 0] < radius)
    )


def _bounding_boxes(placed: DataFrame, router: trees.Router) -> np.ndarray:
    """The lowest and the highest corner of the points beneath each node of the cuts."""

    def corners(cell: pa.Table) -> pa.Table:
        points = to_numpy(cell["point"])
        box = np.concatenate([points.min(axis=0), points.max(axis=0)])
        return pa.table({"cell": cell["cell"][:1], "box": arrays.to_arrow(box[None])})

    cells = (
        placed.groupBy("cell")
        .applyInArrow(corners, "cell bigint, box array<float>")
        .toArrow()
    )
    filled = to_numpy(cells["box"]).reshape(cells.num_rows, 2, -1)
    boxes = np.full(
        (len(router.left), *filled.shape[1:]), [[np.inf], [-np.inf]], np.float32
    )
    boxes[to_numpy(cells["cell"])] = filled
    for node in np.flatnonzero(router.left != np.arange(len(boxes)))[::-1]:
        children = boxes[router.left[node] :][:2]
        boxes[node] = children[:, 0].min(axis=0), children[:, 1].max(axis=0)
    return boxes


def _cells_in_reach(
    router: trees.Router, boxes: np.ndarray, home: pa.RecordBatch, reach: float
) -> pa.RecordBatch:
    """Visits to the other cells that lie within `reach` times a query's farthest find at home."""
    ids, labels, points, own = (
        to_numpy(home[name]) for name in ("id", "label", "point", "cell")
    )
    radius = to_numpy(home["distances"]).max(axis=1)
    query = np.arange(len(ids))
    node = router.roots[labels]
    visits = []
    while len(query):
        at = points.take(query, axis=0)
        box = boxes.take(node, axis=0)
        gaps = np.subtract(
            np.minimum(np.maximum(at, box[:, 0]), box[:, 1]), at, dtype=float
        )
        near = (np.einsum("ij,ij->i", gaps, gaps) < reach**2 * radius[query]) & (
            node != own[query]
        )
        query, node = query[near], node[near]
        arrived = router.left[node] == node
        visits.append((query[arrived], node[arrived]))
        query = query[~arrived].repeat(2)
        node = (router.left[node[~arrived], None] + (0, 1)).ravel()
    who, cell = np.hstack(visits)
    return arrays.batch_of(
        id=ids[who], label=labels[who], point=points[who], cell=cell, radius=radius[who]
    )


@dataclass(frozen=True)
class NeighborIndex:
    """Points in cells, ready to give each query its `count` nearest ones with the same label.

    Points and queries have a unique `id`, a `label` from 0 and an array of `features`. Distances
    are Euclidean, between the features in single precision, and are passed on as their squares.
    """

    cuts: Broadcast
    boxes: Broadcast
    residents: DataFrame
    count: int

    @classmethod
    def build(
        cls, points: DataFrame, sizes: Mapping[int, int], count: int
    ) -> "NeighborIndex":
        """Cut crowded cells until none is left. `sizes` counts each label's points."""
        context = points.sparkSession.sparkContext
        ship_library(points.sparkSession)

        # Of equal points one more than `count` are enough: any others could only tie with them.
        # The hash only speeds up the sort that brings them together.
        equal = [xxhash64("point"), "label", "point"]
        distinct = checkpoint(first_rows(_located(points), equal, ["id"], count + 1))

        capacity = max(CELL_POINTS, 2 * sum(sizes.values()) // MAX_CELLS)
        nodes = trees.new_roots(range(max(sizes) + 1), NODE)
        cuts = context.broadcast(trees.Router.of(nodes))
        placed = distinct.withColumn("cell", col("label").cast("bigint"))
        crowded = {label: size for label, size in sizes.items() if size > capacity}
        while crowded:
            nodes = _cut_cells(placed, nodes, crowded, capacity)
            cuts = context.broadcast(trees.Router.of(nodes))
            placed = checkpoint(_with_cell(distinct, cuts))
            full = (
                placed.groupBy("cell").count().filter(col("count") > capacity).collect()
            )
            crowded = {
                cell: size
                for cell, size in full
                if nodes["depth"][cell] < trees.MAX_DEPTH
            }
        residents = placed.select(
            "cell", col("id").alias("resident"), col("point").alias("at")
        )
        return cls(
            cuts,
            context.broadcast(_bounding_boxes(placed, cuts.value)),
            residents,
            count,
        )

    def _search(self, visits: DataFrame) -> DataFrame:
        count = self.count

        def search_cell(visitors: pa.Table, residents: pa.Table) -> pa.Table:
            if not visitors.num_rows:
                return pa.table({})
            visitors = visitors.drop_columns("_salt").sort_by("id")
            finds = _closest(visitors, residents.sort_by("resident"), count)
            return finds if finds.num_rows else pa.table({})

        residents, visits = salt_hot_keys(
            self.residents, visits, "cell", col("id"), VISITS_PER_TASK
        )
        cells = visits.groupBy("cell", "_salt").cogroup(
            residents.groupBy("cell", "_salt")
        )
        return cells.applyInArrow(search_cell, FINDS)

    def plan_visits(
        self, queries: DataFrame, reach: float
    ) -> tuple[DataFrame, DataFrame]:
        """What the queries find in their own cells, and their visits to others; both stored."""
        cuts, boxes = self.cuts, self.boxes

        def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROUTED_QUERIES):
                    step = batch.slice(start, ROUTED_QUERIES)
                    yield _cells_in_reach(cuts.value, boxes.value, step, reach)

        at_home = _with_cell(_located(queries), cuts).withColumn("radius", lit(np.inf))
        home = checkpoint(self._search(checkpoint(at_home)))
        return home, checkpoint(home.mapInArrow(travel, VISIT))

    def nearest(self, queries: DataFrame, reach: float = 1.0) -> DataFrame:
        """Each query's `neighbors`, the nearest first; no row if it is alone with its label.

        The search is exact at a `reach` of 1. A shorter one visits far fewer cells, and can miss
        only a neighbour that is at least `reach` times as far away as the last one found.
        """
        home, visits = self.plan_visits(queries, reach)
        away = self._search(visits)
        finds = (
            home.unionByName(away)
            .select("id", inline(arrays_zip("distances", "neighbors")), "radius")
            .filter(col("distances") < col("radius"))
        )
        ranked = sort_array(collect_list(struct("distances", "neighbors")))
        nearest = first_rows(finds, ["id"], ["distances", "neighbors"], self.count)
        return nearest.groupBy("id").agg(ranked["neighbors"].alias("neighbors"))
