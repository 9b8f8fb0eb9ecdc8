"""How regions lie to each other: shared borders, overlaps, lighter maps and clusters of jobs.

Boundary layers are multipolygons in projected metres. Neighbouring regions store their common
border vertex by vertex, so equal vertices and equal lines between them tell what is shared.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netscope.config import DEFAULT, ReportConfig
from netscope.plans.boundaries import LAYERS
from netscope.plans.population import employment
from netscope.sources.boundaries import MULTIPOLYGON, read_layer

GRID = 50_000.0  # metres; side of the cells that bring overlapping regions together
LEAST_OVERLAP = 1.0  # square metres
NEAREST = 8
HIGH = 1.96


def region_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of SA2s with a common border, in both directions, and its length.

    Every line between two vertices of a ring is a piece of border, equal to another whichever
    way it runs. Pieces are gathered by their ends, so no two regions are ever compared.
    """
    rings = read_layer(spark, data_dir, "sa2").select("region", F.explode(F.flatten("geometry")).alias("ring"))
    ends = F.expr("""inline(transform(sequence(1, size(ring) - 1), i -> struct(
        struct(ring[i - 1][0] + 0D AS x, ring[i - 1][1] + 0D AS y) AS p, struct(ring[i][0] + 0D AS x, ring[i][1] + 0D AS y) AS q)))""")
    pieces = rings.filter("size(ring) > 1").select("region", ends).filter("p != q").select(
        "region", F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q"))
    shared = pieces.groupBy("p", "q").agg(F.collect_set("region").alias("regions")).filter("size(regions) > 1")
    length = F.sqrt(F.pow(F.col("p.x") - F.col("q.x"), 2) + F.pow(F.col("p.y") - F.col("q.y"), 2))
    return (shared.select(length.alias("metres"), F.explode("regions").alias("region"), "regions")
            .select("region", F.explode("regions").alias("neighbour"), "metres").filter("region != neighbour")
            .groupBy("region", "neighbour").agg((F.sum("metres") / 1000).alias("border_km")))


REGION_NEIGHBOURS_SQL = """
WITH polygons AS (SELECT SA22018__1 AS region, unnest(geometry) AS polygon FROM sa2_layer),
rings AS (SELECT region, unnest(polygon) AS ring FROM polygons),
lines AS (SELECT region, ring, unnest(range(1, len(ring))) AS i FROM rings),
ends AS (SELECT region, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2 FROM lines),
pieces AS (
  SELECT DISTINCT region, CASE WHEN (x1, y1) < (x2, y2) THEN (x1, y1, x2, y2) ELSE (x2, y2, x1, y1) END AS piece,
         sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2) AS metres
  FROM ends WHERE x1 != x2 OR y1 != y2)
SELECT a.region, b.region AS neighbour, sum(a.metres) / 1000 AS border_km
FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.region != b.region GROUP BY ALL"""


def _whole_regions(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    """One row per region name: all of its polygons, and the box around them."""
    rows = read_layer(spark, data_dir, layer).groupBy("region").agg(F.flatten(F.collect_list("geometry")).alias("polygons"))
    axis = "transform(flatten(flatten(polygons)), v -> v[{}])"
    return rows.select("region", "polygons", *[
        F.expr(f"{end}({axis.format(i)})").alias(f"{name}_{end[-3:]}") for i, name in enumerate("xy") for end in ("array_min", "array_max")])


def _edges(polygons: list) -> tuple[np.ndarray, list[list[int]]]:
    """Lines of all rings as (ring, x1, y1, x2, y2), and each polygon's rings."""
    lines, owners, n = [np.empty((0, 5))], [], 0
    for polygon in polygons:
        owners.append([])
        for ring in polygon:
            v = np.array(ring, float).reshape(-1, 2)
            v = v if len(v) and (v[0] == v[-1]).all() else np.concatenate([v, v[:1]])
            lines.append(np.column_stack([np.full(max(0, len(v) - 1), n), v[:-1], v[1:]]))
            owners[-1].append(n)
            n += 1
    return np.concatenate(lines), owners


def _crossing_heights(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where lines of ``a`` and ``b`` cross, as y."""
    found = [np.empty(0)]
    for _, x1, y1, x2, y2 in a:
        near = b[(np.minimum(b[:, 1], b[:, 3]) <= max(x1, x2)) & (np.maximum(b[:, 1], b[:, 3]) >= min(x1, x2))
                 & (np.minimum(b[:, 2], b[:, 4]) <= max(y1, y2)) & (np.maximum(b[:, 2], b[:, 4]) >= min(y1, y2))]
        dx, dy = near[:, 3] - near[:, 1], near[:, 4] - near[:, 2]
        across = (x2 - x1) * dy - (y2 - y1) * dx
        with np.errstate(divide="ignore", invalid="ignore"):
            t = ((near[:, 1] - x1) * dy - (near[:, 2] - y1) * dx) / across
        found.append(y1 + t[(across != 0) & (t >= 0) & (t <= 1)] * (y2 - y1))
    return np.concatenate(found)


def common_area(a: list, b: list) -> tuple[float, float]:
    """Area of the polygons ``a``, and of what they have in common with ``b``.

    A point is in a polygon if it is inside the first ring and none of the others. Between the
    heights at which rings turn or cross, widths change evenly, so the width half-way up each
    such slab gives its exact area.
    """
    first, polygons = _edges(a)
    if not len(first):
        return 0.0, 0.0
    second, others = _edges(b)
    second[:, 0] += sum(map(len, polygons))
    others = [[r + sum(map(len, polygons)) for r in rings] for rings in others]
    low, high = first[:, [2, 4]].min(), first[:, [2, 4]].max()
    left, right = first[:, [1, 3]].min(), first[:, [1, 3]].max()
    second = second[(np.maximum(second[:, 2], second[:, 4]) >= low) & (np.minimum(second[:, 2], second[:, 4]) <= high)]
    lines = np.concatenate([first, second])
    close = lines[(np.maximum(lines[:, 1], lines[:, 3]) >= left) & (np.minimum(lines[:, 1], lines[:, 3]) <= right)]
    cuts = np.unique(np.concatenate([close[:, 2], close[:, 4], _crossing_heights(close, close)]))
    cuts = np.unique(np.clip(cuts, low, high))
    lines = lines[lines[:, 2] != lines[:, 4]]
    middle, height = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    bottom, top = np.minimum(lines[:, 2], lines[:, 4]), np.maximum(lines[:, 2], lines[:, 4])
    start, end = np.searchsorted(middle, bottom), np.searchsorted(middle, top)
    line = np.repeat(np.arange(len(lines)), end - start)
    slab = np.arange(len(line)) - np.repeat(np.cumsum(end - start) - (end - start), end - start) + np.repeat(start, end - start)
    ring, x1, y1, x2, y2 = lines[line].T
    x = x1 + (middle[slab] - y1) / (y2 - y1) * (x2 - x1)
    order = np.lexsort((x, slab))
    ring, x, slab = ring[order], x[order], slab[order]

    def inside(shapes: list[list[int]]) -> np.ndarray:
        """Whether the stretch to the right of each crossing is inside; rings cross every slab an even number of times."""
        out = np.zeros(len(x), bool)
        for rings in shapes:
            odd = [np.cumsum(ring == r) % 2 == 1 for r in rings]
            if odd:
                out |= odd[0] & ~np.logical_or.reduce([np.zeros(len(x), bool), *odd[1:]])
        return out

    area = np.diff(x, append=x[-1:]) * height[slab]
    own = inside(polygons)
    return float(area[own].sum()), float(area[own & inside(others)].sum())


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area that each SA2 has in each council, and its share of the SA2.

    Boxes around regions are laid over a grid, and regions that meet in a cell are compared once:
    in the cell that holds the lower left corner of what their boxes have in common.
    """
    def on_grid(layer: str, prefix: str) -> DataFrame:
        regions = _whole_regions(spark, data_dir, layer).filter("x_max > x_min AND y_max > y_min")
        cells = [F.explode(F.sequence(*[F.floor(F.col(f"{axis}_{end}") / GRID) for end in ("min", "max")])).alias(axis) for axis in "xy"]
        return regions.select("*", cells[0]).select("*", cells[1]).select(
            "x", "y", *[F.col(c).alias(f"{prefix}_{c}") for c in regions.columns])

    pairs = on_grid("sa2", "a").join(on_grid("regional_council", "b"), ["x", "y"]).filter(" AND ".join(
        f"a_{i}_min < b_{i}_max AND b_{i}_min < a_{i}_max AND {i} = floor(greatest(a_{i}_min, b_{i}_min) / {GRID}D)" for i in "xy"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [common_area(a, b) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array([f[i] for f in found], pa.float64()) for i in (0, 1))],
                                             ["sa2", "council", "whole", "common"])

    areas = pairs.select("a_region", "b_region", "a_polygons", "b_polygons").mapInArrow(
        measure, "sa2 string, council string, whole double, common double")
    return areas.filter(F.col("common") > LEAST_OVERLAP).select(
        "sa2", "council", (F.col("common") / 1e6).alias("area_km2"), F.least(F.lit(1.0), F.col("common") / F.col("whole")).alias("share"))


def simplified_borders(borders: list[list[tuple]], rings: list[tuple[set[int], int]], tolerance: float) -> set[tuple]:
    """Vertices that can go from ``borders``, which all run between the same ends.

    The vertex whose loss changes the border least goes first, as long as every dropped vertex
    stays within ``tolerance`` of the line in its place. ``rings`` names the borders of each ring
    made of these alone, and how many different ends it has; such a ring keeps three vertices.
    """
    left = [(own, ends + sum(len(borders[b]) - 2 for b in own)) for own, ends in rings]
    count = [n for _, n in left]
    before = [list(range(-1, len(b) - 1)) for b in borders]
    after = [list(range(1, len(b) + 1)) for b in borders]
    gone, waiting = set(), []

    def cost(b: int, i: int) -> float:
        p, q, border = before[b][i], after[b][i], borders[b]
        (x, y), (u, v) = border[p], border[q]
        u, v = u - x, v - y
        square, worst = u * u + v * v, 0.0
        for j in range(p + 1, q):
            s, t = border[j][0] - x, border[j][1] - y
            along = min(1.0, max(0.0, (s * u + t * v) / square)) if square else 0.0
            worst = max(worst, math.hypot(s - along * u, t - along * v))
        return worst

    for b, border in enumerate(borders):
        for i in range(1, len(border) - 1):
            heapq.heappush(waiting, (cost(b, i), b, i))
    current = {(b, i): c for c, b, i in waiting}
    while waiting:
        c, b, i = heapq.heappop(waiting)
        if c > tolerance:
            break
        if current.get((b, i)) != c or any(b in own and count[r] <= 3 for r, (own, _) in enumerate(left)):
            continue
        del current[b, i]
        gone.add(borders[b][i])
        for r, (own, _) in enumerate(left):
            count[r] -= b in own
        p, q = before[b][i], after[b][i]
        after[b][p], before[b][q] = q, p
        for j in (p, q):
            if (b, j) in current:
                current[b, j] = cost(b, j)
                heapq.heappush(waiting, (current[b, j], b, j))
    return gone


def _borders_of_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split rings at their fixed vertices: (layer, ends, border, ring), the ring only where no third
    fixed vertex keeps it open."""
    for batch in batches:
        rows = []
        for layer, ring, vertices in zip(*(c.to_pylist() for c in batch.columns)):
            vertices = sorted((v["at"], (v["x"], v["y"]), v["fixed"]) for v in vertices)
            points = [p for _, p, _ in vertices] + [vertices[0][1]]
            cuts = [i for i, (_, _, fixed) in enumerate(vertices) if fixed] + [len(vertices)]
            ends = {points[i] for i in cuts}
            for i, j in zip(cuts, cuts[1:]):
                border = min(points[i:j + 1], points[i:j + 1][::-1])
                if j - i > 1 or len(ends) < 3:
                    rows.append((layer, [c for p in sorted({border[0], border[-1]}) for c in p], [c for p in border for c in p],
                                 ring if len(ends) < 3 else None, len(ends)))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.string(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.string(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["layer", "ends", "border", "ring", "n_ends"])


def simplified_boundaries(spark: SparkSession, data_dir: str, tolerance: float = 100.0) -> DataFrame:
    """Both layers with fewer vertices, as (layer, region, geometry in metres), order kept.

    Vertices at which borders meet stay, as do the first ones of rings. What lies between two of
    them is a border that the regions on both sides share; it is simplified once for all of them,
    so that they still meet without gaps. Dropped vertices lie within ``tolerance`` metres of
    the line in their place, and no other could go.
    """
    layers = read_layer(spark, data_dir, LAYERS[0]).unionByName(read_layer(spark, data_dir, LAYERS[1])).withColumn(
        "row", F.monotonically_increasing_id())
    polygons = layers.select("layer", "row", F.posexplode("geometry").alias("polygon", "rings"))
    rings = polygons.select("layer", "row", "polygon", F.posexplode("rings").alias("number", "ring")).filter("size(ring) > 1").select(
        "layer", "row", F.concat_ws("/", "row", "polygon", "number").alias("id"), F.expr("slice(ring, 1, size(ring) - 1)").alias("ring"))
    vertices = rings.select("layer", "row", "id", F.expr("""inline(transform(ring, (v, i) -> struct(
        i AS at, v[0] + 0D AS x, v[1] + 0D AS y, array_sort(array(ring[(i + size(ring) - 1) % size(ring)], ring[(i + 1) % size(ring)])) AS beside)))"""))
    place = Window.partitionBy("layer", "x", "y")
    fixed = (F.min("at").over(place) == 0) | (F.min("beside").over(place) != F.max("beside").over(place))
    marked = vertices.select("layer", "row", "id", "at", "x", "y", fixed.alias("fixed"))
    borders = marked.groupBy("layer", "id").agg(F.collect_list(F.struct("at", "x", "y", "fixed")).alias("vertices")).mapInArrow(
        _borders_of_rings, "layer string, ends array<double>, border array<double>, ring string, n_ends int")

    def simplify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for layer, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                numbers, own = {}, {}
                for row in found:
                    border = tuple(zip(row["border"][::2], row["border"][1::2]))
                    number = numbers.setdefault(border, len(numbers))
                    if row["ring"] is not None:
                        own.setdefault(row["ring"], (set(), row["n_ends"]))[0].add(number)
                gone = simplified_borders(list(numbers), list(own.values()), tolerance)
                out += [(layer, x, y) for x, y in gone]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate((pa.string(), pa.float64(), pa.float64()))],
                                             ["layer", "x", "y"])

    dropped = borders.groupBy("layer", "ends").agg(F.collect_set(F.struct("border", "ring", "n_ends")).alias("found")).select(
        "layer", "found").mapInArrow(simplify, "layer string, x double, y double")
    by_row = marked.select("layer", "row", "x", "y").join(dropped, ["layer", "x", "y"]).groupBy("row").agg(
        F.collect_set(F.array("x", "y")).alias("gone"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for geometry, gone in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                gone = set(map(tuple, gone or ()))
                out.append(geometry and [[[v for v in ring if tuple(v) not in gone] for ring in polygon] for polygon in geometry])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, batch.column(2).type)], ["layer", "region", "geometry"])

    return layers.join(by_row, "row", "left").select("layer", "region", "geometry", "gone").mapInArrow(
        rebuild, f"layer string, region string, geometry {MULTIPOLYGON}")


def job_clusters(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Local score of employment around every SA2, and whether it is part of a cluster.

    The score compares the employment of a region and of those nearest to it with what as many
    regions drawn at random would have (Getis and Ord's local statistic). All centres go to every
    task as one array; a layer has some hundreds or thousands of regions.
    """
    rings = read_layer(spark, data_dir, "sa2").select("region", F.explode("geometry").alias("polygon")).select(
        "region", F.expr("polygon[0]").alias("ring")).filter("size(ring) > 2")
    # Sums over the triangles that a ring's lines form with its first vertex.
    turned = rings.select("region", F.expr("""aggregate(sequence(1, size(ring) - 2), struct(0D AS a, 0D AS x, 0D AS y), (s, i) -> struct(
        s.a + ((ring[i][0] - ring[0][0]) * (ring[i + 1][1] - ring[0][1]) - (ring[i + 1][0] - ring[0][0]) * (ring[i][1] - ring[0][1])) AS a,
        s.x + ((ring[i][0] - ring[0][0]) * (ring[i + 1][1] - ring[0][1]) - (ring[i + 1][0] - ring[0][0]) * (ring[i][1] - ring[0][1]))
            * (ring[i][0] + ring[i + 1][0] - 2 * ring[0][0]) / 3 AS x,
        s.y + ((ring[i][0] - ring[0][0]) * (ring[i + 1][1] - ring[0][1]) - (ring[i + 1][0] - ring[0][0]) * (ring[i][1] - ring[0][1]))
            * (ring[i][1] + ring[i + 1][1] - 2 * ring[0][1]) / 3 AS y))""").alias("s"), F.expr("ring[0]").alias("o"))
    area = F.abs("s.a")
    centres = turned.filter("s.a != 0").groupBy("region").agg(F.sum(area).alias("area"), *[
        (F.sum(area * (F.col("o")[i] + F.col(f"s.{c}") / F.col("s.a"))) / F.sum(area)).alias(c) for i, c in enumerate("xy")])
    everyone = centres.agg(F.collect_list(F.struct("region", "x", "y")).alias("all"))
    around = centres.join(F.broadcast(everyone)).select("region", F.explode(F.expr(f"""array_append(transform(slice(array_sort(transform(
        filter(all, o -> o.region != region), o -> struct((o.x - x) * (o.x - x) + (o.y - y) * (o.y - y) AS d, o.region AS near))),
        1, {NEAREST}), o -> o.near), region)""")).alias("near"))
    jobs = employment(spark, data_dir, cfg)
    scenarios = jobs.select("scenario").distinct()
    jobs = jobs.filter("boundary = 'sa2' AND region IS NOT NULL").select("scenario", F.col("region").alias("near"), "value")
    # Every scenario has every region: the small list of scenarios is one more array.
    listed = scenarios.agg(F.collect_list("scenario").alias("scenarios"))
    grid = around.join(F.broadcast(listed)).select(F.explode("scenarios").alias("scenario"), "region", "near")
    value = F.coalesce(F.col("value"), F.lit(0.0))
    totals = grid.join(jobs, ["scenario", "near"], "left").groupBy("scenario", "region").agg(
        F.sum(value).alias("total"), F.sum(F.when(F.col("near") == F.col("region"), value)).alias("employment"))
    moments = totals.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("n"), F.avg("employment").alias("m"), F.stddev_pop("employment").alias("s"))
    k = NEAREST + 1
    score = F.expr(f"CASE WHEN s > 0 AND n > {k} THEN (total - {k} * m) / (s * sqrt(({k} * n - {k * k}) / (n - 1))) END")
    return totals.join(F.broadcast(moments), "scenario").select("scenario", "region", "employment", score.alias("score")).withColumn(
        "cluster", F.expr(f"CASE WHEN score >= {HIGH} THEN 'high' WHEN score <= -{HIGH} THEN 'low' END"))
