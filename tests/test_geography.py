"""Neighbours, overlaps, lighter borders and clusters on small made-up maps, by plainer means."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from builders import write_tables
from frames import assert_same_rows, data_dir, duckdb_frame
from netscope.plans import geography
from netscope.plans.population import employment


def box(x1, y1, x2, y2):
    return [[x1, y1], [x2, y1], [x2, y2], [x1, y2], [x1, y1]]


def floats(geometry):
    return [[[[float(c) for c in v] for v in ring] for ring in polygon] for polygon in geometry]


def sa2(*regions):
    return [(str(i), name, floats(geometry)) for i, (name, geometry) in enumerate(regions)]


def test_neighbours_share_pieces_of_border(spark, scratch):
    write_tables(spark, scratch, {"sa2_layer": sa2(
        ("A", [[box(0, 0, 3000, 3000), box(1000, 1000, 2000, 2000)]]), ("hole", [[box(1000, 1000, 2000, 2000)[::-1]]]),
        ("B", [[box(3000, 0, 6000, 3000)]]), ("B", [[box(3000, 0, 6000, 3000)]]), ("corner", [[box(6000, 3000, 7000, 4000)]]),
        ("half", [[box(6000, 0, 7000, 1500)]]))})
    rows = sorted(tuple(r) for r in geography.region_neighbours(spark, scratch).collect())
    assert rows == [("A", "B", 3.0), ("A", "hole", 4.0), ("B", "A", 3.0), ("hole", "A", 4.0)]
    expected = duckdb_frame(geography.REGION_NEIGHBOURS_SQL, scratch).sort_values(["region", "neighbour"])
    assert [tuple(r) for r in expected.itertuples(index=False)] == rows


def test_neighbours_match_sql(spark):
    expected = duckdb_frame(geography.REGION_NEIGHBOURS_SQL, data_dir("odd"))
    assert_same_rows(geography.region_neighbours(spark, data_dir("odd")).toPandas(), expected, float_cols=["border_km"])


def covered(geometry, n):
    """Unit cells of an n x n square that polygons of whole-number boxes cover."""
    x, y = np.meshgrid(np.arange(n) + 0.5, np.arange(n) + 0.5)
    inside = lambda r: (r[0][0] < x) & (x < r[2][0]) & (r[0][1] < y) & (y < r[2][1])
    return np.logical_or.reduce([inside(p[0]) & ~np.logical_or.reduce([inside(h) for h in p[1:]] or [x < 0]) for p in geometry])


def random_boxes(rng):
    def one():
        x, y = rng.randrange(9), rng.randrange(9)
        return box(x, y, rng.randrange(x + 1, 11), rng.randrange(y + 1, 11))
    return floats([[one() for _ in range(rng.randrange(1, 4))] for _ in range(rng.randrange(1, 4))])


def test_common_area_of_boxes_with_holes():
    rng = random.Random(1)
    for _ in range(300):
        a, b = random_boxes(rng), random_boxes(rng)
        expected = covered(a, 12).sum(), (covered(a, 12) & covered(b, 12)).sum()
        assert geography.common_area(a, b) == pytest.approx(expected, abs=1e-9)


def test_common_area_of_triangles_adds_up():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([[[[rng.uniform(0, 9), rng.uniform(0, 9)] for _ in range(3)]] for _ in range(2)] for _ in "ab")
        (own, common), (other, again), (both, _) = (geography.common_area(p, q) for p, q in ((a, b), (b, a), (a + b, [])))
        assert common == pytest.approx(again) and own + other - common == pytest.approx(both)
        assert geography.common_area(a, a) == pytest.approx((own, own))


def test_overlap_of_regions(spark, scratch):
    km = lambda *c: box(*(1000 * x for x in c))
    tables = write_tables(spark, scratch, {
        "sa2_layer": sa2(("in two", [[km(90, 0, 110, 10)]]), ("twice", [[km(0, 0, 10, 10)]]), ("twice", [[km(5, 0, 15, 10)]]),
                         ("outside", [[km(900, 900, 901, 901)]]), ("touches", [[km(200, 0, 210, 10)]]), ("flat", [])),
        "council_layer": [(c, n, floats(g)) for c, n, g in [("1", "W", [[km(0, 0, 100, 200)]]), ("2", "E", [[km(100, -50, 200, 300), km(105, 1, 106, 2)]])]]})
    rows = {(r.sa2, r.council): (round(r.area_km2, 6), round(r.share, 6)) for r in geography.region_overlap(spark, tables).collect()}
    assert rows == {("in two", "W"): (100, 0.5), ("in two", "E"): (99, 0.495), ("twice", "W"): (150, 1)}


def wiggly_map(rng, n=4, size=1000.0):
    """An n x n map whose regions share crooked borders; every other one is stored the other way round."""
    corner = {(i, j): (i * size + rng.uniform(-99, 99), j * size + rng.uniform(-99, 99)) for i in range(n + 1) for j in range(n + 1)}

    def line(a, b):
        if (b, a) in lines:
            return lines[b, a][::-1]
        if (a, b) not in lines:
            (x, y), (u, v) = corner[a], corner[b]
            steps = [k / 12 for k in range(1, 12)]
            lines[a, b] = [(x, y)] + [(x + t * (u - x) + rng.uniform(-90, 90), y + t * (v - y) + rng.uniform(-90, 90)) for t in steps] + [(u, v)]
        return lines[a, b]

    lines, regions = {}, []
    for i in range(n):
        for j in range(n):
            turn = [(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1), (i, j)]
            ring = [v for a, b in zip(turn, turn[1:]) for v in line(a, b)[:-1]]
            k = rng.randrange(len(ring)) if rng.random() < 0.3 else 0
            ring = ring[k:] + ring[:k + 1]
            regions.append((f"r{i}{j}", [[ring[::-1] if (i + j) % 2 else ring]]))
    return regions


def circle(x, y, r, n, turn=0):
    points = [(x + r * math.cos(2 * math.pi * (k + turn) / n), y + r * math.sin(2 * math.pi * (k + turn) / n)) for k in range(n)]
    return points + points[:1]


def from_line(p, a, b):
    d = (b[0] - a[0], b[1] - a[1])
    square = d[0] ** 2 + d[1] ** 2
    t = min(1, max(0, ((p[0] - a[0]) * d[0] + (p[1] - a[1]) * d[1]) / square)) if square else 0
    return math.dist(p, (a[0] + t * d[0], a[1] + t * d[1]))


def follows_rules(rings, kept, tolerance=100.0):
    """Whether a layer's rings may be cut to the vertices ``kept``."""
    for ring in rings:
        left = [i for i, v in enumerate(ring) if v in kept]
        if left[0] or left[-1] != len(ring) - 1 or len({ring[i] for i in left}) < min(3, len(set(ring))):
            return False
        if any(from_line(ring[k], ring[i], ring[j]) > tolerance for i, j in zip(left, left[1:]) for k in range(i + 1, j)):
            return False
    return True


def check_simplified(before, after):
    rings = [[tuple(v) for v in ring] for g in before for polygon in g for ring in polygon]
    new = [[tuple(v) for v in ring] for g in after for polygon in g for ring in polygon]
    kept = {v for ring in new for v in ring}
    assert new == [[v for v in ring if v in kept] for ring in rings] and follows_rules(rings, kept)
    beside = defaultdict(set)
    for ring in rings:
        for i, v in enumerate(ring[:-1]):
            beside[v].add(tuple(sorted((ring[i - 1] if i else ring[-2], ring[i + 1]))))
    fixed = {v for v, sides in beside.items() if len(sides) > 1} | {ring[0] for ring in rings}
    assert fixed <= kept
    where = defaultdict(list)
    for ring in rings:
        for v in set(ring):
            where[v].append(ring)
    for v in kept - fixed:
        assert not follows_rules(where[v], kept - {v}), f"{v} could go as well"
    return len(beside), len(kept)


def test_lighter_borders_keep_the_rules(spark, scratch):
    regions = wiggly_map(random.Random(4))
    regions += [("island", [[circle(9000, 0, 60, 20)], [circle(9000, 900, 400, 50), circle(9000, 900, 90, 9)]]),
                ("lake", [[circle(9000, 900, 90, 9)[::-1]], [box(7000, 0, 7001, 1)]]), regions[0], ("none", [])]
    half = circle(0, 9000, 80, 16)
    regions += [("left half", [[half[:9] + half[:1]]]), ("right half", [[half[8:] + half[8:9]]])]
    write_tables(spark, scratch, {"sa2_layer": sa2(*regions), "council_layer": sa2(("C", [[circle(0, 0, 9000, 700)]]))})
    out = geography.simplified_boundaries(spark, scratch).collect()
    for layer, source in (("sa2", "sa2_layer"), ("regional_council", "council_layer")):
        stored = sorted((r[1], r[2]) for r in spark.read.parquet(f"{scratch}/{source}.parquet").collect())
        found = sorted((r.region, r.geometry) for r in out if r.layer == layer)
        assert [r for r, _ in stored] == [r for r, _ in found]
        many, few = check_simplified([g for _, g in stored], [g for _, g in found])
        assert few < many / 2


def test_lighter_real_layers(spark):
    out = geography.simplified_boundaries(spark, data_dir("odd")).collect()
    for layer, source in (("sa2", "sa2_layer"), ("regional_council", "council_layer")):
        key = lambda r: (r[0], str(r[1]))
        stored = [(r[1], r[2]) for r in spark.read.parquet(f"{data_dir('odd')}/{source}.parquet").collect()]
        found = [(r.region, r.geometry) for r in out if r.layer == layer]
        first = lambda r: (r[0], str([[ring[0] for ring in p] for p in r[1]]), sum(len(ring) for p in r[1] for ring in p))
        check_simplified([g for _, g in sorted(stored, key=first)], [g for _, g in sorted(found, key=first)])


def test_job_clusters(spark, scratch):
    rng = random.Random(6)
    spots = [(rng.randrange(90) * 1000, rng.randrange(90) * 1000) for _ in range(40)]
    regions = [(f"r{i:02}", [[box(x, y, x + 10, y + 10)]]) for i, (x, y) in enumerate(spots)] + [("flat", [[box(1, 1, 1, 5)]])]
    regions.append(("r00", [[box(spots[0][0] + 10, spots[0][1], spots[0][0] + 40, spots[0][1] + 10)]]))
    people = [(n, 1, 30, 1, i, "none", "full_time", "s") for n, i in enumerate(i for i in range(40) for _ in range(rng.randrange(9) ** 2 * (spots[i][0] < 40000)))]
    write_tables(spark, scratch, {"sa2_layer": sa2(*regions), "synthetic_persons": people + [(1, 1, 30, 1, 1, "none", "none", "idle")]})
    found = {(r.scenario, r.region): r for r in geography.job_clusters(spark, scratch).collect()}
    jobs = {r.region: r.value for r in employment(spark, scratch).filter("scenario = 's' AND boundary = 'sa2'").collect()}
    centre = {f"r{i:02}": (x + 5, y + 5) for i, (x, y) in enumerate(spots)}
    centre["r00"] = (spots[0][0] + 20, spots[0][1] + 5)
    own = np.array([jobs.get(r, 0) for r in centre])
    assert len(found) == 80 and all(r.score is None and r.employment == 0 for (s, _), r in found.items() if s == "idle")
    n, seen = len(centre), set()
    for region, (x, y) in centre.items():
        near = sorted(centre, key=lambda o: (o != region, (centre[o][0] - x) ** 2 + (centre[o][1] - y) ** 2, o))[:9]
        score = (sum(jobs.get(o, 0) for o in near) - 9 * own.mean()) / (own.std() * math.sqrt((9 * n - 81) / (n - 1)))
        row = found["s", region]
        assert row.employment == jobs.get(region, 0) and row.score == pytest.approx(score)
        assert row.cluster == ("high" if score >= 1.96 else "low" if score <= -1.96 else None)
        seen.add(row.cluster)
    assert "high" in seen
