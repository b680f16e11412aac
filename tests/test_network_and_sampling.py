import heapq
from collections import defaultdict

from pyspark.sql import functions as F

from skylane.plans.legs import queries as legs
from skylane.plans.network import queries as network
from tests.helpers import duck_rows

CURRENT = "SELECT * FROM flight_legs QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1"


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_route_network_components_against_union_find(spark, sf01):
    got = {(r.year, r.month, r.airport_id): (r.component_id, r.component_size)
           for r in network.route_network_components(spark, sf01).collect()}
    _, rows = duck_rows(
        f"SELECT DISTINCT year, month, origin_airport_id, dest_airport_id FROM ({CURRENT}) WHERE cancelled = 0", sf01
    )
    by_month = defaultdict(list)
    for y, m, a, b in rows:
        by_month[(y, m)].append((a, b))
    expected = {}
    for (y, m), edges in by_month.items():
        for node, comp in _components(edges).items():
            expected[(y, m, node)] = comp
    assert got == expected


def test_airport_hop_distance_against_bfs(spark, sf01):
    got = {r.airport_id: r.hops for r in network.airport_hop_distance(spark, sf01).collect()}
    _, rows = duck_rows(
        f"SELECT DISTINCT origin_airport_id, dest_airport_id FROM ({CURRENT}) WHERE cancelled = 0 AND year = 2019", sf01
    )
    _, dep = duck_rows(
        f"SELECT origin_airport_id FROM ({CURRENT}) WHERE cancelled = 0 AND year = 2019 "
        "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1", sf01
    )
    adj = defaultdict(list)
    for a, b in rows:
        adj[a].append(b)
    source = dep[0][0]
    dist = {source: 0}
    frontier = [source]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    assert got == dist


def test_airport_pagerank_against_power_iteration(spark, sf01):
    got = {r.airport_id: r.rank for r in network.airport_pagerank(spark, sf01).collect()}
    _, rows = duck_rows(
        "SELECT origin_airport_id, dest_airport_id, sum(passengers) FROM (SELECT DISTINCT ON (segment_id) * "
        "FROM segment_traffic) WHERE data_source IN ('DU', 'DF') AND year = 2019 GROUP BY 1, 2 HAVING sum(passengers) > 0",
        sf01,
    )
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    out = defaultdict(float)
    for a, _, w in rows:
        out[a] += w
    n = len(nodes)
    r = {v: 1 / n for v in nodes}
    for _ in range(500):
        dangling = sum(r[v] for v in nodes if v not in out)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b, w in rows:
            new[b] += 0.85 * r[a] * w / out[a]
        r = new
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[v]) < 1e-9


def _minutes(v):
    if v is None or not (v == 2400 or (0 <= v <= 2359 and v % 100 < 60)):
        return None
    return 1440 if v == 2400 else (v // 100) * 60 + v % 100


def test_earliest_arrival_paths_against_label_setting(spark, sf01):
    day, start = "2019-06-14", None
    _, rows = duck_rows(
        f"SELECT origin, dest, dep_time, arr_time FROM ({CURRENT}) WHERE cancelled = 0 AND fl_date = DATE '{day}'", sf01
    )
    legs_ = []
    for o, d, dep, arr in rows:
        a, b = _minutes(dep), _minutes(arr)
        if a is not None and b is not None and b >= a:
            legs_.append((o, d, a, b))
    counts = defaultdict(int)
    for o, *_ in legs_:
        counts[o] += 1
    start = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    got = {r.airport: (r.earliest_arrival, r.legs_used) for r in network.earliest_arrival_paths(spark, sf01, day=day).collect()}
    # Exhaustive search over (airport, legs) states: earliest arrival with at most k legs, for every k.
    best = {(start, 0): 300}
    heap = [(300, 0, start)]
    while heap:
        t, k, u = heapq.heappop(heap)
        if best.get((u, k), 10**9) < t:
            continue
        for o, d, a, b in legs_:
            if o == u and (t <= a if u == start else t + 30 <= a) and b < best.get((d, k + 1), 10**9):
                best[(d, k + 1)] = b
                heapq.heappush(heap, (b, k + 1, d))
    expected = {}
    for (u, k), t in best.items():
        if u == start:
            continue
        if u not in expected or (t, k) < expected[u]:
            expected[u] = (t, k)
    assert got == expected


def test_stratified_sample_sizes_and_reproducibility(spark, sf01):
    s1 = legs.stratified_leg_sample(spark, sf01, seed=7)
    rows = s1.collect()
    again = sorted(r.leg_id for r in legs.stratified_leg_sample(spark, sf01, seed=7).collect())
    other = sorted(r.leg_id for r in legs.stratified_leg_sample(spark, sf01, seed=8).collect())
    assert sorted(r.leg_id for r in rows) == again
    assert again != other
    assert len({r.leg_id for r in rows}) == len(rows)
    _, sizes = duck_rows(
        f"SELECT op_unique_carrier, year, month, count(*) FROM ({CURRENT}) GROUP BY ALL", sf01
    )
    taken = defaultdict(int)
    for r in rows:
        taken[(r.op_unique_carrier, r.year, r.month)] += 1
    for c, y, m, n in sizes:
        k = max(1, int(n / 100 + 0.5))
        assert taken[(c, y, m)] == k, (c, y, m, n)
    current = legs.current_legs(spark, sf01).select("leg_id", F.col("arr_delay").alias("current_arr_delay"))
    joined = s1.join(current, "leg_id")
    assert joined.count() == len(rows)
    assert joined.where(~F.col("arr_delay").eqNullSafe(F.col("current_arr_delay"))).count() == 0


def test_stratified_sample_small_buckets(spark):
    from skylane.operators.sampling import stratified_sample

    # Made-up strata: one holding most rows, a few tiny ones.
    data = [(i, "big" if i % 10 else f"s{i % 30}") for i in range(3000)]
    df = spark.createDataFrame(data, "id long, g string")
    out = stratified_sample(df, ["g"], "id", 0.05, seed=3, bucket_bits=3).groupBy("g").count().collect()
    n = defaultdict(int)
    for _, g in data:
        n[g] += 1
    assert {r.g: r["count"] for r in out} == {g: max(1, int(c * 0.05 + 0.5)) for g, c in n.items()}
