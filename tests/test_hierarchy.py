import random

from specrail.operators import hierarchy
from specrail.operators.hierarchy import resolve_hierarchy


def brute_force(nodes):
    """Walk every chain by hand: root, depth, descendants, subtree cost, cycle membership."""
    parent = {}
    for site, n, p, _ in nodes:
        parent[(site, n)] = (site, p) if p is not None and (site, p) in {(s, x) for s, x, _, _ in nodes} else None
    cost = {(s, n): (c or 0.0) for s, n, _, c in nodes}
    on_cycle = set()
    out = {}
    for key in parent:
        seen, cur, depth = [], key, 0
        while cur is not None and cur not in seen:
            seen.append(cur)
            cur = parent[cur]
        if cur is None:
            out[key] = [seen[-1][1], len(seen) - 1]
        else:
            out[key] = [None, None]
            on_cycle.update(seen[seen.index(cur):])
    for key in parent:
        if key in on_cycle:
            out[key] += [None, None]
            continue
        desc = [y for y in parent if y != key and _reaches(y, key, parent)]
        out[key] += [len(desc), cost[key] + sum(cost[y] for y in desc)]
    return out


def _reaches(y, x, parent):
    seen, cur = set(), parent[y]
    while cur is not None and cur not in seen:
        if cur == x:
            return True
        seen.add(cur)
        cur = parent[cur]
    return False


def check(spark, nodes):
    df = spark.createDataFrame(nodes, "siteid string, wonum string, parent string, cost double")
    got = resolve_hierarchy(df, "wonum", "parent", scope=["siteid"], weight="cost").collect()
    got = {(r["siteid"], r["wonum"]): [r["root"], r["depth"], r["descendants"], r["subtree_weight"]] for r in got}
    assert got == brute_force(nodes)


def test_chains_cycles_tails_and_missing_parents(spark):
    nodes = [
        ("S", "1", None, 10.0),
        ("S", "2", "1", 1.0),
        ("S", "3", "2", None),
        ("S", "4", "3", 2.5),
        ("S", "5", "1", 1.0),
        ("S", "6", "99", 4.0),  # parent not a work order: a root
        ("S", "7", "8", 1.0),  # 7 -> 8 -> 9 -> 8: tail into a cycle
        ("S", "8", "9", 1.0),
        ("S", "9", "8", 1.0),
        ("S", "10", "10", 3.0),  # its own parent
        ("S", "11", "7", 2.0),  # hangs below the tail
        ("T", "2", "1", 5.0),  # same number, other site, parent 1 missing at T
    ]
    check(spark, nodes)


def test_random_forest_with_cycles(spark):
    rng = random.Random(3)
    nodes = []
    for i in range(300):
        p = str(rng.randrange(0, i)) if i and rng.random() < 0.8 else None
        nodes.append(("S", str(i), p, float(rng.randrange(0, 5)) if rng.random() < 0.9 else None))
    # turn a few links into cycles
    nodes[5] = ("S", "5", "250", 1.0)
    nodes[17] = ("S", "17", "17", 2.0)
    check(spark, nodes)


def test_long_chain_needs_log_rounds(spark):
    nodes = [("S", str(i), str(i - 1) if i else None, 1.0) for i in range(200)]
    df = spark.createDataFrame(nodes, "siteid string, wonum string, parent string, cost double")
    out = {r["wonum"]: r for r in resolve_hierarchy(df, "wonum", "parent", ["siteid"], "cost").collect()}
    assert out["199"]["depth"] == 199 and out["199"]["root"] == "0"
    assert out["0"]["descendants"] == 199 and out["0"]["subtree_weight"] == 200.0


def test_a_cycle_adds_few_rounds(spark, monkeypatch):
    rounds = []
    count = hierarchy._open_links
    monkeypatch.setattr(hierarchy, "_open_links", lambda *a: rounds.append(1) or count(*a))
    nodes = [("S", str(i), str(i // 40) if i >= 40 else None, 1.0) for i in range(800)]
    check(spark, nodes)
    shallow = len(rounds)
    rounds.clear()
    nodes[799] = ("S", "799", "799", 1.0)
    check(spark, nodes)
    assert len(rounds) <= shallow + 2
