"""Hierarchy repair and walks on hand-made parent links, checked against brute-force walks."""

from __future__ import annotations

from arflow.plans import customers as cust

# Made-up customer ids: a self-parent, a missing parent, loops of 2, 5 and 6 clients, a caption
# leading into a loop, and chains of depth 1 to 6.
EDGES = [
    ("100001", "100001"),
    ("100002", "999999"),
    ("200001", "200002"), ("200002", "200001"),
    ("300001", "300002"), ("300002", "300003"), ("300003", "300004"), ("300004", "300005"),
    ("300005", "300001"),
    ("400001", "400002"), ("400002", "400003"), ("400003", "400004"), ("400004", "400005"),
    ("400005", "400006"), ("400006", "400001"),
    ("200001045", "200001"),
    ("500000", None), ("500001", "500000"), ("500002", "500001"), ("500003", "500002"),
    ("500004", "500003"), ("500005", "500004"), ("500006", "500005"),
    ("500006001", "500006"),
]


def _edges(spark):
    return spark.createDataFrame(EDGES, "custid string, parent string")


def _cleared(spark):
    return cust.clear_missing_parents(cust.clear_self_parents(_edges(spark)))


def brute_parents():
    ids = {c for c, _ in EDGES}
    out = {}
    for c, p in EDGES:
        p = None if p == c else p
        out[c] = p if p in ids else None
    return out


def test_clearing(spark):
    got = {r.custid: r.parent for r in _cleared(spark).collect()}
    assert got == brute_parents()


def test_find_cycles_matches_brute_force(spark):
    parents = brute_parents()
    expected = {}
    for c in parents:
        chain = [c]
        for _ in range(5):
            chain.append(parents.get(chain[-1]) if chain[-1] is not None else None)
        present = [x for x in chain if x is not None]
        if len(set(present)) < len(present):
            expected[c] = tuple(chain[1:])
    got = {r.custid: (r.h1, r.h2, r.h3, r.h4, r.h5) for r in cust.find_cycles(_cleared(spark)).collect()}
    assert got == expected
    assert not any(k.startswith("4000") for k in got)


def test_break_cycles_leaves_no_short_client_loop(spark):
    cleared = _cleared(spark)
    broken = {r.custid: r.parent for r in cust.break_cycles(cleared, cust.find_cycles(cleared)).collect()}
    assert broken["200001045"] == "200001"
    assert broken["200001"] is None and broken["300003"] is None
    assert broken["400001"] == "400002"


def test_roots_and_loops_match_brute_force(spark):
    cleared = _cleared(spark)
    parents = brute_parents()
    got = {r.custid: (r.root, r.depth, r.in_loop) for r in cust.hierarchy_roots(cleared).collect()}
    for c in parents:
        seen, node, depth = set(), c, 0
        while parents[node] is not None and node not in seen:
            seen.add(node)
            node = parents[node]
            depth += 1
        if parents[node] is None and node not in seen:
            assert got[c] == (node, depth, False), c
        else:
            assert got[c] == (None, None, True), c
    members = {r.custid: (r.loop_size, r.loop_min) for r in cust.cycle_members(cleared).collect()}
    assert members == {
        **{c: (2, "200001") for c in ("200001", "200002")},
        **{f"30000{i}": (5, "300001") for i in range(1, 6)},
        **{f"40000{i}": (6, "400001") for i in range(1, 7)},
    }


def test_levels_are_root_first(spark):
    cleared = _cleared(spark)
    levels = {r.custid: (r.l1, r.l2, r.l3, r.l4, r.l5)
              for r in cust.hierarchy_levels(cust.ancestor_columns(cleared)).collect()}
    assert levels["500000"] == ("500000", None, None, None, None)
    assert levels["500002"] == ("500000", "500001", "500002", None, None)
    assert levels["500006001"] == ("500003", "500004", "500005", "500006", "500006001")


def _walk(parents, c):
    seen, node, depth = set(), c, 0
    while parents.get(node) is not None and node not in seen:
        seen.add(node)
        node = parents[node]
        depth += 1
    if parents.get(node) is None and node not in seen:
        return node, depth, False
    return None, None, True


def test_roots_on_the_tables_match_brute_force(spark, sf_dir):
    from arflow.plans import runs

    broken = runs.break_cycles(spark, sf_dir)
    parents = {r.custid: r.parent for r in broken.collect()}
    got = {r.custid: (r.root, r.depth, r.in_loop) for r in runs.hierarchy_roots(spark, sf_dir).collect()}
    assert got == {c: _walk(parents, c) for c in parents}


def test_loop_members_on_the_tables_match_brute_force(spark, sf_dir):
    from arflow.plans import runs

    parents = {r.custid: r.parent for r in runs.clear_missing_parents(spark, sf_dir).collect()}
    expected = {}
    for c in parents:
        node, path = parents.get(c), [c]
        while node is not None and node != c and node not in path:
            path.append(node)
            node = parents.get(node)
        if node == c:
            expected[c] = (len(path), min(path))
    got = {r.custid: (r.loop_size, r.loop_min) for r in runs.cycle_members(spark, sf_dir).collect()}
    assert got == expected and expected
