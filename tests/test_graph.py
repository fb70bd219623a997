"""Connected components checked against a union-find over small built pairs."""

from riskweave.operators import graph


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, link in pairs:
        if node is None or link is None:
            continue
        find(node)
        if link in first:
            a, b = find(node), find(first[link])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[link] = node
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    return {n: (min(m), len(m)) for m in members.values() if len(m) >= 2 for n in m}


def test_groups_match_union_find(spark):
    # Accounts and link values are made up for the test.
    pairs = []
    # A long chain 100-101-...-160 linked by consecutive shared links.
    for i in range(60):
        pairs += [(100 + i, f"c{i}"), (101 + i, f"c{i}")]
    # A hot link shared by 300 accounts, with repeats.
    pairs += [(1000 + i, "hot") for i in range(300)] * 2
    # A loner, a null link, a null account and an exact-text difference.
    pairs += [(5, "solo"), (6, None), (None, "hot"), (7, "x "), (8, "x")]
    df = spark.createDataFrame(pairs, "request_user long, request_ip string")
    got = {r["request_user"]: (r["group_id"], r["group_size"])
           for r in graph.groups(df, "request_user", "request_ip").collect()}
    assert got == _union_find(pairs)
