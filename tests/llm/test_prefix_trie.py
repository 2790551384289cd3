import random
from hashlib import sha256

from tablestage.llm.prefix_trie import trie_report
from tablestage.llm.tree_sums import subtree_sums

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def by_hand(conversations):
    """Every node as the report describes it, from a dict of conversations as lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(",".join(map(str, ends)).encode()).hexdigest()
        rows.add((min(ids), len(node), parent, len(ids), len(children), leaves, saved, digest))
    return rows


def report(spark, conversations, more=()):
    # Made-up chat turns.
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, *more]], "conv_id bigint")
    return {tuple(r) for r in trie_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}


def test_nodes_match_a_plain_version(spark):
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no", "", "é漢", "maybe so"]))
    conversations = {i: [turn() for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for i in range(120)}
    conversations |= {1000 + i: conversations[7] + conversations[8] for i in range(40)}
    assert report(spark, conversations) == by_hand(conversations)


def test_a_conversation_longer_than_a_block(spark):
    long = [("user", str(i % 7)) for i in range(2300)]
    got = report(spark, {1: long, 2: long[:1500], 5: long[:1499] + [("user", "x")]})
    assert len(got) == 2302
    assert {r[:6] for r in got if r[1] in (0, 1499, 1500)} == {(1, 0, None, 3, 1, 2), (1, 1499, 1, 3, 2, 2), (1, 1500, 1, 2, 1, 1), (5, 1500, 1, 1, 0, 1)}


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 0, "", ""), (2, 5, "user", "a"), (3, 1, "", ""), (3, 1, "", ""), (None, 1, "user", "a")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "2 as size", "3 as parent")
    got = {tuple(r) for r in trie_report(turns).collect()}
    assert got == by_hand({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("", ""), ("", "")]})
    assert trie_report(turns.where("false")).count() == 0


def test_sums_of_random_trees(spark):
    rng = random.Random(3)
    for pick in (lambda i: i - 1, lambda i: 0, lambda i: rng.randrange(i), lambda i: max(0, i - rng.randint(1, 3))):
        parents = [None] + [pick(i) for i in range(1, 90)]
        levels, sums = [0] * 90, [i * i for i in range(90)]
        for i in range(1, 90):
            levels[i] = levels[parents[i]] + 1
        for i in reversed(range(1, 90)):
            sums[parents[i]] += sums[i]
        tree = spark.createDataFrame([(i, parents[i], levels[i], i * i) for i in range(90)], "id int, parent int, level int, v int")
        assert {r.id: r.v for r in subtree_sums(tree, ["v"]).collect()} == dict(enumerate(sums))
