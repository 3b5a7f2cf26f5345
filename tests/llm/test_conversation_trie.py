import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airstack.llm.conversation_trie import prefix_trie


def plain(conversations):
    """The nodes of {conv_id: [(role, text), ...]}, each from its definition."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(conv for conv in convs if len(conversations[conv]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(other) == len(node) + 1 for other in below),
                 sum(not any(longer[:-1] == other for longer in below if longer) for other in below),
                 sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def trie(spark, conversations):
    rows = [(conv, at, role, text, 1) for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    found = list(map(tuple, prefix_trie(turns, spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")).collect()))
    assert len(set(found)) == len(found)
    return set(found)


TURN = st.tuples(st.sampled_from(["user", "bot"]), st.sampled_from(["", "a", "é🙂"]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(-5, 200_000), st.lists(TURN, max_size=20), min_size=1, max_size=12))
def test_made_up_conversations(spark, conversations):
    assert trie(spark, conversations) == plain(conversations)


def test_long_copied_and_silent_conversations(spark):
    """The conversations are made up for this test."""
    long = [("user", f"turn {i}") for i in range(100)]
    conversations = {1: [], 2: long, 3: long[:8], 4: long[:9], 5: long[:16], 70_000: long[:16], 6: long[:50] + [("bot", "x" * 100_000)], 7: [], 8: [("turn 0", "user")]}
    conversations |= {i: long[:3] for i in range(100, 130)}
    assert trie(spark, conversations) == plain(conversations)


def test_nulls_repeated_turns_and_an_empty_table(spark):
    """The turns are made up for this test."""
    rows = [(1, None, None, None), (1, 1, "user", "hi"), (1, 1, "user", "hi"), (2, 0, "", ""), (2, 5, "user", "hi"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = plain({1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", ""), ("user", "hi")]})
    assert set(map(tuple, prefix_trie(turns).collect())) == expected
    assert prefix_trie(turns.limit(0)).count() == 0
