"""Test the conversation trie against a dictionary of all prefixes. All turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from ingotrisk.llm.prefix_trie import PrefixTrie
from ingotrisk.llm.ternary_tree import ROOT, TernaryTree
from tests.building import make_df, rows_of
from tests.llm.corpus import sort_rows, with_colliding_columns
from tests.watching import watch

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
Chats = dict[int, tuple[tuple[str, str], ...]]


def members_by_prefix(chats: Chats) -> dict[tuple, list[int]]:
    members = defaultdict(list)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            members[chat[:depth]].append(conv_id)
    return members


def reference_nodes(chats: Chats) -> list[tuple]:
    members = members_by_prefix(chats)
    child_counts = Counter(prefix[:-1] for prefix in members if prefix)
    sizes = {prefix: len(prefix[-1][1].encode()) if prefix else 0 for prefix in members}
    leaf_counts, saved_bytes = Counter(), Counter()
    for prefix, ids in members.items():
        for ancestor in (prefix[:depth] for depth in range(len(prefix) + 1)):
            leaf_counts[ancestor] += not child_counts[prefix]
            saved_bytes[ancestor] += (len(ids) - 1) * sizes[prefix]

    def build_node_row(prefix: tuple, ids: list[int]) -> tuple:
        endings_digest = sha256(
            ",".join(str(n) for n in ids if chats[n] == prefix).encode()
        ).hexdigest()
        counts = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_bytes[prefix],
        )
        parent = members[prefix[:-1]][0] if prefix else None
        return ids[0], len(prefix), parent, *counts, endings_digest, sizes[prefix]

    return sort_rows(build_node_row(*item) for item in members.items())


def build_trie(spark, chats: Chats, **options) -> PrefixTrie:
    rows = [
        (n, 3 * i, *turn) for n, chat in chats.items() for i, turn in enumerate(chat)
    ]
    turns_df = with_colliding_columns(
        make_df(spark, TURNS_SCHEMA, rows[::-1]).repartition(3)
    )
    return PrefixTrie.build(
        turns_df, make_df(spark, "conv_id long", zip(chats)), **options
    )


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 2**16])
def test_nodes_match_reference_for_any_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "grüß dich"), ("use", "rhi")]
    ids = rng.sample(range(-50, 2000), 600)
    chats = {
        n: tuple(rng.choices(turns, [5, 2, 1, 1], k=rng.randint(0, 6))) for n in ids
    }
    with watch(spark) as run:
        trie = build_trie(spark, chats, shard_turns=shard_turns)
        assert rows_of(trie.nodes()) == reference_nodes(chats)
    run.assert_plans_scale()
    members = members_by_prefix(chats)
    assert rows_of(trie.endings()) == sort_rows(
        (n, members[c][0], len(c)) for n, c in chats.items()
    )


def test_duplicates_and_shared_prefix_do_not_cause_skew(spark):
    system_turn = ("system", "Be brief.")
    chats = {
        n: (system_turn, ("user", f"question {n if n % 3 else 0}")) for n in range(9000)
    }
    trie = build_trie(spark, chats)
    assert rows_of(trie.nodes()) == reference_nodes(chats)
    assert trie.parts.selectExpr("max(n_convs)").first()[0] < 9000 / 5


def test_handles_null_duplicate_and_long_turns(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, "a", long_text),
        (1, None, None, "first"),
        (2, -1, "", "first"),
        (2, 9, "a", long_text),
    ]
    rows += [(3, 1, "a", None), (3, 1, "a", ""), (None, 0, "a", "nobody's")]
    chats = {n: (("", "first"), ("a", long_text)) for n in (1, 2)} | {
        3: (("a", ""),) * 2
    }
    assert rows_of(
        PrefixTrie.build(make_df(spark, TURNS_SCHEMA, rows)).nodes()
    ) == reference_nodes(chats)


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [
        (n, 0, "user", text)
        for n, texts in enumerate(["abc", "cab", "bca"])
        for text in texts
    ]
    endings_df = PrefixTrie.build(make_df(spark, TURNS_SCHEMA, rows)).endings()
    assert rows_of(endings_df) == [(n, 0, 3) for n in range(3)]


def test_deep_conversations_do_not_overflow_the_stack(spark):
    chat = tuple(("user", str(n % 10)) for n in range(20_000))
    nodes_df = build_trie(
        spark, {1: chat, 2: chat[:-1], 3: chat[:500]}, shard_turns=100
    ).nodes()
    assert nodes_df.count() == 20_001
    assert nodes_df.filter("depth = 1").first()[:7] == (1, 1, 1, 3, 1, 1, 19_999 + 500)


@pytest.mark.parametrize("chats", [{}, {4: (), 10: ()}])
def test_root_exists_only_when_conversations_exist(spark, chats):
    assert rows_of(build_trie(spark, chats).nodes()) == reference_nodes(chats)


def test_median_insertion_keeps_sibling_tree_balanced():
    tree = TernaryTree([(turn,) for turn in range(1023)])
    level, height = [tree.equal[ROOT]], 0
    while level:
        level = [
            child
            for n in level
            for child in (tree.lower[n], tree.higher[n])
            if child != ROOT
        ]
        height += 1
    assert height == 10
