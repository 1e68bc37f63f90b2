"""Load waves and cascading rejections, checked against a sequential traversal of the parent links."""

import random

import pytest

from standin import ForeignKey
from standin.operators import joins
from standin.operators.links import cascade_rejections, assign_load_waves
from standin.session import create_local_df
from tests.support import rows_of


def edge_case_links(seed):
    """Return a child-to-parent mapping with randomized IDs.

    Covers a long chain, a long cycle with a long tail, a hot key, self-references, orphans and random links.
    """
    rng = random.Random(seed)
    links = {node: node - 1 for node in range(1, 70)} | {0: None}
    links |= {node: node + 1 for node in range(100, 180)} | {180: 140}
    links |= dict.fromkeys(range(200, 300), 120) | {
        300: 300,
        301: 300,
        302: 999,
        303: 302,
    }
    links |= {node: rng.choice([None, *range(400, 500)]) for node in range(400, 500)}
    ids = rng.sample(range(-(2**40), 2**40), 1000)
    return {
        ids[node]: None if parent is None else ids[parent]
        for node, parent in links.items()
    }


def path_from(node, links):
    path = []
    while node in links and node not in path:
        path.append(node)
        node = links[node]
    return path


def reference_waves(links):
    for node in sorted(links):
        path = path_from(node, links)
        last_parent = links[path[-1]]
        wave = path.index(last_parent) if last_parent in path else len(path) - 1
        yield node, last_parent == node, wave, path[wave]


@pytest.mark.parametrize(
    "links", [edge_case_links(1), {}, {1: None}, {1: 2, 2: 1}], ids=len
)
def test_load_waves(spark, links):
    df = create_local_df(spark, links.items(), "key long, parent long")
    assert rows_of(assign_load_waves(df, "key", "parent")) == list(
        reference_waves(links)
    )


def test_load_waves_of_a_table_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 90)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    links = dict(
        zip(
            "abcdefghijk",
            [None, "a", "a", "a", "d", "g", "h", "f", "f", "i", "missing"],
        )
    )
    df = create_local_df(spark, links.items(), "key string, parent string")
    assert rows_of(assign_load_waves(df, "key", "parent")) == list(
        reference_waves(links)
    )


def test_rejections_cascade_across_tables_and_self_references(spark):
    rng, links = random.Random(2), edge_case_links(2)
    teams = dict(
        zip(links, rng.choices([1, 2, 3, 404, None], [60, 1, 9, 1, 9], k=len(links)))
    )
    notes = [(rng.randrange(300), rng.choice([*links, 404, None])) for _ in range(600)]

    def get_base_depths(person):
        is_orphan = teams[person] == 404 or links[person] not in (None, *links)
        return [0] * is_orphan + [1] * (teams[person] == 2)

    expected_depths = {("team", 2): 0}
    for person in links:
        depths = [
            hops + depth
            for hops, node in enumerate(path_from(person, links))
            for depth in get_base_depths(node)
        ]
        if depths:
            expected_depths["person", person] = min(depths)
    for note, person in notes:
        if person == 404 or ("person", person) in expected_depths:
            depth = expected_depths.get(("person", person), -1) + 1
            expected_depths["note", note] = min(
                depth, expected_depths.get(("note", note), depth)
            )
    assert max(expected_depths.values()) > 16

    tables = {
        "site": create_local_df(spark, [(1,), (1,)], "id long"),
        "team": create_local_df(
            spark, [(1, 1), (2, 404), (3, None)], "id long, site long"
        ),
        "person": create_local_df(
            spark,
            zip(links, links.values(), teams.values()),
            "id long, person long, team long",
        ),
        "note": create_local_df(spark, notes, "id long, person long"),
    }
    edges = [
        ("team", "site"),
        ("person", "person"),
        ("person", "team"),
        ("note", "person"),
    ]
    foreign_keys = [
        ForeignKey(f"{table}_{parent}", table, [parent], parent, ["id"])
        for table, parent in edges
    ]
    rejected_df = cascade_rejections(tables, dict.fromkeys(tables, "id"), foreign_keys)
    assert rows_of(rejected_df) == sorted(
        (*row, depth) for row, depth in expected_depths.items()
    )
