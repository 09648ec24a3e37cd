"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, pairwise

import pytest

from slotwise.operators import skew
from slotwise.operators.as_of import with_next_event
from slotwise.operators.chains import follow_chains
from slotwise.operators.components import connected_components
from slotwise.operators.intervals import find_overlapping_pairs
from slotwise.operators.numbering import with_row_number, with_running_total
from slotwise.operators.queues import allocate_openings
from tests.support import to_multiset, settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, rng.randrange(50)]), n, rng.randint(-5, 9))
        for n in range(500)
    ]
    df = spark.createDataFrame(rows, "score int, id int, amount int")
    rows.sort()
    numbered_df = with_row_number(df, ["score", "id"], "n")
    assert to_multiset(numbered_df) == to_multiset(
        (*row, n) for n, row in enumerate(rows, start=1)
    )
    totals_df = with_running_total(df, ["score", "id"], "amount", "total")
    totals = accumulate(row[2] for row in rows)
    assert to_multiset(totals_df) == to_multiset(
        (*row, total) for row, total in zip(rows, totals)
    )


@pytest.mark.parametrize("hot_key_rows", [60, 10_000])
def test_as_of_join_finds_next_event(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    rng = random.Random(2)

    def make_events(count):
        timestamps = rng.choices(
            [datetime(2025, 3, 1) + timedelta(n / 4) for n in range(80)], k=count
        )
        return [
            (rng.choice([1, 1, rng.randrange(30)]), ts, n)
            for n, ts in enumerate(timestamps)
        ]

    probes = make_events(300)
    events = make_events(300)
    schema = "key int, at timestamp_ntz, id int"
    dfs = (spark.createDataFrame(rows, schema) for rows in (probes, events))
    expected = [
        (
            key,
            ts,
            n,
            min((e[1:] for e in events if e[0] == key and e[1] > ts), default=None),
        )
        for key, ts, n in probes
    ]
    assert to_multiset(with_next_event(*dfs, ["key"], "at", "next")) == to_multiset(
        expected
    )


def test_follow_chains_handles_long_and_merging_chains(spark):
    successors = {n: n + 1 for n in range(40)} | {40: None, 99: None}
    successors |= {n: 7 for n in range(100, 150)}

    def traverse_chain(node):
        path = [node]
        while successors[path[-1]] is not None:
            path.append(successors[path[-1]])
        return node, sum(path), path[-1]

    rows = [(node, successor, node, node) for node, successor in successors.items()]
    links_df = spark.createDataFrame(
        rows, "node int, successor int, weight int, last int"
    )
    assert to_multiset(follow_chains(links_df, sums=["weight"])) == to_multiset(
        map(traverse_chain, successors)
    )


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_handles_paths_stars_and_self_loops(spark, edges_per_task):
    random_nodes = random.Random(3).sample(range(1000, 1_000_000), 300)
    components = [
        list(range(300)),
        random_nodes,
        list(range(-400, -1)),
        [2**63 - 1],
        [-(2**63), 500],
    ]
    edges = [
        *pairwise(components[0]),
        *pairwise(components[1]),
        *((-7, n) for n in components[2]),
    ]
    edges += [(2**63 - 1, 2**63 - 1), tuple(components[4]), tuple(components[4])]
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "src long, dst long")
    for row in connected_components(edges_df, edges_per_task).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, components)
    )


def test_finds_overlapping_intervals_of_any_length(spark):
    rng = random.Random(4)
    rows = []
    for n in range(300):
        start = datetime(1969, 12, 31) + timedelta(
            seconds=900 * rng.randrange(200) + n % 3 / 4
        )
        seconds = rng.choice(
            [-60, 0, 0.25, 0.5, 30, 900, 900, 900, 3600, 10**5, 10**11]
        )
        rows.append((rng.randrange(3), n, start, start + timedelta(seconds=seconds)))
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    df = spark.createDataFrame(
        rows, "key int, id int, start timestamp_ntz, end timestamp_ntz"
    )
    assert to_multiset(find_overlapping_pairs(df)) == to_multiset(expected)


@pytest.mark.parametrize("rows_per_task", [10_000, 1100, 50])
def test_queue_allocation_is_independent_of_partitioning(spark, rows_per_task):
    rng = random.Random(rows_per_task)

    def make_date(offset):
        return date(2025, 1, 1) + timedelta(days=offset)

    waitlist = []
    for ticket, joined_offset in enumerate(
        sorted(rng.randrange(12) for _ in range(4000))
    ):
        queue = rng.choices("abcd", [60, 37, 1, 2])[0]
        waitlist.append(
            (
                queue,
                ticket,
                make_date(joined_offset),
                make_date(joined_offset + rng.randint(-1, 9)),
            )
        )
    openings = [
        (q, make_date(n), rng.randint(1, 220))
        for q in "abce"
        for n in range(20)
        if n % 7 < 5
    ]

    expected, allocated = [], set()
    for queue, day, capacity in openings:
        eligible = [
            w
            for w in waitlist
            if w[0] == queue and w[2] < day < w[3] and w not in allocated
        ]
        allocated.update(eligible[:capacity])
        expected += [
            (*row, day, position)
            for position, row in enumerate(eligible[:capacity], start=1)
        ]

    result_df = allocate_openings(
        spark.createDataFrame(
            waitlist, "queue string, ticket int, joined_on date, due_on date"
        ),
        spark.createDataFrame(openings, "queue string, day date, places long"),
        queue=["queue"],
        priority=["ticket"],
        rows_per_task=rows_per_task,
    )
    assert to_multiset(result_df) == to_multiset(expected)
