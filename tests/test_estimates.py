"""Test sketches against exact results, and connected components against a reference graph search."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest

from periodburn.operators import linking, sketches
from periodburn.queries import estimates, sql_parts
from periodburn.sources.inputs import Sources
from tests.building import allocation, make_sources, proposal
from tests.comparing import assert_same_rows, open_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_paying_contract_estimates_are_within_five_percent(spark, data_dir):
    contracts_by_month = defaultdict(list)
    for row in Sources.in_folder(spark, data_dir).nonlife_ledger.collect():
        if row.contract_id and row.booked_at:
            contracts_by_month[row.booked_at.date().replace(day=1)].append(
                row.contract_id
            )
    estimated_rows = sorted(
        estimates.approx_paying_contracts(spark, data_dir).collect()
    )
    assert [row.booked_month for row in estimated_rows] == sorted(contracts_by_month)
    seen_contracts = set()
    for month, posting_count, monthly_estimate, cumulative_estimate in estimated_rows:
        seen_contracts.update(contracts_by_month[month])
        assert posting_count == len(contracts_by_month[month])
        assert monthly_estimate == pytest.approx(
            len(set(contracts_by_month[month])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(seen_contracts), rel=0.05, abs=2
        )


def test_paying_contract_estimates_stay_accurate_at_high_cardinality(spark):
    ledger_df = spark.range(600_000, numPartitions=200).selectExpr(
        "string(id % 400000) AS contract_id",
        "make_timestamp_ntz(2018, 1 + int(id / 300000), 1, 0, 0, 0) AS booked_at",
    )
    february_row = max(sketches.estimate_paying_contracts(ledger_df).collect())
    assert february_row.contracts_estimate == pytest.approx(300_000, rel=0.03)
    assert february_row.cumulative_estimate == pytest.approx(400_000, rel=0.03)


def test_turnaround_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT product_group, channel, list(turnaround_days ORDER BY turnaround_days)
        FROM ({sql_parts.LABELLED_PROPOSALS}) WHERE isfinite(turnaround_days) GROUP BY ALL
    """
    with open_duckdb(data_dir) as connection:
        days_by_group = {
            (product, channel): days
            for product, channel, days in connection.sql(exact_sql).fetchall()
        }
    estimated_rows = estimates.approx_turnaround_quantiles(spark, data_dir).collect()
    assert len(estimated_rows) == len(days_by_group)
    for product, channel, count, *quantiles in estimated_rows:
        days = days_by_group[product, channel]
        assert count == len(days) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in days
            assert bisect_left(days, value) <= (probability + 0.005) * count + 1
            assert bisect_right(days, value) >= (probability - 0.005) * count - 1


def test_turnaround_quantiles_ignore_non_finite_values(spark):
    rows = [
        proposal("A", days=days) for days in (3.0, None, float("nan"), float("inf"))
    ]
    quantiles_df = sketches.estimate_turnaround_quantiles(
        make_sources(spark, proposals=rows).proposals
    )
    assert_same_rows(quantiles_df, [("LAKAS", "Halozat", 1, 3.0, 3.0, 3.0)])


def test_finds_heavy_hitter_at_threshold_among_many_rare_contracts(spark):
    ledger_df = spark.range(200_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN 'edge' WHEN id % 2001 = 1 THEN 'light' ELSE string(id) END"
        " AS contract_id"
    )
    assert_same_rows(sketches.find_heavy_hitter_contracts(ledger_df), [("edge", 200)])


def reference_connected_components(sources):
    edges = [(row.proposal_id, row.contract_id) for row in sources.links.collect()]
    edges += [
        (row.proposal_id, row.payment_id) for row in sources.allocations.collect()
    ]
    keys_by_node = defaultdict(set)
    nodes_by_key = defaultdict(set)
    for node, link_key in edges:
        if node is not None:
            keys_by_node[node].add(link_key)
            nodes_by_key[link_key].add(node)
    nodes_by_key.pop(None, None)
    component_by_node = {}
    for root in sorted(keys_by_node):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack += [
                    neighbor
                    for link_key in keys_by_node[node]
                    for neighbor in nodes_by_key.pop(link_key, ())
                ]
    component_sizes = Counter(component_by_node.values())
    return [
        (node, component, component_sizes[component])
        for node, component in component_by_node.items()
    ]


def test_linked_groups_match_reference_connected_components(spark, data_dir):
    expected = reference_connected_components(Sources.in_folder(spark, data_dir))
    assert_same_rows(estimates.linked_proposal_groups(spark, data_dir), expected)


def test_long_chain_and_hub_components_are_merged_across_partitions(spark, as_if_large):
    ids = [f"P{number}" for number in range(1500)]
    Random(3).shuffle(ids)
    chain_ids = ids[:700]
    hub_ids = ids[700:1300]
    pair_ids = ids[1300:]
    allocations = [
        allocation(n + offset, key)
        for n, key in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    links = [(key, "fleet") for key in hub_ids] + [
        (key, str(n // 2)) for n, key in enumerate(pair_ids)
    ]
    sources = make_sources(spark, contract_links=links, life_allocations=allocations)
    groups_df = linking.find_linked_groups(sources.links, sources.allocations)
    assert_same_rows(groups_df, reference_connected_components(sources))


def test_ids_differing_only_after_nul_character_are_not_merged(spark):
    sources = make_sources(
        spark, contract_links=[("a\0x", "K"), ("b", "K"), ("a\0y", "L"), ("c", "L")]
    )
    groups_df = linking.find_linked_groups(sources.links, sources.allocations)
    assert_same_rows(
        groups_df,
        [("a\0x", "a\0x", 2), ("b", "a\0x", 2), ("a\0y", "a\0y", 2), ("c", "a\0y", 2)],
    )
