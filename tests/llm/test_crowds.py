from itertools import combinations

import numpy as np

from recordloom.llm.crowds import prune_candidate_groups
from tests.support.tables import frame, collect_tuples


def get_settled_flags(members, min_percent):
    """Map each unpruned node to its ``is_settled`` flag, given one (region, component, shingles) tuple per node."""
    groups = [
        (region, node, component) for node, (region, component, _) in enumerate(members)
    ]
    shingle_sets = [
        (node, len(shingles), np.array(sorted(shingles), np.uint64).tobytes())
        for node, (*_, shingles) in enumerate(members)
    ]
    groups = frame("region bigint, node bigint, component bigint", groups)
    shingle_sets = frame(
        "node bigint, n_shingles bigint, shingles binary", shingle_sets
    ).repartition(3)
    return dict(
        collect_tuples(
            prune_candidate_groups(groups, shingle_sets, min_percent).select(
                "node", "is_settled"
            )
        )
    )


def test_cross_component_edges_survive_pruning_with_an_unsettled_endpoint(rng):
    members = []
    for region in range(60):
        base = 10_000 * region
        templates = [
            {*range(base, base + 40), *range(base + n, base + n + rng.randint(0, 14))}
            for n in (50, 70, 90)
        ]
        for template_index, template in enumerate(templates):
            for _ in range(rng.choice([1, 3, 20, 60])):
                partial_template = {
                    shingle
                    for shingle in rng.choice(templates)
                    if rng.random() < 0.7 * (rng.random() < 0.05)
                }
                extra_shingles = (
                    rng.choice(templates) if rng.random() < 0.04 else partial_template
                )
                shingles = {
                    shingle
                    for shingle in template | extra_shingles
                    if rng.random() < 0.98
                }
                members.append(
                    (
                        region,
                        base + template_index,
                        shingles | {base + rng.randrange(200, 9000)},
                    )
                )
    is_settled = get_settled_flags(members, 80)

    regions = [
        [
            (node, *rest)
            for node, (node_region, *rest) in enumerate(members)
            if node_region == region
        ]
        for region in range(60)
    ]
    edges = [
        (i, j)
        for region in regions
        for (i, component_a, a), (j, component_b, b) in combinations(region, 2)
        if component_a != component_b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert edges and any(is_settled.values()) and len(is_settled) < len(members)
    assert all(
        i in is_settled and j in is_settled and not (is_settled[i] and is_settled[j])
        for i, j in edges
    )


def test_sets_sharing_shingles_across_components_stay_unsettled():
    a, b = set(range(50)), set(range(50, 100))
    is_settled = get_settled_flags(
        [(0, 1, a | b), (0, 2, a | b), *[(0, 1, a), (0, 2, b)] * 40], 80
    )
    assert {node for node, settled in is_settled.items() if not settled} == {0, 1}
