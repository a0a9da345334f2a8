"""Tests for connected components against a brute-force reference that merges sets key by key."""

from random import Random

import pandas as pd
import pytest

from claimloom.operators.components import connected_components_by_key
from tests.builders import values


def roots_by_brute_force(
    id_key_pairs: list[tuple[int, str | None]],
) -> list[tuple[int, int]]:
    components: list[set[int]] = []
    for key in {key for _, key in id_key_pairs} - {None}:
        ids = {id_ for id_, row_key in id_key_pairs if row_key == key}
        overlapping = [component for component in components if component & ids]
        components = [
            component for component in components if component not in overlapping
        ] + [ids.union(*overlapping)]
    return sorted(
        (id_, min(component))
        for component in components
        for id_ in component
        if id_ != min(component)
    )


def shuffled_chain(random: Random) -> list:
    ids = random.sample(range(300), 300)
    return [
        (id_, f"link {index + offset}")
        for index, id_ in enumerate(ids)
        for offset in (0, 1)
    ]


def giant_group_among_small_ones(random: Random) -> list:
    keys = (
        ["hot"] * 300
        + [None] * 50
        + [f"tie {random.randrange(400)}" for _ in range(600)]
    )
    return [(random.randrange(1500), key) for key in keys]


@pytest.mark.parametrize("shape", [shuffled_chain, giant_group_among_small_ones])
def test_root_is_minimum_id_in_component(spark, shape):
    id_key_pairs = shape(Random(5))
    actual_df = connected_components_by_key(
        spark.createDataFrame(pd.DataFrame(id_key_pairs), "id long, tie string")
    )
    assert values(actual_df, "id", "root") == roots_by_brute_force(id_key_pairs)
