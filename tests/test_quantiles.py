"""Tests that compare exact quantiles with NumPy's results."""

import numpy as np
import pytest

from metricwatch.operators import quantiles
from metricwatch.sources import storage
from tests.support import make_df, collect_records

PROBABILITIES = (0.0, 0.25, 0.5, 0.852, 1.0)


def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "by hand": np.array([1.0, 2.0, 3.0, 10.0]),
        "single": np.array([-4.0]),
        "signed": np.concatenate([rng.normal(size=400), [0.0, -0.0, 5e-324]]),
        "vast": rng.choice([-1, 1], 200) * 10.0 ** rng.uniform(-300, 300, 200),
        "mostly zero": (rng.random(500) < 0.05).astype(float),
        "crowded": 1e9 + np.concatenate([rng.random(300) * 1e-3, rng.random(20) * 1e3]),
    }


@pytest.mark.parametrize(
    ("direct_limit", "max_cells", "broadcast_limit"),
    [
        (quantiles.DIRECT_LIMIT, quantiles.MAX_CELLS, 1000),
        (0, quantiles.MAX_CELLS, 1000),
        (0, 64, 0),
    ],
    ids=["direct", "two passes", "many passes without broadcasts"],
)
def test_quantiles_are_exact(
    spark, monkeypatch, direct_limit, max_cells, broadcast_limit
):
    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", direct_limit)
    monkeypatch.setattr(quantiles, "MAX_CELLS", max_cells)
    monkeypatch.setattr(storage, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rows = [
        (key, value) for key, values in groups().items() for value in values.tolist()
    ]
    values_df = make_df(
        spark,
        [*rows, ("signed", None), ("no values", None)],
        "key string, value double",
    )
    actual = {
        row["key"]: row
        for row in collect_records(
            quantiles.compute_exact_quantiles(values_df, ["key"], PROBABILITIES)
        )
    }
    assert actual.keys() == groups().keys()
    for key, group_values in groups().items():
        assert actual[key]["n"] == len(group_values)
        assert actual[key]["quantiles"] == pytest.approx(
            np.quantile(group_values, PROBABILITIES), rel=1e-14, abs=0
        )
