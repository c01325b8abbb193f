"""Test the filter-order audit against reference SQL and decision diagrams against brute force."""

from itertools import permutations
from math import factorial

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import queries
from tastegrid.llm.decision_diagrams import DecisionDiagram
from tastegrid.llm.queries_sql import FILTER_STEPS_SQL


def run_reference_query(data_dir: str) -> list[tuple]:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in ("documents", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(FILTER_STEPS_SQL).fetchall()


@settings(max_examples=30, deadline=None)
@given(st.dictionaries(st.integers(0, 15), st.integers(0, 3), min_size=1))
def test_diagram_counts_match_brute_force_for_all_filter_orders(counts):
    def count_rows(passing: list[int], failing: list[int]) -> int:
        required_bits = {bit: 0 for bit in passing} | {bit: 1 for bit in failing}
        return sum(
            n
            for m, n in counts.items()
            if all(m >> b & 1 == v for b, v in required_bits.items())
        )

    diagram = DecisionDiagram({mask: [n] for mask, n in counts.items()}, 4)
    n_removed = 0
    for order in permutations(range(4)):
        diagram.reorder(order)
        steps = [
            [count_rows(order[: i + 1], []), count_rows(order[:i], [order[i]])]
            for i in range(4)
        ]
        assert diagram.steps()[..., 0].tolist() == steps
        assert diagram.failures()[:, 0].tolist() == [
            count_rows([], [bit]) for bit in order
        ]
        assert diagram.sole_failures()[:, 0].tolist() == [
            count_rows(order, [bit]) for bit in order
        ]
        n_removed += np.sum(steps, axis=0)[1]
    assert n_removed == factorial(4) * (count_rows([], []) - count_rows(range(4), []))
