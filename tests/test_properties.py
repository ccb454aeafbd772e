"""Properties of the distributed completion order, checked against plain global windows.

Tables are random and made up: few distinct seconds (many ties), repeated directory names and
untimed rows, spread over a random number of partitions.
"""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runlens.operators import outliers
from tests.helpers import rows
from tests.runs_fixture import run_row, runs_frame

ROW = st.tuples(
    st.integers(1, 6),  # site (with plate below it forms the directory name)
    st.one_of(st.none(), st.integers(0, 40).map(lambda s: s * 7)),  # offset seconds, ties likely
    st.sampled_from(["P1", "P2"]),
    st.floats(0, 900, allow_nan=False).map(lambda x: round(x, 2)),
)
TABLE = st.lists(ROW, min_size=0, max_size=60)
FEW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def make(spark, table, partitions):
    data = [run_row(site, off, (total, 0.0, None), plate=plate) for site, off, plate, total in table]
    return runs_frame(spark, data, partitions=partitions), pd.DataFrame(
        [(d[5], d[7]) for d in data], columns=["dirname", "ts"]
    )


@FEW
@given(table=TABLE, partitions=st.integers(1, 7))
def test_band_is_subset_of_outliers(spark, table, partitions):
    df, _ = make(spark, table, partitions)
    residuals = outliers.with_residual(outliers.above_line(df))
    band = {r["dirname"] for r in outliers.within_band(residuals).collect()}
    assert band <= {r["dirname"] for r in residuals.collect()}
