"""Results ignore input order, partitioning and exact duplicate rows; quantiles hold for random data."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from odoframe.operators import trajectory as tr
from odoframe.operators.ranking import exact_quantiles
from odoframe.plans import fleet


def test_trips_ignore_order_partitioning_and_repeats(spark, sf0001):
    raw = fleet.raw_pings(spark, sf0001)
    baseline = tr.detect_trips(tr.stage_pings(tr.normalize_pings(raw)))
    shuffled = raw.unionByName(raw.where(F.xxhash64("bike_id", "last_updated") % 3 == 0)) \
        .repartition(17, F.rand(seed=5)).sortWithinPartitions(F.rand(seed=9))
    again = tr.detect_trips(tr.stage_pings(tr.normalize_pings(shuffled)))
    assert baseline.count() == again.count()
    assert baseline.exceptAll(again).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50).map(lambda v: v / 4)), min_size=1, max_size=60),
       accuracy=st.sampled_from([5, 20, 10_000]))
def test_quantiles_match_numpy_for_random_values(spark, values, accuracy):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = exact_quantiles(df, [], "v", [0.0, 0.3, 0.5, 0.99, 1.0], accuracy=accuracy).first()
    present = np.array([v for v in values if v is not None])
    if len(present) == 0:
        assert row is None or not row["n"]
        return
    assert row["n"] == len(present)
    for i, p in enumerate([0.0, 0.3, 0.5, 0.99, 1.0]):
        assert row[f"q_{i}"] == pytest.approx(np.percentile(present, p * 100), abs=1e-12)
