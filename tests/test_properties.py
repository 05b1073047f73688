"""Property tests: message encoding round-trips, grid cells agree with integer arithmetic."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citytrace import schemas
from citytrace.sources import messages as M

finite = st.one_of(
    st.none(),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.sampled_from([0.0, -0.0, 1e-300, 5e-324, 1.7976931348623157e308, 47.052, 21.939213]),
)
# Identifiers made up for the test: printable text without surrounding white space.
ident = st.one_of(st.none(), st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=0x2FFF), min_size=1, max_size=12))
row = st.tuples(
    st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
    ident,
    *[finite] * 9,
    ident,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_encode_decode_round_trip(spark, rows):
    df = spark.createDataFrame(rows, schemas.COMPACT)
    messages = df.select(M.encode_messages(df).cast("binary").alias("value"))
    decoded = M.decode_messages(messages, keep=()).collect()
    assert all(r.corrupt_record is None for r in decoded)
    back = sorted((tuple(r)[:-1] for r in decoded), key=repr)
    want = sorted(rows, key=repr)
    for a, b in zip(back, want):
        for x, y in zip(a, b):
            if isinstance(y, float):
                assert x == y and math.copysign(1, x) == math.copysign(1, y)
            else:
                assert x == y


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(st.tuples(st.integers(21_000_000, 23_000_000), st.integers(42_000_000, 44_000_000)), min_size=1, max_size=50))
def test_grid_cell_matches_integer_rule(spark, points):
    from citytrace.functions.columns import grid_cell

    df = spark.createDataFrame([(x / 1e6, y / 1e6) for x, y in points], "vehicle_x double, vehicle_y double")
    got = [r.c for r in df.select(grid_cell().alias("c")).collect()]
    want = [f"{(x - 21_880_000) // 20_000}_{(y - 43_280_000) // 20_000}" for x, y in points]
    assert got == want
