"""Property tests of the current-row rule against a brute-force version."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelflow.operators.silver import latest_per_key

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["b1", "b2", "b3"]),
              st.sampled_from(["x", "y", "z", None]), st.integers(0, 3)),
    max_size=25)


def brute_force(rows):
    """Per key: greatest batch; inside it the lowest (v, w) with NULL last."""
    out = {}
    for k, b, v, w in rows:
        rank = (b, )
        cur = out.get(k)
        if cur is None or rank > (cur[1],) or (
                b == cur[1] and ((v is None, v or ""), w) < ((cur[2] is None, cur[2] or ""),
                                                             cur[3])):
            out[k] = (k, b, v, w)
    return sorted(out.values(), key=lambda r: (r[0] is None, r[0] or ""))


@settings(max_examples=25, deadline=None)
@given(ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["k", "batch_id", "v", "w"]),
                               "k string, batch_id string, v string, w int") if rows else \
        spark.createDataFrame([], "k string, batch_id string, v string, w int")
    got = latest_per_key(df, ("k",), ("v", "w")).collect()
    got = sorted([(r.k, r.batch_id, r.v, r.w) for r in got],
                 key=lambda r: (r[0] is None, r[0] or ""))
    assert got == brute_force(rows)
