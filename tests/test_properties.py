"""Property checks of the distributed operators against plain Python versions.

Inputs are small generated rows; each example runs real Spark jobs, so the
number of examples is kept low and the generation is derandomized.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstat.operators.ranking import dense_rank_desc
from reelstat.operators.sessions import sessions
from tests.conftest import assert_same_bag

SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)

keys = st.sampled_from(["a", "b", "c", "d"])


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 20_000)), min_size=1, max_size=300))
def test_sessions_match_python(spark, events):
    distinct = sorted(set(events))
    df = spark.createDataFrame([(k, t, 1) for k, t in distinct], "key string, t long, n long")
    expected = []
    for key in sorted({k for k, _ in distinct}):
        times = [t for k, t in distinct if k == key]
        start = end = times[0]
        count = 1
        for t in times[1:]:
            if t - end > 1800:
                expected.append((key, start, end, count))
                start, count = t, 0
            end, count = t, count + 1
        expected.append((key, start, end, count))
    actual = sessions(df.repartition(5), "key", "t", 1800, ["n"]).collect()
    assert_same_bag([tuple(r) for r in actual], expected)


@SETTINGS
@given(
    st.lists(
        st.tuples(keys, st.one_of(st.none(), st.integers(0, 6).map(lambda v: v / 2))),
        min_size=1,
        max_size=200,
    )
)
def test_dense_rank_matches_python(spark, rows):
    data = [(i, g, s) for i, (g, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, grp string, score double")
    expected = []
    for i, g, s in data:
        scores = sorted({x for _, h, x in data if h == g and x is not None}, reverse=True)
        rank = scores.index(s) + 1 if s is not None else len(scores) + 1
        expected.append((i, g, s, rank))
    actual = dense_rank_desc(df, "grp", "score", "rank", groups_bound=4).collect()
    assert_same_bag([tuple(r) for r in actual], expected)
