"""Property checks: generated inputs against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkwell.functions import person_name_parts, title_case
from inkwell.operators.ranking import rank_within

QUALIFIERS = {"JR", "SR", "II", "III", "IV", "V"}
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def python_name_parts(value):
    """The person-name rule, written directly."""
    last = value.split(",", 1)[0].upper()
    rest = value.rsplit(",", 1)[-1].upper()
    tokens = [t for t in re.sub(r"[^A-Z ]", "", rest).strip().split(" ") if t]
    qualifier = None
    if tokens and tokens[-1] in QUALIFIERS:
        qualifier = tokens.pop()
    first = tokens[0] if tokens else None
    middle = tokens[-1] if len(tokens) >= 2 else None
    return (first, middle, last, qualifier)


names = st.text(alphabet="abcXYZ ,.'-()éJRSIVn0", max_size=24)


@SETTINGS
@given(st.lists(names, min_size=1, max_size=30))
def test_name_parts_match_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [tuple(r.p) for r in df.select("i", person_name_parts(F.col("v")).alias("p")).orderBy("i").collect()]
    assert got == [python_name_parts(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet="abcXYZ é-'()1 ", max_size=16), min_size=1, max_size=30))
def test_title_case_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.t for r in df.select("i", title_case(F.col("v")).alias("t")).orderBy("i").collect()]
    assert got == [v.title() for v in values]


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 20)), min_size=0, max_size=120),
    st.integers(1, 9),
)
def test_ranks_do_not_depend_on_range_count(spark, rows, ranges):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v int")
    got = {(r.g, r.id): r.rk for r in rank_within(df, ["g"], ["v", "id"], "rk", num_ranges=ranges).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        members = sorted((v, i) for i, (gg, v) in enumerate(rows) if gg == g)
        expected.update({(g, i): n + 1 for n, (_, i) in enumerate(members)})
    assert got == expected
