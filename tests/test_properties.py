"""Property checks of Column functions against plain Python, many values per Spark job."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pathwright.functions.text import CONTROL_AND_SPACE, trim_control

OPTION = st.sampled_from(["Cheese", "Pepperoni", "Sausage", "cheese", None])
TEXT = st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", "\n", "\x00", "\x1f", " ", "é", "ß"]), max_size=8)


def python_remove_first(options, value):
    if options is None:
        return None
    out = list(options)
    if value is not None and value in out:
        out.remove(value)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_trim_control_agrees_with_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(trim_control("s")).collect()]
    assert got == [None if v is None else v.strip(CONTROL_AND_SPACE) for v in values]
