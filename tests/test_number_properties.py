"""Number conversions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from delaycast.functions import lenient_double, lenient_int, strict_int

WS = " \t\n\x0b\x0c\r"
INT32 = range(-(2**31), 2**31)


def py_strict(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if v in INT32 else None


def py_lenient(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    whole = t.split(".")[0]
    v = int(whole) if whole.strip("+-") else 0
    return v if v in INT32 else None


def py_double(s):
    if s is None:
        return None
    t = s.strip(WS)
    if t == "NaN":
        return float("nan")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE \tNaA\n", max_size=12),
    st.from_regex(r"[ \t]?[+-]?[0-9]{0,11}(\.[0-9]{0,3})?[ \t]?", fullmatch=True),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_conversions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", strict_int("s"), lenient_int("s"), lenient_double("s")).collect()
    for s, si, li, ld in rows:
        assert si == py_strict(s), repr(s)
        assert li == py_lenient(s), repr(s)
        want = py_double(s)
        if want is None:
            assert ld is None, repr(s)
        elif math.isnan(want):
            assert math.isnan(ld), repr(s)
        else:
            assert ld == want, repr(s)
