"""Generated catalogue and country lines, parsed by Spark and by plain Python."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pluvia.sources import catalogue as cat

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHITE = " \t\r\u00a0"

token = st.one_of(
    st.from_regex(DECIMAL, fullmatch=True),
    st.text(alphabet="AZQX0123456789.-+?eE", min_size=1, max_size=8),
)
gap = st.text(alphabet=WHITE, min_size=1, max_size=3)


@st.composite
def line(draw):
    parts = draw(st.lists(token, min_size=0, max_size=6))
    lead = draw(st.text(alphabet=WHITE, max_size=2))
    return lead + "".join(p + draw(gap) for p in parts[:-1]) + (parts[-1] if parts else "")


def python_stations(lines):
    out = []
    for ln in lines:
        t = ln.split()
        if len(t) >= 3 and DECIMAL.fullmatch(t[1]) and DECIMAL.fullmatch(t[2]):
            out.append((t[0], float(t[1]), float(t[2])))
    return sorted(out)


def python_countries(lines):
    # In the country list only ASCII white space separates; a no-break space is a character.
    out = []
    for ln in lines:
        s = ln.strip(" \t\r\n\f\v")
        m = re.match(r"([^ \t\r\n\f\v]+)[ \t\r\n\f\v]+(.*)$", s, re.S) if s else None
        if m and m.group(2):
            out.append((m.group(1), m.group(2)))
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(line(), min_size=1, max_size=60))
def test_station_parsing_matches_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert sorted(tuple(r) for r in cat.read_stations(df).collect()) == python_stations(lines)


country_line = st.builds(lambda lead, code, sep, name, tail: lead + code + sep + name + tail,
                         st.text(alphabet=" \t", max_size=2), st.text(alphabet="ABXYab", min_size=0, max_size=3),
                         st.text(alphabet=" \t", min_size=0, max_size=3),
                         st.text(alphabet="Ab ,'\"é\u00a0", max_size=12), st.sampled_from(["", " ", "\r", "  "]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(country_line, min_size=1, max_size=60))
def test_country_parsing_matches_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert sorted(tuple(r) for r in cat.read_countries(df).collect()) == python_countries(lines)
