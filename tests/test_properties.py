"""Property tests: Spark results against plain-Python statements of the same
rules, on random inputs."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.plans import notes, sales

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
MARKER = re.compile(r"N[0-9]{1,9}\s?-")


def python_parse(line):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 4:
        return None, "too few fields"
    value = fields[3].strip(" ")
    if not PLAIN.fullmatch(value):
        return None, "bad value"
    return (fields[0].strip(" "), fields[1].strip(" "), fields[2].strip(" "), float(value)), None


lines = st.lists(st.text(alphabet="0123456789,. -+$aZ", max_size=24), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_sales_parsing_matches_rules(spark, rows):
    df = spark.createDataFrame(list(enumerate(rows)), "line_no bigint, line string")
    got = {r.line_no: r for r in sales.parse_sales_lines(df).collect()}
    for i, line in enumerate(rows):
        parsed, error = python_parse(line)
        r = got[i]
        assert r.error == error, (line, r)
        if parsed:
            assert (r.transaction_id, r.customer_id, r.item_id) == parsed[:3]
            assert r.item_value == parsed[3]


def python_split(text):
    cuts = [m.start() for m in re.finditer(r"(?=N[0-9]{1,9}\s?-)", text)]
    bounds = [0] + [c for c in cuts if c > 0] + [len(text)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]


texts = st.lists(st.text(alphabet="N0123456789 -xé", max_size=30), min_size=1, max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_note_split_laws(spark, rows):
    df = spark.createDataFrame([(i, "n", t) for i, t in enumerate(rows)], "inst_note_ver_id bigint, inst_no string, note_text string")
    got = {}
    for r in notes.split_notes(df).collect():
        got.setdefault(r.inst_note_ver_id, []).append((r.piece_no, r.piece))
    for i, text in enumerate(rows):
        pieces = [p for _, p in sorted(got.get(i, []))]
        assert pieces == python_split(text)
        assert "".join(pieces) == text
        assert all(p for p in pieces)
        assert all(MARKER.match(p) for p in pieces[1:])
