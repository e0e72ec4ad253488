import datetime
import os
import tempfile
from sluice.sources import files as src


def _tmp():
    return tempfile.mkdtemp(prefix="src-")


def test_text_and_whole_files(spark):
    d = _tmp()
    for i in range(2):
        with open(os.path.join(d, f"f{i}.txt"), "w") as fh:
            fh.write(f"a{i}\nb{i}\n")
    assert src.read_text(spark, d).count() == 4
    whole = src.read_whole_files(spark, d).collect()
    assert len(whole) == 2 and all(r.value.count("\n") == 2 for r in whole)


def test_delimited_and_whitespace(spark):
    d = _tmp()
    with open(os.path.join(d, "p.txt"), "w") as fh:
        fh.write("cost|dob|name\n2000|1980-01-02|x\n7000|1990-05-06|\n")
    typed = src.read_delimited_typed(spark, d, "cost int, dob date, name string", sep="|").collect()
    assert typed[0].cost == 2000 and typed[0].dob == datetime.date(1980, 1, 2) and typed[1].name is None
    w = _tmp()
    with open(os.path.join(w, "h.txt"), "w") as fh:
        fh.write(" 0.1  18.0 2.3 0 0.5 6.5 65.2\n0.2 0.0 7.0 0 0.4 x 78.9\n\n")
    rows = src.read_whitespace(spark, w, [0, 1, 5, 6], ["crime", "zone", "rooms", "age"]).collect()
    assert (rows[0].crime, rows[0].zone, rows[0].rooms, rows[0].age) == (0.1, 18.0, 6.5, 65.2)
    assert rows[1].rooms == -1.0


def test_json_checked_quarantines_bad_lines(spark):
    d = _tmp()
    with open(os.path.join(d, "c.json"), "w") as fh:
        fh.write('{"itemNo":1,"name":"a","speed":10}\n{"itemNo":2,"name":"b","speed":"fast"}\nnot json\n')
    good, bad = src.read_json_checked(spark, d, src.T.StructType.fromDDL("itemNo long, name string, speed long"))
    assert good.count() == 1 and bad.count() == 2


def test_xml_and_tagged_records(spark):
    d = _tmp()
    with open(os.path.join(d, "c.xml"), "w") as fh:
        fh.write('<root><patcit category="X"><document-id><country>US</country>'
                 '<doc-number>123</doc-number></document-id></patcit>'
                 '<patcit category="Y"><document-id><country>EP</country></document-id></patcit></root>')
    x = src.read_xml(spark, d, "patcit").collect()
    assert {r._category for r in x} == {"X", "Y"}
    t = _tmp()
    with open(os.path.join(t, "r.txt"), "w") as fh:
        fh.write("<rec><id>1</id><v>a<\\/v></rec><rec><id>2</id></rec>")
    recs = src.read_tagged_records(spark, t, "</rec>", ["id", "v"]).collect()
    assert [(r.id, r.v) for r in recs] == [("1", "a"), ("2", None)]


def test_run_sql_and_from_rows(spark):
    df = src.from_rows(spark, [], "a int")
    assert df.count() == 0
    out = src.run_sql(spark, "SELECT count(*) AS n FROM t WHERE a > :x", {"x": 1},
                      t=src.from_rows(spark, [(1,), (2,), (3,)], "a int"))
    assert out.first().n == 2


def test_views_schemas_and_multiline_json(spark):
    d = _tmp()
    with open(os.path.join(d, "cars.json"), "w") as fh:
        fh.write('[{"itemNo": 1, "name": "a",\n  "speed": 10},\n {"itemNo": 2, "name": "b", "speed": 30}]')
    multi = src.read_json_multiline(spark, d, "itemNo long, name string, speed long")
    assert sorted(r.itemNo for r in multi.collect()) == [1, 2]
    view = src.file_view(spark, "cars_view", "json", os.path.join(d, "cars.json"))
    assert view.count() >= 1 and spark.sql("SELECT count(*) AS n FROM cars_view").first().n == view.count()
    s = _tmp()
    with open(os.path.join(s, "schema.json"), "w") as fh:
        fh.write(src.T.StructType.fromDDL("itemNo long, name string").json())
    schema = src.load_schema_file(spark, os.path.join(s, "schema.json"))
    assert schema.fieldNames() == ["itemNo", "name"]
    c = _tmp()
    with open(os.path.join(c, "t.tsv"), "w") as fh:
        fh.write("1\tx\n2\ty\n")
    named = src.read_delimited(spark, c, sep="\t", names=["id", "label"], infer=True)
    assert named.columns == ["id", "label"] and named.schema["id"].dataType.typeName() == "integer"
