import json
import os
import tempfile
import time

import pytest
from pyspark.sql import types as T

from sluice.sources import stored_schemas as ss
from sluice.sources.files import read_tagged_records
from sluice.sources.growing import GrowingFolder


def put(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_growing_folder_takes_new_and_changed_files_once(spark):
    folder, state = tempfile.mkdtemp(prefix="grow-"), tempfile.mkdtemp(prefix="state-")
    put(folder, "a b.txt", "1\n2\n")
    put(folder, "b.txt", "3\n")
    put(folder, "empty.txt", "")
    taken = GrowingFolder(spark, folder, state)
    assert taken.take() == 3 and taken.take() == 0
    time.sleep(0.02)
    put(folder, "b.txt", "4\n5\n6\n")
    put(folder, "c.txt", "7\n")
    assert GrowingFolder(spark, folder, state).take() == 2 and taken.take() == 0
    assert sorted((r.file_name.replace("%20", " "), r.run) for r in taken.files().collect()) == [("a b.txt", 1), ("b.txt", 2), ("c.txt", 2), ("empty.txt", 1)]
    assert sorted(r.value for r in taken.lines().collect()) == sorted(r.value for r in spark.read.text(folder).collect())
    put(folder, "a b.txt", "")
    assert taken.take() == 1 and sorted(r.value for r in taken.lines().collect()) == ["4", "5", "6", "7"]


OLD = T.StructType().add("id", T.LongType()).add("at", T.StructType().add("x", T.LongType()))
NEW = T.StructType().add("id", T.LongType()).add("at", T.StructType().add("y", T.StringType())).add("tags", T.ArrayType(T.StringType()))


def test_schemas_of_two_generations_are_merged(spark):
    folder = tempfile.mkdtemp(prefix="schemas-")
    put(folder, "v1.json", json.dumps(OLD.jsonValue(), indent=2))
    put(folder, "v2.json", json.dumps(NEW.jsonValue()))
    assert ss.load_schemas(spark, folder).simpleString() == "struct<id:bigint,at:struct<x:bigint,y:string>,tags:array<string>>"
    with pytest.raises(ValueError, match="schema.id is bigint in one schema file and string in another"):
        ss.merged_type(OLD, T.StructType().add("id", T.StringType()))


def test_bad_lines_are_kept_apart_and_affect_no_other(spark):
    good = ['{"id":1,"at":{"x":5}}', '{"id":2,"at":{"y":"a"},"tags":["t"]}', '{"id":null}', "{}", ' {"id":3,"more":[1]} ']
    bad = ['{"id":4', '{"id":"5"}', '{"id":6}{"id":7}', '[{"id":8}]', "text", "9", '{"id":1.5}', '{"at":{"x":"6"}}', '{"id":99999999999999999999}', '{"id":1} x']
    folder = tempfile.mkdtemp(prefix="lines-")
    for name in ("lines", "schemas"):
        os.mkdir(os.path.join(folder, name))
    put(folder, "lines/a.json", "\n".join(good + bad) + "\n")
    put(folder, "schemas/a", json.dumps(OLD.jsonValue()))
    put(folder, "schemas/b", json.dumps(NEW.jsonValue()))
    typed = ss.ingest_lines(spark, f"{folder}/lines", f"{folder}/schemas", f"{folder}/typed")
    assert {r.line for r in typed.where("is_bad").collect()} == set(bad)
    got = {r.line: (r.record.id, r.record["at"] and r.record["at"].x, r.record.tags) for r in typed.where("NOT is_bad").collect()}
    assert got == dict(zip(good, [(1, 5, None), (2, None, ["t"]), (None, None, None), (None, None, None), (3, None, None)]))
    assert set(os.listdir(f"{folder}/typed")) >= {"is_bad=true", "is_bad=false"}


def test_tagged_records_over_many_lines(spark):
    path = tempfile.mkdtemp(prefix="tagged-")
    put(path, "r.txt", "<rec>\n<id>1</id>\n<v>a\nb\r\nc<\\v>\n<\\rec>\n<rec><v> x </v><id>2<\\id><\\rec>\n<rec><id>3</id><v></v><\\rec>\n<rec><v>open</rec>\n<\\rec>\n\n")
    got = [tuple(r) for r in read_tagged_records(spark, path, "<\\rec>", ["id", "v"]).collect()]
    assert got == [("1", "a b c"), ("2", " x "), ("3", ""), (None, None)]
