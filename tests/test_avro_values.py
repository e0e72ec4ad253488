import glob

import pytest
from pyspark.sql import functions as F

from sluice.functions.avro_values import decode_messages, encode_record, record_fields
from sluice.session import new_run_dir
from sluice.sources.files import write_avro
from sluice.sources.streams import table_stream
from sluice.streaming.avro_messages import PERSON_SCHEMA, decode_stream, json_to_avro, stream_avro_decode_query

SCHEMA = """{"type": "record", "name": "r", "fields": [{"name": "n", "type": ["null", "long"]}, {"name": "i", "type": "int"},
 {"name": "t", "type": ["string", "null"]}, {"name": "b", "type": "boolean"}, {"name": "raw", "type": "bytes"}]}"""
COLUMNS = "n long, i int, t string, b boolean, raw binary"
ROWS = [(0, 0, "", True, b""), (-1, 63, "é日😀", False, b"\x00\xff"), (None, -64, None, True, b"a" * 300),
        (2**63 - 1, 2**31 - 1, "x" * 9000, False, b"\x80"), (-2**63, -2**31, " ", True, b"q"), (64, -65, "a\nb", False, b"")]


def encoded(spark, rows=ROWS):
    return spark.createDataFrame(rows, COLUMNS).select("*", encode_record(F.struct("*"), SCHEMA).alias("msg_value"))


def test_known_bytes(spark):
    got = encoded(spark, [(64, -65, "é", True, b"\x07"), (None, 1, None, False, b"")]).collect()
    assert bytes(got[0].msg_value) == b"\x02\x80\x01" b"\x81\x01" b"\x00\x04\xc3\xa9" b"\x01" b"\x02\x07"
    assert bytes(got[1].msg_value) == b"\x00" b"\x02" b"\x02" b"\x00" b"\x00"


def test_decoding_gives_the_rows_back(spark):
    got = decode_messages(encoded(spark).select("msg_value"), SCHEMA).collect()
    assert {r.status for r in got} == {"read"} and {r.msg_value for r in got} == {None}
    plain = lambda r: (r.n, r.i, r.t, r.b, bytes(r.raw))
    assert sorted(map(plain, got), key=repr) == sorted(ROWS, key=repr)


def test_values_equal_those_in_avro_files(spark):
    schema = """{"type": "record", "name": "r", "fields": [{"name": "n", "type": ["long", "null"]}, {"name": "t", "type": ["string", "null"]}]}"""
    for row in [(123456789012, "Ørn"), (None, "x" * 200), (-77, None)]:
        df, path = spark.createDataFrame([row], "n long, t string"), new_run_dir(spark, "one-record")
        value = bytes(df.select(encode_record(F.struct("*"), schema)).first()[0])
        spark.conf.set("spark.sql.avro.compression.codec", "uncompressed")
        try:
            write_avro(df, path)
        finally:
            spark.conf.unset("spark.sql.avro.compression.codec")
        contents = []
        for part in glob.glob(f"{path}/*.avro"):
            with open(part, "rb") as file:
                contents.append(file.read())
        assert sum(value in content for content in contents) == 1


def test_unreadable_values_are_kept(spark):
    good = [bytes(r.msg_value) for r in encoded(spark).collect()]
    bad = [g[:k] for g in good[:3] for k in range(len(g))] + [g + b"\x00" for g in good]  # made-up damage: cut off, or bytes left over
    bad += [b'{"n": 1}', b"\x00\x02\x00\x02\xff\x01\x00", b"\xff" * 30, b"\x00\x02\x02\x05\x00"]
    rows = [(i, v) for i, v in enumerate([*bad, *good, None])]
    got = {r.k: r for r in decode_messages(spark.createDataFrame(rows, "k int, msg_value binary"), SCHEMA).collect()}
    assert len(got) == len(rows)
    for i, value in enumerate(bad):
        assert got[i].status == "unreadable" and bytes(got[i].msg_value) == value and (got[i].n, got[i].i, got[i].t) == (None, None, None)
    assert all(got[len(bad) + i].status == "read" for i in range(len(good)))
    assert got[len(rows) - 1].status == "empty"


def test_unsupported_types_and_clashing_names(spark):
    with pytest.raises(ValueError, match="unsupported"):
        record_fields('{"fields": [{"name": "x", "type": {"type": "array", "items": "int"}}]}')
    with pytest.raises(ValueError, match="status"):
        decode_messages(spark.createDataFrame([], "msg_value binary, status int"), SCHEMA)


def test_json_text_to_avro(spark):
    schema = '{"fields": [{"name": "id", "type": ["int", "null"]}, {"name": "name", "type": ["string", "null"]}]}'
    texts = ['{"id": 3, "name": "Ada"}', '{"name": null}', '{"id": "x"}', "no json", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, msg_value string")
    got = {r.k: (r.msg_value and bytes(r.msg_value), r.rejected) for r in json_to_avro(rows, schema).collect()}
    assert got == {0: (b"\x00\x06\x00\x06Ada", None), 1: (b"\x02\x02", None), 2: (None, texts[2]), 3: (None, texts[3]), 4: (None, None)}


def test_person_stream_keeps_every_message_once(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/person_feed.parquet")
    got = stream_avro_decode_query(spark, sf0001)
    place = ["kafka_partition", "msg_offset"]
    assert got.count() == feed.count() == got.select(place).distinct().count()
    # encoding what was read gives the messages back
    again = got.where("status = 'read'").withColumn("coded", encode_record(F.struct(*[f.name for f in record_fields(PERSON_SCHEMA)]), PERSON_SCHEMA))
    joined = again.select(*place, "coded").join(feed, place)
    assert joined.where("coded = msg_value").count() == again.count() > 0.9 * feed.count()


def test_restarted_stream_takes_only_new_files(spark, sf0001):
    feed, folder = spark.read.parquet(f"{sf0001}/person_feed.parquet"), new_run_dir(spark, "person-parts")
    for part in (0, 1):
        feed.where(f"msg_offset % 2 = {part}").write.mode("append").parquet(f"{folder}/person_feed.parquet")
        got = decode_stream(table_stream(spark, folder, "person_feed"), PERSON_SCHEMA, f"{folder}/out")
    assert got.count() == feed.count()
