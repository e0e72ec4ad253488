import datetime
import tempfile

from sluice.streaming.events import event_ingest_job
from tests.streaming_util import stage_parts

# Property texts made up for the test, with the value each one should give, or None where it is at fault.
PROPS = [('{"k": 5}', 5), (' {"k":-7,"other":{"k":"x"}}\n', -7), ("{}", "absent"), ('{"k":null}', "absent"), (None, "absent"),
         ('{"k":3.0}', None), ('{"k":"3"}', None), ('{"k":9223372036854775808}', None), ("[1]", None), ('{"k":1} {"k":2}', None),
         ("", None), ("{'k':1}", None), ('{"k":1', None), ('{"k":9223372036854775807}', 9223372036854775807)]


def test_batches_and_restarts_give_one_table(spark):
    rows = [(i, datetime.datetime(2024, 1, 1 + i % 3) if i % 5 else None, i, "view" if i % 2 else None, 0.5, p)
            for i, (p, _) in enumerate(PROPS)]
    rows.append(rows[0])  # repeated rows all stay
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    events = spark.createDataFrame(rows, schema)
    root, stage, out = (tempfile.mkdtemp(prefix="events-") for _ in range(3))
    events.write.parquet(f"{root}/events.parquet")
    kw = dict(out_dir=out, table="events_of_test", source_dir=stage, max_files_per_trigger=1, glob="events-*.parquet")
    stage_parts([events.where("event_id < 4"), events.where("event_id BETWEEN 4 AND 8")], stage, "events")
    event_ingest_job(spark, root, **kw)
    stage_parts([events.where("event_id > 8")], stage, "events")
    event_ingest_job(spark, root, **kw)
    table, quarantine, counts = event_ingest_job(spark, root, **kw)
    try:
        want = [(r[0], r[1], r[1] and r[1].date(), r[2], r[3], r[4], k if isinstance(k, int) else None, p if k is None else None)
                for r in rows for p, k in [PROPS[r[0]]]]
        assert sorted(map(tuple, table.collect()), key=str) == sorted(want, key=str)
        assert sorted(r.event_id for r in quarantine.collect()) == [i for i, (_, k) in enumerate(PROPS) if k is None]
        assert {r.event_type: r.events for r in counts.collect()} == {"view": 7, None: 8}
    finally:
        spark.sql("DROP TABLE events_of_test")
