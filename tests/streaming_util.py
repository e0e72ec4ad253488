"""Helpers to cut a table into several files so a stream sees several batches."""

import os
import tempfile


def stage_parts(parts, stage, table):
    """Write each DataFrame as one Parquet file named <table>-<i>.parquet in stage."""
    existing = len([f for f in os.listdir(stage) if f.startswith(table + "-")])
    for i, part in enumerate(parts):
        tmp = tempfile.mkdtemp(prefix="part-")
        part.coalesce(1).write.mode("overwrite").parquet(tmp + "/out")
        f = [x for x in os.listdir(tmp + "/out") if x.endswith(".parquet")][0]
        os.link(os.path.join(tmp, "out", f), os.path.join(stage, f"{table}-{existing + i}.parquet"))
