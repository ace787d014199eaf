"""Delivering record changes to a service so that no accepted change is sent twice.

Records are dealt into batches by a hash of their ids, so a repeated task, or a job that is
started again with the same changes, forms the same batches. The answer to each batch
is noted in a journal folder as soon as it arrives, and a batch with an answer is not sent.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.sources.records import Transport


def shared_folder(folder: str):
    """The file system of a folder that every task can open, and its path there."""
    from pyarrow import fs

    uri = folder if "://" in folder or not folder.startswith("file:") else folder.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(uri)


def deliver(changes: DataFrame, transport: Transport, journal: str, attempt: int = 1,
            batch_size: int = 200) -> DataFrame:
    """Send every row of ``changes`` once and return ``id, attempt, status`` for each.

    ``changes`` has a unique text column ``id``; a record carries all columns and its ``attempt``.
    ``journal`` is a folder shared by all tasks, one for each set of changes. If a task is lost after the
    service took a batch and before its answer was noted, the same batch is sent again under
    the same ``_batch`` name, by which a service can tell it.
    """
    batches = changes.count() // batch_size + 1

    def send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs

        name = f"attempt-{attempt}-batch-{key[0]}-of-{batches}"
        files, folder = shared_folder(journal)
        path = f"{folder.rstrip('/')}/{name}.json"
        if files.get_file_info(path).type == fs.FileType.NotFound:
            rows = rows.sort_values("id").drop(columns="_batch").astype(object)
            records = rows.where(rows.notna(), None).to_dict("records")
            answers = transport([{**r, "attempt": attempt, "_batch": name} for r in records])
            if len(answers) != len(records):
                raise RuntimeError("the transport answered another number of records than it got")
            files.create_dir(folder, recursive=True)
            with files.open_output_stream(f"{path}.new") as out:
                out.write(json.dumps([[r["id"], a[0]] for r, a in zip(records, answers)]).encode())
            files.move(f"{path}.new", path)
        with files.open_input_stream(path) as stream:
            noted = json.loads(stream.read())
        return pd.DataFrame({"id": [i for i, _ in noted], "attempt": attempt, "status": [s for _, s in noted]})

    batch = F.pmod(F.xxhash64("id"), F.lit(batches))
    return changes.withColumn("_batch", batch).groupBy("_batch").applyInPandas(send, "id string, attempt int, status string")
