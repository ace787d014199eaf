"""Running a function over whole texts in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text that one call works on; a longer text is worked on alone.
BYTES_PER_CALL = 4 << 20


def worker_memory(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returned the first time this Python worker asked for ``name``.

    Spark reuses its Python workers, while functions sent to them are new in every task;
    a module entry outlives the task. Only for values that follow from ``name`` alone. A worker
    keeps one of them: a job's next operator takes the room of the one before.
    """
    memory = vars(sys.modules.setdefault("funnelspark_worker_memory", ModuleType("funnelspark_worker_memory")))
    if name not in memory:
        memory.clear()
        memory[name] = make()
    return memory[name]


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps idle Python workers, and what they once held."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)     # only some C libraries have it
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def without(keep: list[str], added: StructType) -> list[str]:
    """The columns to keep, less those that share a name with an added one."""
    names = {name.lower() for name in added.names}
    return [name for name in keep if name.lower() not in names]


def map_texts(docs: DataFrame, keep: list[str], text: str, added: StructType,
              prepare: Callable[[], Callable[[list], dict]], limit: int = BYTES_PER_CALL) -> DataFrame:
    """Add columns computed from ``text`` to the columns ``keep`` of every row.

    ``prepare`` runs once per task and returns the function that turns a list of
    texts (None where null) into a dict of equally long columns. Columns of
    ``docs`` that are not named are not read; those of ``keep`` that are named like
    an added one give way to it.
    """
    keep = without(keep, added)
    at = keep.index(text) if text in keep else len(keep)       # a kept text is sent once, too
    source = docs.select(*keep) if text in keep else docs.select(*keep, text)
    schema = StructType(source.schema.fields[:len(keep)] + added.fields)
    types = to_arrow_schema(added)

    def run(batches):
        work = prepare()
        for batch in batches:
            for part in text_slices(batch, at, limit):
                columns = work(part.column(at).to_pylist())
                arrays = [pa.array(columns[f.name], f.type) for f in types]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *arrays],
                                                 names=[*part.schema.names[:len(keep)], *types.names])
        release_memory()

    return source.mapInArrow(run, schema)
