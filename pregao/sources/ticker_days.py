"""Parquet files of zones that hold a folder per ticker-day.

Hadoop's local file system starts a process for every file and folder it makes,
to set its mode, which takes far longer than writing a few bars. On such a file
system the tasks write these files through Arrow instead. Spark still deals out
and sorts the rows. Tasks read them through Arrow too, since Spark's reader takes
several times longer to open a small file, and its discovery of partitions takes
time with the square of their number.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from pregao.session import materialize

#: Characters that Spark writes as ``%XX`` in the name of a partition's folder.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Rows that a reading task hands over at once.
AT_ONCE = 50_000


def local_path(spark: SparkSession, root: str) -> str | None:
    """``root`` as a plain path if it lies on the local (or a mounted) file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    scheme = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getUri().getScheme()
    return path.toUri().getPath() if scheme == "file" else None


def folder_of(names: list[str], values: tuple[str | None, ...]) -> str:
    """The folder of a partition below its root, named as Spark names it."""
    escaped = [ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v) if v else NO_VALUE for v in values]
    return "/".join(f"{n}={v}" for n, v in zip(names, escaped, strict=True))


def _keys(batch: pa.RecordBatch, count: int) -> list[tuple]:
    return list(zip(*[c.to_pylist() for c in batch.columns[-count:]], strict=True))


def stored_partitions(keys: DataFrame, path: str) -> DataFrame:
    """Those of the partitions ``keys`` (as text) that have a folder below ``path``."""
    names = keys.columns

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([os.path.isdir(f"{path}/{folder_of(names, k)}") for k in _keys(batch, len(names))], pa.bool_()))

    return keys.mapInArrow(present, keys.schema)


def append_files(dealt: DataFrame, path: str, partitions: list[str]) -> None:
    """Add the rows of ``dealt``, sorted by ``partitions`` within each task, to the
    zone at ``path``: one file for each folder and task.

    Files are hidden from readers until all of them are written. A repeated task
    writes the same names again, so no row is stored twice.
    """
    write_id = uuid.uuid4().hex
    os.makedirs(path, exist_ok=True)
    data = [c for c in dealt.columns if c not in partitions]
    rows = dealt.select(*data, *[F.col(p).cast("string").alias(p) for p in partitions])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}-{write_id}.snappy.parquet"
        folders, writer = [], None
        try:
            for batch in batches:
                keys, bars = _keys(batch, len(partitions)), batch.select(data)
                for key, places in groupby(range(len(keys)), keys.__getitem__):
                    first = next(places)
                    folder = folder_of(partitions, key)
                    if not folders or folder != folders[-1]:
                        if writer:
                            writer.close()
                        os.makedirs(f"{path}/{folder}", exist_ok=True)
                        writer = pq.ParquetWriter(f"{path}/{folder}/.{name}", bars.schema, store_schema=False)
                        folders.append(folder)
                    writer.write_batch(bars.slice(first, 1 + sum(1 for _ in places)))
        finally:
            if writer:
                writer.close()
        yield pa.RecordBatch.from_pydict({"folder": pa.array(folders, pa.string()), "name": pa.array([name] * len(folders), pa.string())})

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, name in _keys(batch, 2):
                try:
                    os.rename(f"{path}/{folder}/.{name}", f"{path}/{folder}/{name}")
                except FileNotFoundError:  # a repeated task finds files that the first attempt has shown
                    os.stat(f"{path}/{folder}/{name}")
            yield batch

    written = materialize(rows.mapInArrow(write, "folder string, name string"))
    written.mapInArrow(show, written.schema).write.format("noop").mode("overwrite").save()


def _visible(folder: str) -> list[os.DirEntry]:
    with os.scandir(folder) as entries:
        return [e for e in entries if e.name[0] not in "._"]


def _value(folder: str) -> str | None:
    text = folder.partition("=")[2]
    return None if text == NO_VALUE else re.sub("%([0-9A-Fa-f]{2})", lambda c: chr(int(c[1], 16)), text)


def _files(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in [*names, "file"]])


def has_partitions(path: str, partitions: list[str]) -> bool:
    """Whether the first folders below ``path`` go down to the last of ``partitions``."""
    for name in partitions:
        path = next((e.path for e in _visible(path) if e.name.startswith(f"{name}=")), None)
        if path is None:
            return False
    return True


def zone_files(spark: SparkSession, path: str, partitions: list[str]) -> DataFrame:
    """Every file of the zone at ``path`` now, with its partition's values as text.

    The upper folders are listed here until there are enough of them for all
    cores; tasks list what is below.
    """
    heads, depth = [path], 0
    tasks = 4 * spark.sparkContext.defaultParallelism
    while depth < len(partitions) and len(heads) < tasks:
        heads, depth = [e.path for h in heads for e in _visible(h) if e.name.startswith(f"{partitions[depth]}=")], depth + 1

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for head in batch[0].to_pylist():
                folders = [head]
                for name in partitions[depth:]:
                    folders = [e.path for f in folders for e in _visible(f) if e.name.startswith(f"{name}=")]
                found = [(*map(_value, f.split("/")[-len(partitions) :]), e.path) for f in folders for e in _visible(f)]
                columns = zip(*found) if found else [[]] * (len(partitions) + 1)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], [*partitions, "file"])

    # Starting a task takes longer than listing some hundred folders.
    heads = spark.createDataFrame([(h,) for h in heads], "head string").repartition(max(1, min(len(heads), tasks)), "head")
    return materialize(heads.mapInArrow(below, _files(partitions)))


def partition_files(keys: DataFrame, path: str) -> DataFrame:
    """The files that the partitions ``keys`` (as text) hold now. No other folders
    of the zone at ``path`` are looked at."""
    names = keys.columns

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folders = [f"{path}/{folder_of(names, k)}" for k in _keys(batch, len(names))]
            files = [[e.path for e in _visible(f)] if os.path.isdir(f) else [] for f in folders]
            at = pa.array(np.repeat(np.arange(len(files)), [len(f) for f in files]))
            yield pa.RecordBatch.from_arrays([*[c.take(at) for c in batch.columns], pa.array([x for f in files for x in f], pa.string())], [*names, "file"])

    # Looking at folders takes time, though their names are few bytes: all cores share it.
    dealt = keys.repartition(keys.sparkSession.sparkContext.defaultParallelism, *names).distinct()
    return materialize(dealt.mapInArrow(within, _files(names)))


def read_files(files: DataFrame, schema: StructType) -> DataFrame:
    """The rows of ``files`` in the columns of ``schema``, then the ``file`` each is in,
    encoded as Spark encodes locations. A column that a file lacks is null."""
    partitions = files.columns[:-1]
    stored = StructType([f for f in schema.fields if f.name not in partitions])
    whole = StructType([*stored.fields, *_files(partitions).fields])
    wanted = to_arrow_schema(stored)

    def bars(path: str) -> Iterator[pa.Table]:
        with pq.ParquetFile(path, pre_buffer=False) as file:
            present = [n for n in wanted.names if n in file.schema_arrow.names]
            for batch in file.iter_batches(AT_ONCE, columns=present, use_threads=False):
                yield pa.Table.from_arrays(
                    [batch[f.name].cast(f.type) if f.name in present else pa.nulls(len(batch), f.type) for f in wanted], schema=wanted
                )

    def joined(tables: list[pa.Table], places: list[int], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at = pa.array(np.repeat(places, [len(t) for t in tables]))
        table = pa.concat_tables(tables)
        for name, column in zip(partitions, batch.columns):
            table = table.append_column(name, column.take(at))
        table = table.append_column("file", pa.array([quote(f) for f in batch["file"].to_pylist()], pa.string()).take(at))
        yield from table.combine_chunks().to_batches()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables, places, rows = [], [], 0
            for place, path in enumerate(batch["file"].to_pylist()):
                for table in bars(path):
                    tables.append(table)
                    places.append(place)
                    rows += len(table)
                    if rows >= AT_ONCE:
                        yield from joined(tables, places, batch)
                        tables, places, rows = [], [], 0
            if tables:
                yield from joined(tables, places, batch)

    tasks = max(files.sparkSession.sparkContext.defaultParallelism, files.count() // 5000)
    return files.repartition(tasks, "file").mapInArrow(read, whole).select(*schema.names, "file")
