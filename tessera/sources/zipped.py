"""CSV members of zip archives as one table.

Archives are read with Spark's ``binaryFile`` source, one row (and so one
task's worth of work) per archive; each CSV member is parsed inside the task
and emitted as Arrow batches, so no archive passes through the driver.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string

from ..session import ship_package


class MissingArchiveError(FileNotFoundError):
    """An archive named by the caller does not exist."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def read_zipped_csv(spark: SparkSession, archives: Sequence[str], schema: str, member_suffix: str = ".csv", rows_per_batch: int = 4096) -> DataFrame:
    """Rows of every CSV member of the archives, with ``member`` and ``row_no`` (0-based line order).

    ``schema`` lists the CSV's columns in file order (DDL). Raises
    ``MissingArchiveError`` naming the first missing archive. Empty cells
    become nulls.
    """
    missing = [a for a in archives if not _exists(spark, a)]
    if missing:
        raise MissingArchiveError(f"archive not found: {missing[0]}")
    csv_struct = _parse_datatype_string(schema)
    out_struct = _parse_datatype_string("member string, row_no bigint, " + schema)
    arrow_types = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "float": pa.float32()}
    column_types = {f.name: arrow_types[f.dataType.simpleString()] for f in csv_struct.fields}
    out_schema = pa.schema(
        [("member", pa.string()), ("row_no", pa.int64())] + [(f.name, column_types[f.name]) for f in csv_struct.fields]
    )

    def run(batches):
        for batch in batches:
            for blob in batch.column("content").to_pylist():
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or not info.filename.endswith(member_suffix):
                            continue
                        member = info.filename.rsplit("/", 1)[-1]
                        with zf.open(info) as fh:
                            reader = pacsv.open_csv(
                                fh,
                                read_options=pacsv.ReadOptions(block_size=1 << 22),
                                convert_options=pacsv.ConvertOptions(column_types=column_types, strings_can_be_null=True),
                            )
                            start = 0
                            for chunk in reader:
                                n = chunk.num_rows
                                cols = [pa.array([member] * n, pa.string()), pa.array(np.arange(start, start + n, dtype=np.int64))]
                                cols += [chunk.column(f.name) for f in csv_struct.fields]
                                start += n
                                table = pa.Table.from_arrays(cols, schema=out_schema)
                                for rb in table.to_batches(max_chunksize=rows_per_batch):
                                    yield rb

    ship_package(spark)
    files = spark.read.format("binaryFile").load(list(archives)).select("content")
    return files.mapInArrow(run, StructType(out_struct.fields))
