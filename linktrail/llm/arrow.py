"""Running plain Python functions over table columns in bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linktrail.session import work_dir

# Rows that a Python worker holds at once. Documents can be long, so this is
# far below Spark's default of 10,000.
BATCH_ROWS = 500

# Applications whose workers already have the package.
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the workers of an application this package, wherever the job was started."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        archive.mkdir(package.name)
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'code')}/{package.name}.zip")
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    out.write(held.getvalue())
    out.close()
    sc.addPyFile(target.toString())
    _shipped.add(sc.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers find this package and hold few rows at once."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def map_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``fn`` to the rows of each partition; both sides stream.

    ``fn`` gets an iterator of row tuples and yields tuples of ``schema``. The
    rows of a partition arrive in order, a few hundred in memory at a time.
    """
    prepare_workers(df.sparkSession)
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        held: list[tuple] = []
        for row in fn(rows):
            held.append(row)
            if len(held) >= BATCH_ROWS:
                yield _batch(held, out)
                held = []
        if held:
            yield _batch(held, out)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=f.type) for values, f in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
