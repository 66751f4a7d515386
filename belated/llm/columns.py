"""Python steps over whole text columns, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from belated.session import run_dir, ship_package

# Texts differ in length by orders of magnitude, so batches are bounded by size.
BATCH_BYTES = 8 << 20


def add_columns(rows: DataFrame, text: str, fields: StructType,
                compute: Callable[..., list[pa.Array]], keep: list[str] | None = None,
                before: list[str] | None = None) -> DataFrame:
    """The columns named in keep (default: all), then those that compute makes.

    compute gets the text column of a batch, nulls included, and returns one
    array for each field.  A column of rows with the name of a field, in any
    case, gives way to the field.  With before, compute also gets a list of
    rows with the present values of these columns.
    """
    made = {f.name.lower() for f in fields}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in made]
    spark = rows.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    name = text if text in kept else "_input"
    source = rows.select(*[F.col(f"`{c}`") for c in kept],
                         *([] if text in kept else [F.col(f"`{text}`").alias(name)]),
                         *([F.struct(*before).alias("_before")] if before else []))
    schema = StructType([source.schema[c] for c in kept] + list(fields))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                more = [batch.column("_before").to_pylist()] if before else []
                arrays = [batch.column(c) for c in kept] + compute(batch.column(name), *more)
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return source.mapInArrow(run, schema)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """rows written to the folder that all executors share, and read from there.

    Later steps then start from files instead of repeating the work that made
    rows, whichever executors are lost meanwhile.
    """
    path = f"{run_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
