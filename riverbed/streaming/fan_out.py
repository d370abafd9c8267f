"""Several outputs fed from one read of a stream, each holding every message once.

Each micro-batch is read, checked and written down once; every output then takes it from there.  A
marker per output says which batches it has.  After a failure Spark gives the batch again: outputs
that have it leave it, the others take it from the written rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riverbed.streaming.sinks import _fs_path, path_exists

Output = Callable[[DataFrame, int], None]


def fan_out_writer(rows_path: str, markers: str, prepare: Callable[[DataFrame, int], DataFrame],
                   outputs: Mapping[str, Output]) -> Output:
    """A ``foreachBatch`` function that hands one written copy of each batch to several outputs.

    ``prepare`` turns the batch into the rows to keep, below ``rows_path`` in the batch's own folder.  An
    output must replace what it wrote for the same batch before, as it may fail before its marker is set.
    """
    def once(spark: SparkSession, name: str, batch_id: int, work: Callable[[], None]) -> None:
        marker = f"{markers}/{name}/{batch_id}"
        if not path_exists(spark, marker):
            work()
            path, fs = _fs_path(spark, marker)
            fs.create(path, True).close()

    def write(df: DataFrame, batch_id: int) -> None:
        spark, folder = df.sparkSession, f"{rows_path}/batch={int(batch_id)}"

        def keep() -> None:
            df.persist()  # so that its source is read once
            try:
                prepare(df, batch_id).write.mode("overwrite").parquet(folder)
            finally:
                df.unpersist()

        once(spark, "rows", batch_id, keep)
        rows = spark.read.parquet(folder)
        for name, output in outputs.items():
            once(spark, name, batch_id, lambda output=output: output(rows, batch_id))

    return write
