"""Stateful Structured Streaming jobs over the raw long feed, one micro-batch per source file.

The source is a folder of Parquet files, one per delivered source file, read with
``maxFilesPerTrigger=1`` in arrival order. Every job keeps its state in its checkpoint (state
store or batch-keyed tables), so a restart neither loses nor repeats a file, and each job
finishes when no new file is left (``availableNow``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.operators.numbering import spare_name
from starforge.sources.raw import LONG_COLUMNS

# State lies on the executors' disks and a micro-batch saves only what it changed, so its cost
# follows the file it reads and not the state gathered before.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block; the caller's are put back afterwards."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def raw_file_stream(spark: SparkSession, source_dir: str, schema: StructType) -> DataFrame:
    """Stream of raw rows, one source file per micro-batch, in file arrival order."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", "36500d")  # a file may arrive long after the newest one
        .parquet(source_dir)
    )


def _run(df: DataFrame, out_dir: str, checkpoint: str, mode: str) -> None:
    """Drive ``df`` until no new file is left, writing each micro-batch's output under
    ``batch=<id>`` (overwrite, so a replayed batch replaces its own output)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:08d}")

    query = df.writeStream.outputMode(mode).foreachBatch(write)
    with settings(df.sparkSession, STATE_SETTINGS):
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Final state from a table of per-batch updates: the last update of each key."""
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    best = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --- running counts per inspection day and result -------------------------------------------

def daily_result_counts(stream: DataFrame) -> DataFrame:
    """Updated (day, result) counts per micro-batch: distinct inspections and raw rows.

    State per group is its raw-row count and the set of inspection IDs seen for that day and
    result, so a later file's repeat of an inspection is not counted twice.
    """
    return stream.groupBy("inspection_date", F.upper(F.trim("results")).alias("result")).agg(
        F.size(F.collect_set("inspection_id")).cast("bigint").alias("inspections"),
        F.count("*").alias("raw_rows"),
    )


def run_daily_result_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    _run(daily_result_counts(stream), out_dir, checkpoint, "update")


def read_daily_result_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    final = _latest_per_key(spark.read.parquet(out_dir), ["inspection_date", "result"])
    return final.select(
        "inspection_date", "result", F.col("inspections").cast("bigint"), F.col("raw_rows").cast("bigint")
    )


# --- first delivered copy of every record ---------------------------------------------------


def first_copies(stream: DataFrame) -> DataFrame:
    """Drop records already seen (equal on the 28 source columns, NULLs equal, lineage
    ignored); the state store remembers every record, so later copies never pass, also after
    a restart.

    A record is remembered by 128 bits of hashes, not by its texts. Hashing passes over NULLs, so
    their places are hashed too.
    """
    nulls = F.array(*[F.col(c).isNull() for c in LONG_COLUMNS])
    one, two = (spare_name(stream, name) for name in ("record_hash", "reversed_hash"))
    hashes = {one: F.xxhash64(nulls, *LONG_COLUMNS), two: F.xxhash64(*reversed(LONG_COLUMNS), nulls)}
    return stream.withColumns(hashes).dropDuplicates([one, two]).drop(one, two)


def run_first_copies(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    _run(first_copies(stream), out_dir, checkpoint, "append")


# --- one alert per failed inspection ---------------------------------------------------------

def fail_alerts(stream: DataFrame) -> DataFrame:
    """One alert per inspection, from the micro-batch holding its first failing row.

    State per inspection is its alert and the files its failing rows came from. As a file is one
    micro-batch, an inspection is new as long as all of them came from the same file.
    """
    # The largest value among the rows of the earliest load time; a NULL is the smallest.
    age = -F.unix_micros("load_dt")
    values = {
        "license": F.col("license"),
        "dba_name": F.coalesce("new_dba_name", "dba_name"),
        "inspection_date": F.col("inspection_date"),
    }
    alerts = stream.filter(F.upper(F.trim("results")) == "FAIL").groupBy("inspection_id").agg(
        F.min("load_dt").alias("first_seen"),
        *[F.max(F.struct(age.alias("age"), v.alias("value")))["value"].alias(n) for n, v in values.items()],
        F.min("source_file_path").alias("_one_file"),
        F.max("source_file_path").alias("_other_file"),
    )
    return alerts.filter("_one_file = _other_file").drop("_one_file", "_other_file")


def run_fail_alerts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    _run(fail_alerts(stream), out_dir, checkpoint, "update")


# --- monthly counts behind an event-time watermark ------------------------------------------


def run_monthly_counts_with_lateness(
    stream: DataFrame, out_dir: str, checkpoint: str, delay_days: int = 180
) -> None:
    """Per micro-batch (one file): rows per inspection month, splitting off rows older than
    the watermark (largest inspection date of all earlier files minus ``delay_days``).

    Each batch writes its month counts, with the largest date of each, under ``batch=<id>``. The
    watermark is carried from batch to batch; after a restart it is read from those tables.
    """
    largest = {-1: None}  # of the last batch only: its id and the largest date up to it

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id - 1 not in largest:
            earlier = batch.sparkSession.read.parquet(out_dir).filter(F.col("batch") < batch_id)
            largest[batch_id - 1] = _largest_date(earlier)
        before = largest.pop(batch_id - 1)
        late = F.lit(False)
        if before is not None:
            late = F.col("inspection_date") < F.date_sub(F.lit(before), delay_days)
        counts = batch.filter(F.col("inspection_date").isNotNull()).groupBy(
            F.year("inspection_date").alias("year"), F.month("inspection_date").alias("month")
        ).agg(
            F.count_if(~late).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max("inspection_date").alias("largest_date"),
        )
        path = f"{out_dir}/batch={batch_id:08d}"
        counts.write.mode("overwrite").parquet(path)
        found = [before, _largest_date(batch.sparkSession.read.schema(counts.schema).parquet(path))]
        largest[batch_id] = max((d for d in found if d is not None), default=None)

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def _largest_date(counts: DataFrame) -> date | None:
    return counts.agg(F.max("largest_date")).first()[0]


def read_monthly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(out_dir)
    out = counts.groupBy("year", "month").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows")
    )
    return out.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"),
    )
