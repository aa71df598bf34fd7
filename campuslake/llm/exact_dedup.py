"""Exact deduplication by keyed streaming state.

Documents arrive as a stream of (digest, id, size, location). State kept per digest, on disk and
never expired while the stream runs, holds the row to keep, where its content lies, and how many rows
came. Every call starts afresh, so copies are found among the documents of one call only. Equal
digests are only a hit: the whole texts of every group are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.settings import settings
from campuslake.session import new_work_folder

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would otherwise each reserve megabytes in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_space(text: Column) -> Column:
    """``text`` (null: empty) without its ASCII white space; texts are equal when these are."""
    text = F.coalesce(text, F.lit(""))
    for character in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _best(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key, the row with most characters, then the smallest id, and the number of rows."""
    order = F.struct("n_points", F.bitwise_not("doc_id").alias("rank"), "location")
    return rows.groupBy(*keys).agg(F.max(order).alias("best"), F.count(F.lit(1)).alias("group_size"))


def _stream_state(arrivals: str, schema, folder: str, files_per_batch: int, spark) -> DataFrame:
    """Run the arrivals through keyed state; each digest's latest state."""
    with settings(spark, STATE_ON_DISK):
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
        query = (
            _best(rows, "digest")
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{folder}/updates/batch={n}"))
            .start()
        )
        query.awaitTermination()
    latest = F.max_by(F.struct("best", "group_size"), "group_size").alias("latest")
    return spark.read.parquet(f"{folder}/updates").groupBy("digest").agg(latest).select("digest", "latest.*")


def find_copies(
    docs: DataFrame,
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``digest``, ``keep_id``, ``group_size``, ``kept``, ``keep_location``.

    Texts are equal when identical without ASCII white space; null and empty texts are equal. The row
    with most characters stays, then the smallest doc_id. Repeated rows of one doc_id are all counted
    and all marked alike. Other columns are ignored. No rows give no rows.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "exact-dedup")
    plain = without_space(F.col("text"))
    rows = docs.select(
        "doc_id",
        digest(plain).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_points"),
        F.input_file_name().alias("location"),
    )
    rows.write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.schema(rows.schema).parquet(f"{folder}/arrivals")
    if arrivals.isEmpty():
        groups = _best(arrivals, "digest")
    else:
        groups = _stream_state(f"{folder}/arrivals", rows.schema, folder, files_per_batch, spark)

    hits = arrivals.join(groups.where("group_size > 1"), "digest").select("doc_id", "digest").distinct()
    texts = docs.select("doc_id", plain.alias("plain")).join(hits, "doc_id")
    unlike = texts.groupBy("digest").agg(F.min("plain").alias("a"), F.max("plain").alias("b")).where("a <> b")
    clashes = [row.digest for row in unlike.select("digest").take(1)]
    key = ["digest"]
    if clashes:  # different texts share a digest: group every row by its text instead
        key = ["digest", "plain"]
        arrivals = docs.select("doc_id", plain.alias("plain")).distinct().join(arrivals, "doc_id")
        arrivals = arrivals.where(digest(F.col("plain")) == F.col("digest"))
        groups = _best(arrivals, *key)
    keep_id = F.bitwise_not("best.rank")
    return arrivals.join(groups, key).select(
        "doc_id",
        "digest",
        keep_id.alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("best.location").alias("keep_location"),
    )
