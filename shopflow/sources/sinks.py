"""Idempotent writers for tables kept in plain Parquet.

Tables are partitioned by a day column.  ``upsert_partitions`` merges new
rows into the partitions they touch and rewrites exactly those partitions
(dynamic partition overwrite), so writing the same rows twice leaves the
table unchanged and a retried micro-batch replaces its own output.

Continuous jobs write small batches into large partitions.  ``merge_slot`` adds
such a batch without rewriting or reading the partition, and ``read_merged``
puts the batches together.  ``upsert_moving`` does the same for keys that can
change their partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.keyed import pick_per_key

DELETED = "_deleted"


def read_stored(read: Callable[[SparkSession, str], DataFrame], spark: SparkSession, path: str) -> DataFrame | None:
    """``read(spark, path)``, or None when nothing was written there yet."""
    try:
        return read(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was written there yet."""
    return read_stored(lambda session, place: session.read.parquet(place), spark, path)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace the partitions present in ``df`` and leave the others alone.

    Rows are first grouped by partition, so a small partition gets one file and a large one several
    files of an even size, however many tasks computed the rows.  Text is compressed, as messages
    repeat their field names and take several times the room otherwise.
    """
    grouped = df.hint("rebalance", *[F.col(c) for c in partition_cols])
    writer = grouped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).format(fmt)
    (writer.option("compression", "gzip") if fmt == "text" else writer).save(path)


def distinct_values(df: DataFrame, column: str) -> list:
    """The values of a partition column, which has few of them in one batch."""
    return [row[0] for row in df.select(column).distinct().collect()]


def in_partitions(df: DataFrame, column: str, values: list) -> DataFrame:
    """The rows of the named partitions; literal values let the scan skip all others."""
    known = F.col(column).isin([value for value in values if value is not None])
    return df.where(known | F.col(column).isNull() if None in values else known)


def upsert_partitions(batch: DataFrame, path: str, keys: list[str], partition_col: str,
                      order: list[str], take: str = "max") -> DataFrame:
    """Merge ``batch`` into the table at ``path``; one row per key survives.

    The winner per key is the row with the largest (``take="max"``) or
    smallest ``order`` among the stored rows of the touched partitions and
    the new rows.  A key must always have the same partition; ``upsert_moving``
    serves keys that change theirs.  Rows with ``_deleted`` true are kept as
    tombstones so a partition can lose its last live row; readers drop them.

    The merge reads the partitions it rewrites in the same job: dynamic
    partition overwrite stages the new files and replaces the old folders
    only when the job commits, and a retried task still reads the old
    files.  Merging is idempotent, so a replayed batch leaves the table as
    it was.  Returns the touched partitions as stored after the write.
    """
    spark = batch.sparkSession
    rows = batch = batch.persist()
    try:
        touched = distinct_values(batch, partition_col)
        stored = read_if_exists(spark, path)
        if stored is not None:
            rows = in_partitions(stored, partition_col, touched).select(*batch.columns).unionByName(batch)
        merged = pick_per_key(rows, keys, order, take).select(*batch.columns)
        write_partitions(merged, path, [partition_col])
    finally:
        batch.unpersist()
    after = read_if_exists(spark, path)
    return merged if after is None else in_partitions(after, partition_col, touched)


SLOTS = 64


def merge_slot(rows: DataFrame, path: str, keys: list[str], partition_col: str, order: list[str], batch_id: int,
               take: str = "max") -> list:
    """Add a batch's rows to a table that ``read_merged`` reads; returns the partitions they are in.

    A partition has ``SLOTS`` slots, which the batches use in turn.  A batch rewrites its own slot of the partitions
    it touches and leaves the rest of them alone, so its cost does not grow with what they hold.
    """
    slot = batch_id % SLOTS
    touched = distinct_values(rows, partition_col)
    stored = read_if_exists(rows.sparkSession, path)
    if stored is not None:
        held = in_partitions(stored, partition_col, touched).where(F.col("slot") == slot)
        rows = held.select(*rows.columns).unionByName(rows)
    keyed = list(dict.fromkeys([*keys, partition_col]))
    write_partitions(pick_per_key(rows, keyed, order, take).withColumn("slot", F.lit(slot)), path, [partition_col, "slot"])
    return touched


def read_merged(spark: SparkSession, path: str, keys: list[str], partition_col: str, order: list[str], take: str = "max",
                partitions: list | None = None) -> DataFrame:
    """The rows of a table of slots, tombstones included: one for each key and partition."""
    stored = spark.read.parquet(path).drop("slot")
    if partitions is not None:
        stored = in_partitions(stored, partition_col, partitions)
    return pick_per_key(stored, list(dict.fromkeys([*keys, partition_col])), order, take)


IDS_PER_PART = 1_000_000


def id_part(key: str) -> Column:
    """The part of an index that holds a key; ids that count up share one with their neighbours."""
    number = F.col(key).cast("string").try_cast("bigint")
    return F.coalesce(F.floor(number / IDS_PER_PART), -1 - F.pmod(F.xxhash64(key), F.lit(256))).cast("long")


def find_places(rows: DataFrame, path: str, key: str, place: str, order: list[str]) -> DataFrame:
    """The index at ``path`` of where the versions of each key are, with ``rows`` added to it.

    ``newest`` is the largest ``order`` of a key and ``places`` are the values of ``place`` it ever had.  Only the parts
    with keys of ``rows`` are read and returned; ``write_partitions`` by ``part`` stores them.
    """
    given = rows.select(key, id_part(key).alias("part"), F.struct(*order, place).alias("newest"), F.array(place).alias("places"))
    stored = read_if_exists(rows.sparkSession, path)
    if stored is not None:
        given = in_partitions(stored, "part", distinct_values(given, "part")).select(*given.columns).unionByName(given)
    return given.groupBy(key, "part").agg(
        F.max("newest").alias("newest"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))


def read_places(rows: DataFrame, path: str, key: str) -> DataFrame | None:
    """What the index at ``path`` holds for the keys of ``rows``; None while there is no index."""
    stored = read_if_exists(rows.sparkSession, path)
    if stored is None:
        return None
    parts = distinct_values(rows.select(id_part(key).alias("part")), "part")
    return in_partitions(stored, "part", parts).select(key, "newest", "places").join(rows.select(key).distinct(), key, "left_semi")


def upsert_moving(batch: DataFrame, path: str, key: str, partition_col: str, order: list[str], batch_id: int) -> DataFrame:
    """Merge ``batch`` into a table whose keys can move from one partition to another.

    The row with the largest ``order`` is the live one of its key.  An index tells in which other partitions the
    key has been, and tombstones (``_deleted`` true) go there, so neither those partitions nor the rest of the table are
    read.  A repeated batch writes the same rows again.  Returns the touched partitions, tombstones included.
    """
    if DELETED not in batch.columns:
        batch = batch.withColumn(DELETED, F.lit(False))
    latest = pick_per_key(batch, [key], [*order, partition_col], "max").select(*batch.columns).persist()
    try:
        index = find_places(latest, f"{path}/_places", key, partition_col, order)
        newest = latest.join(index.select(key, "newest", "places"), key).where(
            F.struct(*order, partition_col).eqNullSafe(F.col("newest"))).withColumn("_place", F.explode("places"))
        moved = ~F.col("_place").eqNullSafe(F.col(partition_col))
        rows = newest.withColumn(DELETED, F.col(DELETED) | moved).withColumn(partition_col, F.col("_place")).select(*batch.columns)
        touched = merge_slot(rows, path, [key], partition_col, order, batch_id)
        write_partitions(index, f"{path}/_places", ["part"])
    finally:
        latest.unpersist()
    return read_merged(batch.sparkSession, path, [key], partition_col, order, partitions=touched)


BITMAP_BITS = 32768


def _places(part: Column, position: str) -> tuple[Column, Column, Column]:
    """The part, bitmap and bit of a position."""
    return (part.alias("part"), F.floor(F.col(position) / BITMAP_BITS).alias("bitmap"),
            F.pmod(F.col(position), F.lit(BITMAP_BITS)).cast("int").alias("bit"))


def mark_taken(rows: DataFrame, path: str, part: Column, position: str, batch_id: int) -> None:
    """Note that a batch has taken in the positions of ``rows``: a bit for each, in bitmaps under ``path``.

    ``part`` groups positions into folders, such as a log file or a range of offsets.
    """
    bitmaps = rows.select(*_places(part, position)).groupBy("part", "bitmap").agg(F.bitmap_construct_agg("bit").alias("taken"))
    write_partitions(bitmaps.withColumn("batch_id", F.lit(batch_id)), path, ["part", "batch_id"])


def drop_taken(rows: DataFrame, path: str, part: Column, position: str, batch_id: int) -> DataFrame:
    """The ``rows`` whose positions no other batch has taken in.

    Only the bitmaps of the parts in ``rows`` are read: one bit for each position taken there before.
    """
    stored = read_if_exists(rows.sparkSession, path)
    if stored is None:
        return rows
    parts = distinct_values(rows.select(part.alias("part")), "part")
    taken = (in_partitions(stored, "part", parts).where(F.col("batch_id") != batch_id)
             .groupBy(F.col("part").alias("_part"), F.col("bitmap").alias("_bitmap")).agg(F.bitmap_or_agg("taken").alias("_taken")))
    part_of, bitmap, bit = _places(part, position)
    byte = F.conv(F.hex(F.substr("_taken", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_taken = F.getbit(byte, (bit % 8).cast("int")) == 1
    return (rows.join(taken, (part_of == F.col("_part")) & (bitmap == F.col("_bitmap")), "left")
            .where(F.col("_taken").isNull() | ~is_taken).select(*[rows[c] for c in rows.columns]))


def live_rows(df: DataFrame) -> DataFrame:
    """Rows that are not tombstones."""
    if DELETED in df.columns:
        return df.where(~F.coalesce(F.col(DELETED), F.lit(False))).drop(DELETED)
    return df


def write_archive(stamped: DataFrame, path: str) -> None:
    """Write stamped messages as JSON lines, one folder per UTC day; a rerun replaces its days."""
    write_partitions(stamped.select(F.col("stamped").alias("value"), "log_date"), path, ["log_date"],
                     fmt="text")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines with the day of their folder."""
    return spark.read.text(path).select("log_date", F.col("value").alias("line"))


KEY_BUCKETS = 64


def with_key_bucket(df: DataFrame, key: str, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add ``bucket``, a hash partition of ``key``, for keyed tables without a day column."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def append_documents(df: DataFrame, path: str, day_col: str) -> None:
    """Append documents without ids, partitioned by day; repeated documents are all kept."""
    df.write.mode("append").partitionBy(day_col).parquet(path)


def read_day(spark: SparkSession, path: str, day, day_col: str, keys: list[str] | None = None,
             order: list[str] | None = None) -> DataFrame:
    """The live rows of one day of a stored table; the day filter prunes to one partition.

    With ``keys`` and ``order`` the latest row per key wins, for tables whose
    writers may have stored a key more than once.
    """
    rows = live_rows(spark.read.parquet(path).where(F.col(day_col) == F.lit(day)))
    if keys and order:
        rows = pick_per_key(rows, keys, order, take="max")
    return rows
