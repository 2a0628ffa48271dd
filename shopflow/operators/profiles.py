"""Every version of each user's profile, and what was valid at a given time.

A version lasts from the change that started it until the next one.  Of several changes to a user at
one instant the last counts, and a change that leaves the profile as it was starts no version.

The stored history also keeps the changes that started none, because a late change before them can
turn them into versions.  It is partitioned by a hash of the user's id, so applying changes rewrites only the
buckets of their users, and applying them again leaves it as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.funnel import order_time
from shopflow.operators.keyed import pick_per_key
from shopflow.operators.revenue import MONEY
from shopflow.sources.sinks import distinct_values, in_partitions, read_if_exists, with_key_bucket, write_partitions

PROFILE_FIELDS = ["login_name", "user_level", "birthday", "gender"]
CHANGE_POSITION = ["log_file", "log_pos", "row_index"]
HISTORY_COLUMNS = ["id", "version", *PROFILE_FIELDS, "valid_from", "valid_to"]
UNKNOWN = "unknown"


def number_versions(changes: DataFrame) -> DataFrame:
    """The last change of each user and instant, with ``version`` and ``valid_to`` where it starts a version."""
    rows = changes.select("id", "execute_ts", *CHANGE_POSITION, *PROFILE_FIELDS)
    last = pick_per_key(rows, ["id", "execute_ts"], CHANGE_POSITION, take="max")
    in_time = Window.partitionBy("id").orderBy("execute_ts")
    profile = F.struct(*PROFILE_FIELDS)
    started = last.withColumn("started", F.when(~profile.eqNullSafe(F.lag(profile).over(in_time)), F.col("execute_ts")))
    return started.select(
        *last.columns, F.when(F.col("started").isNotNull(), F.count("started").over(in_time)).cast("int").alias("version"),
        F.expr("IF(started IS NOT NULL, LEAD(started) IGNORE NULLS OVER (PARTITION BY id ORDER BY execute_ts), NULL)").alias("valid_to"))


def merge_history(changes: DataFrame, path: str) -> None:
    """Apply user changes, in whatever order they come, to the history stored at ``path``."""
    changes = with_key_bucket(changes, "id").persist()
    try:
        rows, stored = changes, read_if_exists(changes.sparkSession, path)
        if stored is not None:
            touched = in_partitions(stored, "bucket", distinct_values(changes, "bucket"))
            rows = changes.select("id", "execute_ts", *CHANGE_POSITION, *PROFILE_FIELDS).unionByName(
                touched.select("id", "execute_ts", *CHANGE_POSITION, *PROFILE_FIELDS))
        write_partitions(with_key_bucket(number_versions(rows), "id"), path, ["bucket"])
    finally:
        changes.unpersist()


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The versions stored at ``path``."""
    return spark.read.parquet(path).where("version IS NOT NULL").withColumn("valid_from", F.col("execute_ts")).select(*HISTORY_COLUMNS)


def level_periods(history: DataFrame, users: DataFrame) -> DataFrame:
    """Which level each user had when: ``level_of``, ``since`` and ``until`` (null for ever), without gaps or overlaps.

    The level before a user's first version is unknown; users without versions have that of the user table.
    """
    versions = history.select(F.col("id").alias("level_of"), F.col("user_level").alias("level"),
                              F.col("valid_from").alias("since"), F.col("valid_to").alias("until"))
    never = F.lit(None).cast("timestamp")
    fixed = users.select(F.col("id").cast("string").alias("level_of"), F.col("user_level").alias("level"),
                         never.alias("since"), never.alias("until"))
    return versions.unionByName(fixed.join(history.select(F.col("id").alias("level_of")), "level_of", "left_anti"))


def level_revenue(orders: DataFrame, history: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, buyers and order value per creation day and the level the buyer had when ordering."""
    placed = orders.withColumn("placed", order_time())
    periods = level_periods(history, users)
    valid = ((F.col("user_id") == F.col("level_of")) & (F.col("since").isNull() | (F.col("since") <= F.col("placed")))
             & (F.col("until").isNull() | (F.col("placed") < F.col("until"))))
    return (placed.join(periods, valid, "left")
            .groupBy("create_date", F.coalesce("level", F.lit(UNKNOWN)).alias("user_level"))
            .agg(F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("order_amount")))
