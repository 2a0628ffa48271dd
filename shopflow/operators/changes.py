"""The order database's change feed: routing, flattening and typed tables.

An entry is one distinct (log_file, log_pos); rows repeating it are delivered
copies, equal in every column, and count once.  Copies are removed with
``distinct()`` on the derived rows (a hash aggregate on the row).  Only the production database ``shopdb`` counts; the
staging copy ``shop_ops`` never does.  Row images are read by column name, so
column order in an image does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.dates import has_datetime_prefix
from shopflow.functions.images import image_entries, image_payload
from shopflow.functions.masking import mask_name, mask_phone
from shopflow.operators.keyed import pick_per_key

SHOP_DB = "shopdb"
ROW_DATA = "ROWDATA"
TOPICS = {"order_info": "order_info_topic", "order_detail": "order_detail_topic"}

ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                "payment_way", "user_id", "img_url", "total_amount", "expire_time",
                "delivery_address", "create_time", "operate_time", "tracking_no",
                "parent_order_id", "out_trade_no", "trade_body"]
LINE_FIELDS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num"]
USER_FIELDS = ["id", "login_name", "user_level", "birthday", "gender", "operate_time"]

ENTRY_KEY = ["log_file", "log_pos"]
IMAGE_KEY = ["log_file", "log_pos", "row_index"]


def _topic_of(table: F.Column) -> F.Column:
    out = None
    for name, topic in TOPICS.items():
        out = (F.when(table == F.lit(name), F.lit(topic)) if out is None
               else out.when(table == F.lit(name), F.lit(topic)))
    return out


def inserts_kept(binlog: DataFrame) -> DataFrame:
    """Insert entries of the order and order-line tables of the shop database, with rows."""
    return binlog.where(
        (F.col("db_name") == F.lit(SHOP_DB))
        & (F.col("entry_type") == F.lit(ROW_DATA))
        & (F.col("event_type") == F.lit("INSERT"))
        & F.col("table_name").isin(*TOPICS)
        & (F.size("row_images") > 0))


def route_changes(binlog: DataFrame) -> DataFrame:
    """Kept insert entries with their output topic and number of row images."""
    return (inserts_kept(binlog)
            .select(*ENTRY_KEY, "table_name", _topic_of(F.col("table_name")).alias("topic"),
                    F.size("row_images").cast("int").alias("n_rows"))
            .distinct())


def explode_images(entries: DataFrame, *keep: str) -> DataFrame:
    """One row per row image with its 0-based ``row_index``."""
    return entries.select(*ENTRY_KEY, *keep,
                          F.posexplode("row_images").alias("row_index", "image"))


def flatten_changes(binlog: DataFrame) -> DataFrame:
    """Every row image of every ROWDATA entry as one JSON object of name to text value."""
    rows = binlog.where((F.col("entry_type") == F.lit(ROW_DATA)) & (F.size("row_images") > 0))
    return (explode_images(rows, "db_name", "table_name", "event_type")
            .select(*ENTRY_KEY, F.col("row_index").cast("int").alias("row_index"), "db_name",
                    "table_name", "event_type", image_payload("image").alias("payload"))
            .distinct())


def change_messages(binlog: DataFrame, *keep: str) -> DataFrame:
    """Payloads of kept inserts with their topic, one row per row image, and the entry's columns ``keep``."""
    return (explode_images(inserts_kept(binlog), *{"table_name", *keep})
            .select(_topic_of(F.col("table_name")).alias("topic"), *ENTRY_KEY,
                    F.col("row_index").cast("int").alias("row_index"),
                    image_payload("image").alias("payload"), *keep)
            .distinct())


def _fields(image_map: F.Column, names: list[str]) -> list[F.Column]:
    return [image_map[n].alias(n) for n in names]


def table_images(binlog: DataFrame, table: str, events: list[str], *keep: str) -> DataFrame:
    """Row images of one shop table's ROWDATA entries, as a name -> value map ``m``."""
    entries = binlog.where(
        (F.col("db_name") == F.lit(SHOP_DB))
        & (F.col("entry_type") == F.lit(ROW_DATA))
        & F.col("event_type").isin(*events)
        & (F.col("table_name") == F.lit(table)))
    return (explode_images(entries, *keep)
            .withColumn("m", F.map_from_entries(image_entries("image")))
            .drop("image"))


def _non_empty(c: F.Column) -> F.Column:
    return c.isNotNull() & (c != F.lit(""))


def inserted_images(changes: DataFrame, table: str) -> DataFrame:
    """Inserted row images of one table, from change entries or from images that have their map ``m`` already."""
    if "m" in changes.columns:
        return changes.where(F.col("table_name") == F.lit(table))
    return table_images(inserts_kept(changes), table, ["INSERT"], "arrival_ts")


def order_inserts(binlog: DataFrame) -> DataFrame:
    """Inserted order images as text fields with entry position and ingest time."""
    imgs = inserted_images(binlog, "order_info")
    return imgs.select(*IMAGE_KEY, F.col("arrival_ts").alias("ingest_ts"),
                       *_fields(F.col("m"), ORDER_FIELDS))


def _valid_order(df: DataFrame) -> F.Column:
    return _non_empty(F.col("id")) & has_datetime_prefix(F.col("create_time"))


ORDER_VERSION = ["ingest_ts", "log_file", "log_pos", "row_index"]


def typed_orders(binlog: DataFrame) -> DataFrame:
    """Valid inserted order images, typed and masked, with their version columns.

    Stateless, so it serves batch tables and streams alike.
    """
    inserts = order_inserts(binlog)
    inserts = inserts.where(_valid_order(inserts))
    return inserts.select(
        *[c for c in ORDER_FIELDS if c not in ("consignee", "consignee_tel", "total_amount")],
        mask_name("consignee").alias("consignee"),
        mask_phone("consignee_tel").alias("consignee_tel"),
        F.col("total_amount").try_cast("decimal(18,2)").alias("total_amount"),
        F.substring("create_time", 1, 10).try_cast("date").alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
        "ingest_ts", *IMAGE_KEY)


ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour", "ingest_ts"]


def parse_orders(binlog: DataFrame) -> DataFrame:
    """Typed, masked orders; a re-inserted id keeps its latest (arrival, file, position) image.

    Stored copies of an entry yield identical images, so the per-id winner
    also removes them without a separate de-duplication shuffle.
    """
    latest = pick_per_key(typed_orders(binlog), ["id"], ORDER_VERSION, take="max")
    return latest.select(*ORDER_COLUMNS)


def order_rejects(binlog: DataFrame) -> DataFrame:
    """Inserted order images refused for a missing id or an unreadable creation time."""
    reason = (F.when(~_non_empty(F.col("id")), F.lit("no_id"))
              .when(~has_datetime_prefix(F.col("create_time")), F.lit("bad_time")))
    return (order_inserts(binlog)
            .select(*ENTRY_KEY, F.col("row_index").cast("int").alias("row_index"), reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def typed_order_lines(binlog: DataFrame) -> DataFrame:
    """Inserted order-line images with a non-empty id, typed, with version columns."""
    imgs = inserted_images(binlog, "order_detail")
    m = F.col("m")
    sku_num = m["sku_num"]
    return imgs.select(
        m["id"].alias("id"), m["order_id"].alias("order_id"), m["sku_id"].alias("sku_id"),
        m["sku_name"].alias("sku_name"), m["img_url"].alias("img_url"),
        m["order_price"].try_cast("decimal(18,2)").alias("order_price"),
        F.when(sku_num.rlike(r"^\s*[+-]?[0-9]+\s*$"), sku_num.try_cast("int")).alias("sku_num"),
        F.col("arrival_ts").alias("ingest_ts"), *IMAGE_KEY,
    ).where(_non_empty(F.col("id")))


def parse_order_lines(binlog: DataFrame) -> DataFrame:
    """Typed order lines; a re-inserted id keeps its latest image."""
    latest = pick_per_key(typed_order_lines(binlog), ["id"], ORDER_VERSION, take="max")
    return latest.select(*LINE_FIELDS, "ingest_ts")


CHANGE_ORDER = ["execute_ts", "log_file", "log_pos", "row_index"]


def order_changes(binlog: DataFrame) -> DataFrame:
    """Every insert, update and delete image of orders with its execution position."""
    imgs = table_images(binlog, "order_info", ["INSERT", "UPDATE", "DELETE"], "execute_ts", "event_type")
    m = F.col("m")
    return (imgs.select(m["id"].alias("id"), "event_type",
                        m["order_status"].alias("order_status"), m["user_id"].alias("user_id"),
                        m["total_amount"].try_cast("decimal(18,2)").alias("total_amount"),
                        m["create_time"].alias("create_time"), m["operate_time"].alias("operate_time"),
                        *CHANGE_ORDER)
            .where(_non_empty(F.col("id"))))


def current_orders(changes: DataFrame) -> DataFrame:
    """Apply changes per id in execution order; ids whose last change is a delete disappear."""
    last = pick_per_key(changes, ["id"], CHANGE_ORDER, take="max")
    return (last.where(F.col("event_type") != F.lit("DELETE"))
            .select("id", "order_status", "user_id", "total_amount", "create_time", "operate_time",
                    F.col("execute_ts").alias("last_change_ts")))


def order_current_state(binlog: DataFrame) -> DataFrame:
    """The current order table after every insert, update and delete."""
    return current_orders(order_changes(binlog))


def user_changes(binlog: DataFrame) -> DataFrame:
    """User inserts and updates with their execution position."""
    imgs = table_images(binlog, "user_info", ["INSERT", "UPDATE"], "execute_ts")
    return (imgs.select(*_fields(F.col("m"), USER_FIELDS), *CHANGE_ORDER)
            .where(_non_empty(F.col("id"))))


def user_dim_current(binlog: DataFrame) -> DataFrame:
    """Latest profile of each user from the change feed, fields as text."""
    return pick_per_key(user_changes(binlog), ["id"], CHANGE_ORDER, take="max").select(*USER_FIELDS)
