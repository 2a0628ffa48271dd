"""Queries joining orders, order lines and users, and keyword search over sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import changes, sales, search, search_index
from shopflow.session import new_work_dir
from shopflow.sources.tables import read_binlog, read_user_info

DEFAULT_DAY = dt.date(2024, 6, 10)
DEFAULT_KEYWORD = "red widget"
DEFAULT_AS_OF = dt.date(2024, 6, 21)


def _day(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    binlog = read_binlog(spark, folder)
    return changes.parse_orders(binlog), changes.parse_order_lines(binlog)


def pair_orders_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales.pair_orders(*_sides(spark, folder))


def join_order_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales.join_order_lines(*_sides(spark, folder))


def unmatched_order_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales.unmatched_order_lines(*_sides(spark, folder))


def user_dim_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales.user_dim(read_user_info(spark, folder))


def user_age_query(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return sales.user_age(read_user_info(spark, folder), _day(as_of))


def join_users_query(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = _sides(spark, folder)
    return sales.join_users(orders, lines, read_user_info(spark, folder))


def sale_detail_query(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = _sides(spark, folder)
    return sales.sale_detail(orders, lines, read_user_info(spark, folder))


def sales_of_day(spark: SparkSession, folder: str, day: dt.date | str) -> DataFrame:
    """Sale rows of one day; the day filter is applied to orders before the joins."""
    orders, lines = _sides(spark, folder)
    orders = orders.where(F.col("create_date") == F.lit(_day(day)))
    return sales.sale_detail(orders, lines, read_user_info(spark, folder))


def match_keyword_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY,
                        keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    return search.match_keyword(sales_of_day(spark, folder, day), keyword)


def rank_hits_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY,
                    keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    return search.rank_hits(sales_of_day(spark, folder, day), keyword)


def page_hits_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY,
                    keyword: str | None = DEFAULT_KEYWORD, page: int = 2, size: int = 5) -> DataFrame:
    return search.page_hits(sales_of_day(spark, folder, day), keyword, page, size)


def hit_count_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY,
                    keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    return search.hit_count(match_keyword_query(spark, folder, day, keyword))


def terms_facet_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY,
                      keyword: str | None = DEFAULT_KEYWORD, field: str = "user_level",
                      size: int = 5) -> DataFrame:
    return search.terms_facet(match_keyword_query(spark, folder, day, keyword), field, size)


def gender_breakdown_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY,
                           keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    return search.gender_breakdown(match_keyword_query(spark, folder, day, keyword))


def age_breakdown_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY,
                        keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    return search.age_breakdown(match_keyword_query(spark, folder, day, keyword))


def sale_report_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY,
                      keyword: str | None = DEFAULT_KEYWORD, page: int = 1, size: int = 5) -> DataFrame:
    """The combined search response (total, facets, one page) for a day and keyword."""
    return search.sale_report(sales_of_day(spark, folder, day), keyword, page, size)


def indexed_hits_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY,
                       keyword: str | None = DEFAULT_KEYWORD, path: str | None = None) -> DataFrame:
    """Index the product names of all sale rows by day, then find one day's hits from the index alone."""
    target = path or new_work_dir(spark, "search-index")
    search_index.write_search_index(sale_detail_query(spark, folder), target)
    return search_index.find_hits(spark, target, _day(day), keyword)
