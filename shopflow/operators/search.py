"""Keyword search over a day of the sale table.

A row matches when its product name shares at least one token with the
keyword (tokens from ``shopflow.functions.text``).  Hits are ranked by BM25
(Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.75, using the day's
rows as the collection, so a search reads one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.text import tokens
from shopflow.operators.keyed import global_rank

K1 = 1.2
B = 0.75
AGE_BANDS = [("under_20", None, 20), ("20_to_29", 20, 30), ("30_plus", 30, None)]

_TOK = "_tokens"


def keyword_tokens(keyword: str | None) -> Column:
    """Distinct tokens of the keyword, as a constant array column."""
    return F.array_distinct(F.coalesce(tokens(F.lit(keyword).cast("string")),
                                       F.array().cast("array<string>")))


def match_keyword(sales_day: DataFrame, keyword: str | None) -> DataFrame:
    """Rows whose product name shares a token with the keyword."""
    kw = keyword_tokens(keyword)
    return sales_day.where(F.coalesce(F.arrays_overlap(tokens("sku_name"), kw), F.lit(False)))


def _scored(sales_day: DataFrame, keyword: str | None) -> DataFrame:
    kw = keyword_tokens(keyword)
    day = sales_day.withColumn(_TOK, F.coalesce(tokens("sku_name"), F.array().cast("array<string>")))
    n_rows = day.agg(F.count(F.lit(1))).scalar()
    avgdl = day.agg(F.avg(F.size(_TOK).cast("double"))).scalar()
    doc_freq = (day.select(F.explode(F.array_intersect(F.array_distinct(_TOK), kw)).alias("t"))
                .groupBy("t").agg(F.count(F.lit(1)).alias("df"))
                .agg(F.map_from_entries(F.collect_list(F.struct("t", "df")))).scalar())
    hits = day.where(F.arrays_overlap(F.col(_TOK), kw))
    dl = F.size(_TOK).cast("double")

    def term(acc: Column, t: Column) -> Column:
        tf = F.size(F.filter(F.col(_TOK), lambda x: x == t)).cast("double")
        df = F.coalesce(F.try_element_at(F.col("_df"), t), F.lit(0)).cast("double")
        idf = F.log(F.lit(1.0) + (F.col("_n") - df + F.lit(0.5)) / (df + F.lit(0.5)))
        norm = tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / F.col("_avgdl"))
        return acc + idf * tf * F.lit(K1 + 1) / norm

    scored = (hits.withColumn("_n", n_rows.cast("double"))
              .withColumn("_avgdl", avgdl)
              .withColumn("_df", doc_freq)
              .withColumn("score", F.round(F.aggregate(kw, F.lit(0.0), term), 6)))
    return scored.drop(_TOK, "_n", "_avgdl", "_df")


def rank_order() -> list[Column]:
    """Score descending, then order id and line id ascending as text."""
    return [F.col("score").desc(), F.col("order_id").asc(), F.col("order_detail_id").asc()]


def rank_hits(sales_day: DataFrame, keyword: str | None) -> DataFrame:
    """All hits with their BM25 score and 1-based rank."""
    scored = _scored(sales_day, keyword).select("order_id", "order_detail_id", "sku_name", "score")
    return global_rank(scored, rank_order()).select("order_id", "order_detail_id", "sku_name", "score",
                                                  "rank")


def page_hits(sales_day: DataFrame, keyword: str | None, page: int, size: int) -> DataFrame:
    """One page of ranked hits; only the rows up to the page end are kept per task."""
    scored = _scored(sales_day, keyword).select("order_id", "order_detail_id", "sku_name", "score")
    if page is None or size is None or page < 1 or size < 1:
        return scored.limit(0).withColumn("rank", F.lit(None).cast("int"))
    skip = (page - 1) * size
    top = scored.orderBy(*rank_order()).offset(skip).limit(size)
    return top.withColumn("rank", (F.row_number().over(Window.orderBy(*rank_order())) + F.lit(skip))
                          .cast("int"))


def hit_count(hits: DataFrame) -> DataFrame:
    """One row: the number of hits."""
    return hits.agg(F.count(F.lit(1)).cast("long").alias("total"))


def terms_facet(hits: DataFrame, field: str, size: int) -> DataFrame:
    """The ``size`` most frequent values of ``field`` among hits, ties by value text."""
    value = F.col(field).cast("string")
    counts = (hits.where(F.col(field).isNotNull())
              .groupBy(value.alias("value")).agg(F.count(F.lit(1)).cast("long").alias("hits")))
    order = [F.col("hits").desc(), F.col("value").asc()]
    top = counts.orderBy(*order).limit(size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def gender_breakdown(hits: DataFrame) -> DataFrame:
    """Hits per buyer gender, the two most frequent values."""
    return terms_facet(hits, "user_gender", 2).select(F.col("value").alias("user_gender"), "hits")


def age_breakdown(hits: DataFrame) -> DataFrame:
    """Hits in three buyer age bands; every band appears, even at zero."""
    age = F.col("user_age")
    counts = []
    for name, lo, hi in AGE_BANDS:
        cond = age.isNotNull()
        if lo is not None:
            cond = cond & (age >= F.lit(lo))
        if hi is not None:
            cond = cond & (age < F.lit(hi))
        counts.append(F.count_if(cond).cast("long").alias(name))
    totals = hits.agg(*counts)
    pairs = ", ".join(f"'{name}', `{name}`" for name, _, _ in AGE_BANDS)
    return totals.select(F.expr(f"stack({len(AGE_BANDS)}, {pairs}) as (band, hits)"))


SALE_DETAIL_FIELDS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                      "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt"]


def _option(name: str, value: str) -> Column:
    return F.struct(F.col(name).cast("string").alias("name"), F.col(value).cast("long").alias("value"))


def sale_report(sales_day: DataFrame, keyword: str | None, page: int, size: int) -> DataFrame:
    """The search response for one day and keyword as a single row.

    ``total`` counts all hits; ``stats`` holds the gender and age-band facets
    as ``{title, options: [{name, value}]}``; ``detail`` is the requested page
    of hits in rank order with their sale fields.  Each part is a one-row
    aggregate over the hits, combined through scalar subqueries.
    """
    hits = match_keyword(sales_day, keyword)
    total = hit_count(hits).scalar()
    genders = (gender_breakdown(hits)
               .agg(F.sort_array(F.collect_list(F.struct(
                   (-F.col("hits")).alias("_k"), F.col("user_gender").alias("_v"),
                   _option("user_gender", "hits").alias("o")))).alias("l"))
               .select(F.transform("l", lambda x: x["o"])).scalar())
    bands = (age_breakdown(hits)
             .agg(F.collect_list(F.struct(F.array_position(F.array(*[F.lit(b) for b, _, _ in AGE_BANDS]),
                                                           F.col("band")).alias("_k"),
                                          _option("band", "hits").alias("o"))).alias("l"))
             .select(F.transform(F.sort_array("l"), lambda x: x["o"])).scalar())
    ranked = page_hits(sales_day, keyword, page, size).select("order_id", "order_detail_id", "rank")
    detail = (ranked.join(hits, ["order_id", "order_detail_id"])
              .agg(F.sort_array(F.collect_list(F.struct("rank", *SALE_DETAIL_FIELDS))).alias("l"))
              .select(F.transform("l", lambda x: x.dropFields("rank"))).scalar())
    stats = F.array(F.struct(F.lit("gender").alias("title"), genders.alias("options")),
                    F.struct(F.lit("age").alias("title"), bands.alias("options")))
    base = sales_day.sparkSession.range(1)
    return base.select(total.alias("total"), stats.alias("stats"),
                       F.coalesce(detail, F.array()).alias("detail"))


def serve_search_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Answer every recorded keyword-search call in one batch.

    A call names a day, a keyword, a page (from 1) and a page size.  Calls for
    one day with the same tokens are one search, which is scored once however often it is
    called.  Searches meet sale rows through their shared tokens: both sides are exploded into
    (day, token) rows and equi-joined, so a search only ever meets rows it
    matches.  BM25 statistics come from per-day and per-(day, token)
    aggregates.  Ranks are computed per search with a window whose limit (the
    deepest page end over all calls) lets Spark keep only that many rows per
    search in each task before the shuffle.

    One row per call: ``status`` is ``ok``, ``bad_date`` (not exactly a valid
    yyyy-MM-dd) or ``bad_page`` (page or size missing or below 1); for
    ``ok`` calls ``total`` counts all hits and ``hits`` holds the page, each
    with rank, ids, product name and score.
    """
    from shopflow.functions.dates import parse_exact_date

    day = parse_exact_date("req_date")
    page, size = F.col("start_page").cast("long"), F.col("page_size").cast("long")
    keyword_set = F.array_distinct(F.coalesce(tokens("keyword"), F.array().cast("array<string>")))
    calls = (requests.where(F.col("endpoint") == F.lit("sale_detail"))
             .select("request_id", day.alias("dt"), page.alias("page"), size.alias("size"),
                    F.array_join(F.array_sort(keyword_set), " ").alias("search"),
                     F.when(day.isNull(), F.lit("bad_date"))
                     .when(page.isNull() | size.isNull() | (page < 1) | (size < 1), F.lit("bad_page"))
                     .otherwise(F.lit("ok")).alias("status")))
    good = calls.where(F.col("status") == F.lit("ok"))
    search = ["dt", "search"]
    search_tokens = good.where("search <> ''").select(*search).distinct().select(*search, F.explode(F.split("search", " ")).alias("t"))

    days = good.select("dt").distinct()
    day_rows = (sales.join(days, "dt", "left_semi")
                .select("dt", "order_id", "order_detail_id", "sku_name",
                        F.coalesce(tokens("sku_name"), F.array().cast("array<string>")).alias(_TOK)))
    stats = day_rows.groupBy("dt").agg(F.count(F.lit(1)).cast("double").alias("_n"),
                                       F.avg(F.size(_TOK).cast("double")).alias("_avgdl"))
    wanted_terms = search_tokens.select("dt", "t").distinct()
    term_rows = (day_rows.select("dt", "order_id", "order_detail_id", F.size(_TOK).alias("_dl"),
                                 F.explode(_TOK).alias("t"))
                 .join(wanted_terms, ["dt", "t"], "left_semi")
                 .groupBy("dt", "t", "order_id", "order_detail_id", "_dl")
                 .agg(F.count(F.lit(1)).cast("double").alias("_tf")))
    doc_freq = term_rows.groupBy("dt", "t").agg(F.count(F.lit(1)).cast("double").alias("_df"))
    idf = F.log(F.lit(1.0) + (F.col("_n") - F.col("_df") + F.lit(0.5)) / (F.col("_df") + F.lit(0.5)))
    norm = F.col("_tf") + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("_dl") / F.col("_avgdl"))
    scored = (search_tokens.join(term_rows, ["dt", "t"])
              .join(doc_freq, ["dt", "t"]).join(stats, "dt")
              .groupBy(*search, "order_id", "order_detail_id")
              .agg(F.round(F.sum(idf * F.col("_tf") * F.lit(K1 + 1) / norm), 6).alias("score")))
    totals = scored.groupBy(*search).agg(F.count(F.lit(1)).cast("long").alias("total"))
    deepest = good.agg(F.max(F.col("page") * F.col("size"))).first()[0] or 0
    order = Window.partitionBy(*search).orderBy(*rank_order())
    ranked = (scored.withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= F.lit(deepest))
              .join(good.select("request_id", *search, "page", "size"), search)
              .where((F.col("rank") > (F.col("page") - 1) * F.col("size"))
                     & (F.col("rank") <= F.col("page") * F.col("size")))
              .join(day_rows.select("order_id", "order_detail_id", "sku_name").distinct(),
                    ["order_id", "order_detail_id"]))
    pages = ranked.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("rank").cast("int").alias("rank"), "order_id", "order_detail_id", "sku_name", "score")))
        .alias("hits"))
    ok = F.col("status") == F.lit("ok")
    return (calls.join(totals, search, "left").join(pages, "request_id", "left")
            .select("request_id", "status",
                    F.when(ok, F.coalesce("total", F.lit(0))).cast("long").alias("total"),
                    F.when(ok, F.coalesce("hits", F.array())).alias("hits")))
