"""Reference SQL (DuckDB dialect) stating what the queries return.

Each query's statement reads the raw tables as views named ``app_log``,
``binlog_entries``, ``user_info`` and ``report_requests`` and is built from
the shared common-table expressions below.  The statements are the
independent statement of each query's result used by the tests; they are
deliberately written as plain SQL (window functions, ``DISTINCT ON``) and
not as the distributed plans the library runs.
"""

from __future__ import annotations

DAY = "DATE '2024-06-10'"
KEYWORD = "'red widget'"
AS_OF = "DATE '2024-06-21'"

# White space stripped from both ends of a message body.
WHITE_SPACE = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"

MESSAGE_FIELDS = [("logType", "log_type"), ("mid", "mid"), ("uid", "uid"), ("appId", "app_id"),
                  ("area", "area"), ("os", "os"), ("channel", "channel"), ("version", "version"),
                  ("eventId", "event_id"), ("pageId", "page_id"), ("nextPageId", "next_page_id"),
                  ("itemId", "item_id")]

MESSAGES_CTE = f"""
messages AS (
  SELECT DISTINCT ON (log_offset) log_offset, recv_ts, body, trim(body, {WHITE_SPACE}) AS tb
  FROM app_log
),
parsed AS (
  SELECT *, CASE WHEN json_valid(tb) THEN json_type(tb) = 'OBJECT' ELSE false END AS is_obj
  FROM messages
),
fields AS (
  SELECT log_offset, recv_ts, body, is_obj,
    {", ".join(f"CASE WHEN is_obj THEN json_extract_string(tb, '$.{src}') END AS {dst}"
               for src, dst in MESSAGE_FIELDS)},
    epoch_ms(recv_ts) AS ts,
    CAST(timezone('UTC', recv_ts) AS DATE) AS log_date,
    strftime(timezone('UTC', recv_ts), '%H') AS log_hour
  FROM parsed
)"""

LAUNCHES_CTE = MESSAGES_CTE + """,
launches AS (
  SELECT log_offset, mid, uid, app_id, area, os, channel, version, ts, log_date, log_hour
  FROM fields WHERE is_obj AND log_type = 'startup' AND mid IS NOT NULL AND mid <> ''
)"""

FIRST_LAUNCHES_CTE = LAUNCHES_CTE + """,
first_launches AS (
  SELECT mid, log_date, log_hour, ts, log_offset, uid, app_id, area, os, channel, version
  FROM (SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, log_offset) AS rn
        FROM launches)
  WHERE rn = 1
)"""

EVENTS_CTE = MESSAGES_CTE + """,
events AS (
  SELECT log_offset, mid, uid, app_id, area, os, event_id, page_id, next_page_id, item_id,
         ts, log_date, log_hour
  FROM fields WHERE is_obj AND log_type = 'event' AND mid IS NOT NULL AND mid <> ''
)"""

PARSE_LAUNCHES_SQL = f"WITH {LAUNCHES_CTE} SELECT * FROM launches"

PARSE_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM events"

LOG_REJECTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT log_offset, recv_ts, body, reason FROM (
  SELECT *, CASE WHEN NOT is_obj THEN 'bad_json'
                 WHEN mid IS NULL OR mid = '' THEN 'no_mid'
                 WHEN log_type IS NULL OR log_type NOT IN ('startup', 'event') THEN 'bad_type'
            END AS reason
  FROM fields)
WHERE reason IS NOT NULL"""

ROUTE_LOGS_SQL = f"""WITH {MESSAGES_CTE}
SELECT log_offset, CASE WHEN is_obj AND log_type = 'startup' THEN 'startup_topic'
                        ELSE 'event_topic' END AS topic
FROM fields"""

ROUTE_LOGS_SUBSTRING_SQL = """
SELECT DISTINCT ON (log_offset) log_offset,
       CASE WHEN contains(body, '"startup"') THEN 'startup_topic' ELSE 'event_topic' END AS topic
FROM app_log"""

FIRST_LAUNCHES_SQL = f"WITH {FIRST_LAUNCHES_CTE} SELECT * FROM first_launches"

DAU_TOTAL_SQL = f"""WITH {LAUNCHES_CTE}
SELECT {DAY} AS log_date, count(DISTINCT mid) AS dau FROM launches WHERE log_date = {DAY}"""

DAU_BY_HOUR_SQL = f"""WITH {FIRST_LAUNCHES_CTE}
SELECT log_hour, count(*) AS dau FROM first_launches WHERE log_date = {DAY} GROUP BY log_hour"""

NEW_DEVICES_SQL = f"""WITH {LAUNCHES_CTE}
SELECT {DAY} AS log_date, count(*) FILTER (WHERE first_day = {DAY}) AS new_mid
FROM (SELECT mid, min(log_date) AS first_day FROM launches GROUP BY mid)"""

DAU_DAILY_SQL = f"""WITH {LAUNCHES_CTE},
firsts AS (SELECT mid, min(log_date) AS first_day FROM launches GROUP BY mid),
pairs AS (SELECT DISTINCT mid, log_date FROM launches)
SELECT p.log_date, count(*) AS dau, count(*) FILTER (WHERE f.first_day = p.log_date) AS new_mid
FROM pairs p JOIN firsts f USING (mid)
GROUP BY p.log_date"""

HOURLY_DAU_VS_YESTERDAY_SQL = f"""WITH {FIRST_LAUNCHES_CTE}
SELECT log_hour AS hour,
       nullif(count(*) FILTER (WHERE log_date = {DAY}), 0) AS today,
       nullif(count(*) FILTER (WHERE log_date = {DAY} - INTERVAL 1 DAY), 0) AS yesterday
FROM first_launches
WHERE log_date IN ({DAY}, CAST({DAY} - INTERVAL 1 DAY AS DATE))
GROUP BY log_hour"""

UNSEEN_LAUNCHES_SQL = f"""WITH {LAUNCHES_CTE},
cut AS (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY log_offset) AS c
        FROM (SELECT DISTINCT log_offset FROM app_log)),
recorded AS (SELECT DISTINCT mid, log_date FROM launches, cut WHERE log_offset < c)
SELECT l.* FROM launches l, cut
WHERE l.log_offset >= c
  AND NOT EXISTS (SELECT 1 FROM recorded r WHERE r.mid = l.mid AND r.log_date = l.log_date)"""

# ---------------------------------------------------------------- change feed


def image_value(name: str, image: str = "image") -> str:
    """Text value of a column in a row image; the last occurrence wins."""
    return f"list_filter({image}, lambda e: e.name = '{name}')[-1].value"


ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                "payment_way", "user_id", "img_url", "total_amount", "expire_time",
                "delivery_address", "create_time", "operate_time", "tracking_no", "parent_order_id",
                "out_trade_no", "trade_body"]
LINE_FIELDS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num"]

ENTRIES_CTE = """
entries AS (SELECT DISTINCT ON (log_file, log_pos) * FROM binlog_entries),
kept AS (
  SELECT * FROM entries
  WHERE db_name = 'shopdb' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
    AND table_name IN ('order_info', 'order_detail') AND len(row_images) > 0
),
kept_images AS (
  SELECT log_file, log_pos, arrival_ts, table_name,
         unnest(generate_series(0, len(row_images) - 1)) AS row_index, unnest(row_images) AS image
  FROM kept
)"""

VALID_TIME = ("(create_time IS NOT NULL AND regexp_matches(create_time, "
              "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
              "AND try_cast(left(create_time, 19) AS TIMESTAMP) IS NOT NULL)")

ORDERS_CTE = ENTRIES_CTE + f""",
order_inserts AS (
  SELECT log_file, log_pos, row_index, arrival_ts AS ingest_ts,
         {", ".join(f"{image_value(f)} AS {f}" for f in ORDER_FIELDS)}
  FROM kept_images WHERE table_name = 'order_info'
),
orders AS (
  SELECT id, province_id, left(consignee, 1) || '***' AS consignee, order_comment,
         regexp_replace(consignee_tel, '([0-9]{{3}})[0-9]{{4}}([0-9]{{4}})', '\\1****\\2', 'g') AS consignee_tel,
         order_status, payment_way, user_id, img_url,
         try_cast(total_amount AS DECIMAL(18,2)) AS total_amount, expire_time, delivery_address,
         create_time, operate_time, tracking_no, parent_order_id, out_trade_no, trade_body,
         try_cast(left(create_time, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour,
         ingest_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC, log_file DESC,
                                     log_pos DESC, row_index DESC) AS rn
        FROM order_inserts WHERE id IS NOT NULL AND id <> '' AND {VALID_TIME})
  WHERE rn = 1
)"""

LINES_CTE = ORDERS_CTE + f""",
line_inserts AS (
  SELECT log_file, log_pos, row_index, arrival_ts AS ingest_ts,
         {", ".join(f"{image_value(f)} AS {f}" for f in LINE_FIELDS)}
  FROM kept_images WHERE table_name = 'order_detail'
),
lines AS (
  SELECT id, order_id, sku_id, sku_name, img_url, try_cast(order_price AS DECIMAL(18,2)) AS order_price,
         CASE WHEN regexp_matches(sku_num, '^\\s*[+-]?[0-9]+\\s*$') THEN try_cast(trim(sku_num) AS INTEGER) END
           AS sku_num,
         ingest_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC, log_file DESC,
                                     log_pos DESC, row_index DESC) AS rn
        FROM line_inserts WHERE id IS NOT NULL AND id <> '')
  WHERE rn = 1
),
pairs AS (
  SELECT o.id AS order_id, l.id AS order_detail_id, o.ingest_ts AS order_ingest_ts,
         l.ingest_ts AS line_ingest_ts, o.order_status, o.create_time, o.user_id, o.create_date AS dt,
         l.sku_id, l.sku_name, l.order_price AS sku_price
  FROM orders o JOIN lines l ON o.id = l.order_id
   AND l.ingest_ts BETWEEN o.ingest_ts - INTERVAL 30 MINUTES AND o.ingest_ts + INTERVAL 30 MINUTES
),
sales AS (
  SELECT p.order_detail_id, p.order_id, p.order_status, p.create_time, p.user_id, p.sku_id,
         u.gender AS user_gender, CAST(trunc(datediff('day', u.birthday, p.dt) / 365) AS INTEGER) AS user_age,
         u.user_level, p.sku_price, p.sku_name, p.dt, u.birthday
  FROM pairs p JOIN user_info u ON try_cast(p.user_id AS BIGINT) = u.id
)"""

ROUTE_CHANGES_SQL = f"""WITH {ENTRIES_CTE}
SELECT log_file, log_pos, table_name,
       CASE table_name WHEN 'order_info' THEN 'order_info_topic' ELSE 'order_detail_topic' END AS topic,
       CAST(len(row_images) AS INTEGER) AS n_rows
FROM kept"""

PARSE_ORDERS_SQL = f"WITH {ORDERS_CTE} SELECT * FROM orders"

ORDER_REJECTS_SQL = f"""WITH {ORDERS_CTE}
SELECT DISTINCT log_file, log_pos, CAST(row_index AS INTEGER) AS row_index,
       CASE WHEN id IS NULL OR id = '' THEN 'no_id' ELSE 'bad_time' END AS reason
FROM order_inserts
WHERE id IS NULL OR id = '' OR NOT {VALID_TIME}"""

MASK_NAMES_SQL = f"WITH {ORDERS_CTE} SELECT id, consignee AS consignee_masked FROM orders"

MASK_PHONES_SQL = f"WITH {ORDERS_CTE} SELECT id, consignee_tel AS consignee_tel_masked FROM orders"

GMV_TOTAL_SQL = f"""WITH {ORDERS_CTE}
SELECT {DAY} AS create_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_amount
FROM orders WHERE create_date = {DAY}"""

GMV_BY_HOUR_SQL = f"""WITH {ORDERS_CTE}
SELECT create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_amount
FROM orders WHERE create_date = {DAY} GROUP BY create_hour"""

GMV_DAILY_SQL = f"""WITH {ORDERS_CTE}
SELECT create_date, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_amount
FROM orders WHERE create_date IS NOT NULL GROUP BY create_date"""

HOURLY_GMV_VS_YESTERDAY_SQL = f"""WITH {ORDERS_CTE}
SELECT create_hour AS hour,
  CASE WHEN count(*) FILTER (WHERE create_date = {DAY}) > 0 THEN
    CAST(coalesce(sum(total_amount) FILTER (WHERE create_date = {DAY}), 0) AS DECIMAL(38,2)) END AS today,
  CASE WHEN count(*) FILTER (WHERE create_date = {DAY} - INTERVAL 1 DAY) > 0 THEN
    CAST(coalesce(sum(total_amount) FILTER (WHERE create_date = {DAY} - INTERVAL 1 DAY), 0)
         AS DECIMAL(38,2)) END AS yesterday
FROM orders WHERE create_date IN ({DAY}, CAST({DAY} - INTERVAL 1 DAY AS DATE))
GROUP BY create_hour"""

CHANGES_OF_CTE = """
entries AS (SELECT DISTINCT ON (log_file, log_pos) * FROM binlog_entries),
table_images AS (
  SELECT log_file, log_pos, execute_ts, table_name, event_type,
         unnest(generate_series(0, len(row_images) - 1)) AS row_index, unnest(row_images) AS image
  FROM entries
  WHERE db_name = 'shopdb' AND entry_type = 'ROWDATA' AND len(row_images) > 0
)"""

ORDER_CURRENT_STATE_SQL = f"""WITH {CHANGES_OF_CTE},
changes AS (
  SELECT {image_value('id')} AS id, event_type, {image_value('order_status')} AS order_status,
         {image_value('user_id')} AS user_id,
         try_cast({image_value('total_amount')} AS DECIMAL(18,2)) AS total_amount,
         {image_value('create_time')} AS create_time, {image_value('operate_time')} AS operate_time,
         execute_ts, log_file, log_pos, row_index
  FROM table_images
  WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT id, order_status, user_id, total_amount, create_time, operate_time, execute_ts AS last_change_ts
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY execute_ts DESC, log_file DESC, log_pos DESC,
                                   row_index DESC) AS rn
      FROM changes WHERE id IS NOT NULL AND id <> '')
WHERE rn = 1 AND event_type <> 'DELETE'"""

USER_DIM_CURRENT_SQL = f"""WITH {CHANGES_OF_CTE},
changes AS (
  SELECT {image_value('id')} AS id, {image_value('login_name')} AS login_name,
         {image_value('user_level')} AS user_level, {image_value('birthday')} AS birthday,
         {image_value('gender')} AS gender, {image_value('operate_time')} AS operate_time,
         execute_ts, log_file, log_pos, row_index
  FROM table_images
  WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')
)
SELECT id, login_name, user_level, birthday, gender, operate_time
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY execute_ts DESC, log_file DESC, log_pos DESC,
                                   row_index DESC) AS rn
      FROM changes WHERE id IS NOT NULL AND id <> '')
WHERE rn = 1"""

PARSE_ORDER_LINES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"

PAIR_ORDERS_SQL = f"""WITH {LINES_CTE}
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NOT NULL AND l.id IS NOT NULL THEN 'matched'
            WHEN o.id IS NOT NULL THEN 'order_only' ELSE 'line_only' END AS status
FROM orders o FULL OUTER JOIN lines l ON o.id = l.order_id"""

JOIN_ORDER_LINES_SQL = f"""WITH {LINES_CTE}
SELECT order_id, order_detail_id, order_ingest_ts, line_ingest_ts FROM pairs"""

UNMATCHED_ORDER_LINES_SQL = f"""WITH {LINES_CTE}
SELECT l.id AS order_detail_id, l.order_id, l.ingest_ts AS line_ingest_ts,
       CASE WHEN o.id IS NULL THEN 'no_order' ELSE 'outside_window' END AS reason,
       CASE WHEN o.id IS NOT NULL THEN abs(epoch_ms(l.ingest_ts) - epoch_ms(o.ingest_ts)) END AS gap_ms
FROM lines l LEFT JOIN orders o ON o.id = l.order_id
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.order_detail_id = l.id)"""

USER_DIM_SQL = """
SELECT CAST(id AS VARCHAR) AS id, login_name, user_level, birthday, gender FROM user_info"""

USER_AGE_SQL = f"""
SELECT id, CAST(trunc(datediff('day', birthday, {AS_OF}) / 365) AS INTEGER) AS user_age FROM user_info"""

JOIN_USERS_SQL = f"""WITH {LINES_CTE}
SELECT p.order_id, p.order_detail_id, p.user_id, u.gender AS user_gender, u.user_level, u.birthday
FROM pairs p JOIN user_info u ON try_cast(p.user_id AS BIGINT) = u.id"""

SALE_COLUMNS = ("order_detail_id, order_id, order_status, create_time, user_id, sku_id, user_gender, "
                "user_age, user_level, sku_price, sku_name, dt")

SALE_DETAIL_SQL = f"WITH {LINES_CTE} SELECT {SALE_COLUMNS} FROM sales"


def tokens_sql(text: str) -> str:
    """Tokens of a text: single Han characters and runs of other letters and digits, lower-cased."""
    spaced = f"regexp_replace(lower({text}), '(\\p{{Han}})', ' \\1 ', 'g')"
    return f"regexp_extract_all({spaced}, '[\\p{{L}}\\p{{N}}]+')"


SEARCH_CTE = LINES_CTE + f""",
day AS (SELECT *, coalesce({tokens_sql('sku_name')}, []) AS tok FROM sales WHERE dt = {DAY}),
kw AS (SELECT DISTINCT unnest({tokens_sql(KEYWORD)}) AS t),
hits AS (SELECT * FROM day d WHERE EXISTS (SELECT 1 FROM kw WHERE list_contains(d.tok, kw.t)))"""

MATCH_KEYWORD_SQL = f"WITH {SEARCH_CTE} SELECT {SALE_COLUMNS} FROM hits"

RANK_HITS_SQL = f"""WITH {SEARCH_CTE},
stats AS (SELECT count(*) AS n, avg(len(tok)) AS avgdl FROM day),
dfs AS (SELECT kw.t, count(*) AS df FROM day d, kw WHERE list_contains(d.tok, kw.t) GROUP BY kw.t),
terms AS (
  SELECT h.order_id, h.order_detail_id, h.sku_name, len(h.tok) AS dl, dfs.df,
         len(list_filter(h.tok, lambda x: x = kw.t)) AS tf
  FROM hits h, kw JOIN dfs ON dfs.t = kw.t
),
scored AS (
  SELECT order_id, order_detail_id, sku_name,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                   / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))), 6) AS score
  FROM terms, stats GROUP BY order_id, order_detail_id, sku_name
)
SELECT order_id, order_detail_id, sku_name, score,
       CAST(row_number() OVER (ORDER BY score DESC, order_id, order_detail_id) AS INTEGER) AS rank
FROM scored"""

INDEXED_HITS_SQL = f"SELECT order_id, order_detail_id, sku_name, score FROM ({RANK_HITS_SQL})"

PAGE_HITS_SQL = f"""WITH ranked AS ({RANK_HITS_SQL})
SELECT * FROM ranked WHERE rank > 5 AND rank <= 10"""

HIT_COUNT_SQL = f"WITH {SEARCH_CTE} SELECT count(*) AS total FROM hits"

TERMS_FACET_SQL = f"""WITH {SEARCH_CTE},
counts AS (SELECT CAST(user_level AS VARCHAR) AS value, count(*) AS hits FROM hits
           WHERE user_level IS NOT NULL GROUP BY 1)
SELECT value, hits, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY hits DESC, value) AS rank FROM counts)
WHERE rank <= 5"""

GENDER_BREAKDOWN_SQL = f"""WITH {SEARCH_CTE},
counts AS (SELECT user_gender, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL GROUP BY 1)
SELECT user_gender, hits FROM (
  SELECT *, row_number() OVER (ORDER BY hits DESC, user_gender) AS rank FROM counts)
WHERE rank <= 2"""

AGE_BREAKDOWN_SQL = f"""WITH {SEARCH_CTE},
totals AS (
  SELECT count(*) FILTER (WHERE user_age < 20) AS a, count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) AS b,
         count(*) FILTER (WHERE user_age >= 30) AS c FROM hits)
SELECT 'under_20' AS band, a AS hits FROM totals
UNION ALL SELECT '20_to_29', b FROM totals
UNION ALL SELECT '30_plus', c FROM totals"""

# ---------------------------------------------------------------- reports

DAY_SUMMARY_SQL = f"""WITH {LAUNCHES_CTE}, {ORDERS_CTE.lstrip()}
SELECT 'dau' AS id, 'Active devices' AS name,
       CAST((SELECT count(DISTINCT mid) FROM launches WHERE log_date = {DAY}) AS VARCHAR) AS value
UNION ALL
SELECT 'new_mid', 'New devices',
       CAST((SELECT count(*) FROM (SELECT mid FROM launches GROUP BY mid HAVING min(log_date) = {DAY}))
            AS VARCHAR)
UNION ALL
SELECT 'order_amount', 'Order value',
       CAST(CAST(coalesce((SELECT sum(total_amount) FROM orders WHERE create_date = {DAY}), 0)
                 AS DECIMAL(38,2)) AS VARCHAR)"""

VALID_REQ_DATE = ("CASE WHEN regexp_matches(req_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
                  "THEN try_cast(req_date AS DATE) END")

SERVE_TOTAL_REQUESTS_SQL = f"""WITH {LAUNCHES_CTE}, {ORDERS_CTE.lstrip()},
pairs_d AS (SELECT DISTINCT mid, log_date FROM launches),
dau AS (SELECT log_date, count(*) AS dau FROM pairs_d GROUP BY log_date),
fresh AS (SELECT first_day AS log_date, count(*) AS new_mid
          FROM (SELECT mid, min(log_date) AS first_day FROM launches GROUP BY mid) GROUP BY first_day),
gmv AS (SELECT create_date, sum(total_amount) AS amount FROM orders GROUP BY create_date),
calls AS (SELECT request_id, {VALID_REQ_DATE} AS d FROM report_requests WHERE endpoint = 'realtime-total')
SELECT c.request_id, CASE WHEN c.d IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
       CASE WHEN c.d IS NOT NULL THEN coalesce(dau.dau, 0) END AS dau,
       CASE WHEN c.d IS NOT NULL THEN coalesce(fresh.new_mid, 0) END AS new_mid,
       CASE WHEN c.d IS NOT NULL THEN CAST(coalesce(gmv.amount, 0) AS DECIMAL(38,2)) END AS order_amount
FROM calls c LEFT JOIN dau ON dau.log_date = c.d LEFT JOIN fresh ON fresh.log_date = c.d
LEFT JOIN gmv ON gmv.create_date = c.d"""

SERVE_HOUR_REQUESTS_SQL = f"""WITH {FIRST_LAUNCHES_CTE}, {ORDERS_CTE.lstrip()},
calls AS (
  SELECT request_id, metric, {VALID_REQ_DATE} AS d FROM report_requests WHERE endpoint = 'realtime-hour'),
classified AS (
  SELECT *, CASE WHEN d IS NULL THEN 'bad_date'
                 WHEN metric IS NULL OR metric NOT IN ('dau', 'order_amount') THEN 'bad_metric'
                 ELSE 'ok' END AS status FROM calls),
hourly AS (
  SELECT 'dau' AS metric, log_date AS day, log_hour AS hour, CAST(count(*) AS DECIMAL(38,2)) AS v
  FROM first_launches GROUP BY log_date, log_hour
  UNION ALL
  SELECT 'order_amount', create_date, create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2))
  FROM orders WHERE create_date IS NOT NULL GROUP BY create_date, create_hour),
answered AS (
  SELECT j.request_id, 'ok' AS status, h.hour,
         max(h.v) FILTER (WHERE h.day = j.d) AS today,
         max(h.v) FILTER (WHERE h.day = j.d - INTERVAL 1 DAY) AS yesterday
  FROM classified j JOIN hourly h ON h.metric = j.metric AND h.day IN (j.d, CAST(j.d - INTERVAL 1 DAY AS DATE))
  WHERE j.status = 'ok'
  GROUP BY j.request_id, h.hour)
SELECT * FROM answered
UNION ALL
SELECT request_id, status, NULL, NULL, NULL FROM classified WHERE status <> 'ok'"""

# ---------------------------------------------------------------- alerts

WINDOWS_CTE = EVENTS_CTE + """,
windowed AS (
  SELECT e.*, to_timestamp(s / 1000.0) AS window_start, to_timestamp((s + 300000) / 1000.0) AS window_end
  FROM events e,
       LATERAL (SELECT unnest(generate_series((e.ts // 6000) * 6000 - 294000, (e.ts // 6000) * 6000, 6000)) AS s)
  WHERE s <= e.ts AND e.ts < s + 300000
),
profiles AS (
  SELECT mid, window_start, window_end,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE event_id = 'coupon' AND uid IS NOT NULL))),
                  []) AS uids,
         coalesce(list_sort(list_distinct(
                  list(item_id) FILTER (WHERE event_id = 'coupon' AND item_id IS NOT NULL))), []) AS item_ids,
         list(event_id ORDER BY ts, event_id, log_offset) FILTER (WHERE event_id IS NOT NULL) AS events,
         coalesce(bool_or(event_id = 'clickItem'), false) AS clicked
  FROM windowed GROUP BY mid, window_start, window_end
),
alerts AS (
  SELECT mid, window_start, window_end, uids, item_ids, events, epoch_ms(window_end) AS ts
  FROM profiles WHERE len(uids) >= 3 AND NOT clicked
)"""

SLIDING_WINDOWS_SQL = f"WITH {WINDOWS_CTE} SELECT log_offset, mid, window_start, window_end FROM windowed"

DEVICE_PROFILES_SQL = f"""WITH {WINDOWS_CTE}
SELECT mid, window_start, window_end, uids, item_ids, coalesce(events, []) AS events, clicked FROM profiles"""

COUPON_ALERTS_SQL = f"WITH {WINDOWS_CTE} SELECT * FROM alerts"

ALERTS_PER_MINUTE_SQL = f"""WITH {WINDOWS_CTE}
SELECT mid || ':' || CAST(minute AS VARCHAR) AS id, mid, minute, ts, uids, item_ids, events FROM (
  SELECT *, ts // 60000 AS minute,
         row_number() OVER (PARTITION BY mid, ts // 60000 ORDER BY ts DESC) AS rn FROM alerts)
WHERE rn = 1"""

DAU_HOURLY_SQL = f"""WITH {FIRST_LAUNCHES_CTE}
SELECT log_date, log_hour, count(*) AS dau FROM first_launches GROUP BY log_date, log_hour"""

GMV_HOURLY_SQL = f"""WITH {ORDERS_CTE}
SELECT create_date, create_hour, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_amount
FROM orders WHERE create_date IS NOT NULL GROUP BY create_date, create_hour"""

SALE_DOCUMENTS_SQL = f"""WITH {LINES_CTE}
SELECT order_id || ':' || order_detail_id AS id, {SALE_COLUMNS} FROM sales"""

SHOP_DAY_BOARD_SQL = f"""
SELECT day, CAST(sum(dau) AS BIGINT) AS dau, CAST(sum(new_mid) AS BIGINT) AS new_mid, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(order_amount) AS DECIMAL(38,2)) AS order_amount, CAST(sum(sale_lines) AS BIGINT) AS sale_lines,
       CAST(sum(alerts) AS BIGINT) AS alerts
FROM (SELECT log_date AS day, dau, new_mid, 0 AS orders, 0 AS order_amount, 0 AS sale_lines, 0 AS alerts FROM ({DAU_DAILY_SQL})
      UNION ALL SELECT create_date, 0, 0, orders, order_amount, 0, 0 FROM ({GMV_DAILY_SQL})
      UNION ALL SELECT dt, 0, 0, 0, 0, 1, 0 FROM ({SALE_DETAIL_SQL})
      UNION ALL SELECT CAST(make_timestamp(ts * 1000) AS DATE), 0, 0, 0, 0, 0, 1 FROM ({ALERTS_PER_MINUTE_SQL}))
GROUP BY day"""

DEVICE_RETENTION_SQL = f"""WITH {LAUNCHES_CTE},
firsts AS (SELECT mid, min(log_date) AS first_date FROM launches GROUP BY mid),
spine AS (SELECT first_date, count(*) AS new_mid, CAST(unnest(generate_series(
            0, (SELECT max(log_date) FROM launches) - first_date)) AS INTEGER) AS days_later FROM firsts GROUP BY first_date)
SELECT s.first_date, s.days_later, s.new_mid, (
  SELECT count(DISTINCT l.mid) FROM launches l JOIN firsts f USING (mid)
  WHERE f.first_date = s.first_date AND l.log_date = s.first_date + s.days_later) AS retained
FROM spine s"""

USER_HISTORY_SQL = f"""WITH {CHANGES_OF_CTE},
changes AS (
  SELECT {image_value('id')} AS id, {image_value('login_name')} AS login_name,
         {image_value('user_level')} AS user_level, {image_value('birthday')} AS birthday,
         {image_value('gender')} AS gender, execute_ts, log_file, log_pos, row_index
  FROM table_images WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')
),
lasts AS (
  SELECT * FROM changes WHERE id <> '' QUALIFY row_number() OVER (
    PARTITION BY id, execute_ts ORDER BY log_file DESC, log_pos DESC, row_index DESC) = 1
),
starts AS (
  SELECT * FROM lasts WINDOW w AS (PARTITION BY id ORDER BY execute_ts)
  QUALIFY row_number() OVER w = 1 OR lag(login_name) OVER w IS DISTINCT FROM login_name
    OR lag(user_level) OVER w IS DISTINCT FROM user_level OR lag(birthday) OVER w IS DISTINCT FROM birthday
    OR lag(gender) OVER w IS DISTINCT FROM gender
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, login_name, user_level, birthday, gender,
       execute_ts AS valid_from, lead(execute_ts) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY id ORDER BY execute_ts)"""

LEVEL_REVENUE_SQL = f"""WITH history AS ({USER_HISTORY_SQL}),
placed AS (SELECT *, timezone('UTC', CAST(left(create_time, 19) AS TIMESTAMP)) AS placed FROM ({PARSE_ORDERS_SQL})),
levels AS (
  SELECT p.*, coalesce(
    (SELECT h.user_level FROM history h WHERE h.id = p.user_id AND h.valid_from <= p.placed
       AND (h.valid_to IS NULL OR h.valid_to > p.placed)),
    (SELECT u.user_level FROM user_info u WHERE CAST(u.id AS VARCHAR) = p.user_id
       AND p.user_id NOT IN (SELECT id FROM history)), 'unknown') AS user_level
  FROM placed p
)
SELECT create_date, user_level, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_amount
FROM levels GROUP BY create_date, user_level"""

PURCHASE_FUNNEL_SQL = f"""WITH steps AS (
  SELECT uid, ts, 1 AS step FROM ({PARSE_LAUNCHES_SQL})
  UNION ALL SELECT uid, ts, CASE event_id WHEN 'clickItem' THEN 2 WHEN 'addCart' THEN 3 END FROM ({PARSE_EVENTS_SQL})
  UNION ALL SELECT user_id, epoch_ms(CAST(left(create_time, 19) AS TIMESTAMP)), 4 FROM ({PARSE_ORDERS_SQL})
),
s AS (SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM steps WHERE uid <> ''),
l AS (SELECT uid, day, min(ts) AS t FROM s WHERE step = 1 GROUP BY uid, day),
v AS (SELECT uid, day, min(ts) AS t FROM s JOIN l USING (uid, day) WHERE step = 2 AND ts >= l.t GROUP BY uid, day),
c AS (SELECT uid, day, min(ts) AS t FROM s JOIN v USING (uid, day) WHERE step = 3 AND ts >= v.t GROUP BY uid, day),
o AS (SELECT uid, day, min(ts) AS t FROM s JOIN c USING (uid, day) WHERE step = 4 AND ts >= c.t GROUP BY uid, day)
SELECT day, count(*) AS launched, count(v.t) AS viewed, count(c.t) AS carted, count(o.t) AS ordered
FROM l LEFT JOIN v USING (uid, day) LEFT JOIN c USING (uid, day) LEFT JOIN o USING (uid, day) GROUP BY day"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {CHANGES_OF_CTE},
payments AS (
  SELECT {image_value('id')} AS id, {image_value('order_id')} AS order_id,
         try_cast({image_value('total_amount')} AS DECIMAL(38,2)) AS amount, execute_ts, log_file, log_pos, row_index
  FROM table_images WHERE table_name = 'payment_info' AND event_type = 'INSERT'
),
sums AS (
  SELECT order_id, count(*) AS payments, sum(amount) AS paid_amount FROM (
    SELECT * FROM payments WHERE id <> '' AND order_id <> '' QUALIFY row_number() OVER (
      PARTITION BY id ORDER BY execute_ts DESC, log_file DESC, log_pos DESC, row_index DESC) = 1)
  GROUP BY order_id
)
SELECT coalesce(o.id, s.order_id) AS order_id, o.total_amount AS order_amount, coalesce(s.payments, 0) AS payments,
       CAST(coalesce(s.paid_amount, 0) AS DECIMAL(38,2)) AS paid_amount,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN s.payments IS NULL THEN 'no_payment'
            WHEN o.order_status IS DISTINCT FROM '1002' THEN 'not_paid'
            WHEN o.total_amount IS DISTINCT FROM coalesce(s.paid_amount, 0) THEN 'amount_differs' ELSE 'ok' END AS result
FROM ({ORDER_CURRENT_STATE_SQL}) o FULL OUTER JOIN sums s ON o.id = s.order_id
WHERE s.payments IS NOT NULL OR o.order_status = '1002'"""

SUSPECT_ORDERS_SQL = f"""WITH a AS (SELECT id AS alert_id, mid, ts, unnest(uids) AS uid FROM ({ALERTS_PER_MINUTE_SQL})),
o AS (SELECT id AS order_id, user_id, total_amount, create_time, epoch_ms(CAST(left(create_time, 19) AS TIMESTAMP)) AS placed
      FROM ({PARSE_ORDERS_SQL}) WHERE user_id <> '')
SELECT order_id, user_id, total_amount, create_time, count(*) OVER w AS alerts, alert_id, mid
FROM o JOIN a ON a.uid = o.user_id AND placed BETWEEN ts - 300000 AND ts + 86400000
WINDOW w AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, mid) = 1"""

DEVICE_VISITS_SQL = f"""WITH actions AS (
  SELECT mid, uid, ts, 1 AS launch, NULL AS item FROM ({PARSE_LAUNCHES_SQL})
  UNION ALL SELECT mid, uid, ts, 0, CASE WHEN event_id = 'clickItem' THEN item_id END FROM ({PARSE_EVENTS_SQL})
),
gaps AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS begins FROM actions),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY mid ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM gaps)
SELECT mid, timezone('UTC', make_timestamp(min(ts) * 1000)) AS visit_start, timezone('UTC', make_timestamp(max(ts) * 1000)) AS visit_end,
       CAST(sum(launch) AS BIGINT) AS launches, CAST(count(*) - sum(launch) AS BIGINT) AS events,
       count(DISTINCT uid) AS accounts, count(DISTINCT item) AS items_viewed
FROM numbered GROUP BY mid, visit"""

PRODUCT_BOARD_SQL = f"""WITH sold AS (
  SELECT o.create_date AS day, l.sku_id AS product_id, l.order_id, l.sku_num, l.order_price * l.sku_num AS revenue
  FROM ({PARSE_ORDER_LINES_SQL}) l JOIN ({PARSE_ORDERS_SQL}) o ON o.id = l.order_id
)
SELECT day, product_id, CAST(sum(views) AS BIGINT) AS views, CAST(sum(carts) AS BIGINT) AS carts, CAST(sum(favors) AS BIGINT) AS favors,
       CAST(sum(comments) AS BIGINT) AS comments, CAST(sum(coupons) AS BIGINT) AS coupons, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM (
  SELECT log_date AS day, item_id AS product_id, count(*) FILTER (WHERE event_id = 'clickItem') AS views,
         count(*) FILTER (WHERE event_id = 'addCart') AS carts, count(*) FILTER (WHERE event_id = 'addFavor') AS favors,
         count(*) FILTER (WHERE event_id = 'addComment') AS comments, count(*) FILTER (WHERE event_id = 'coupon') AS coupons,
         0 AS orders, 0 AS units, 0 AS revenue
  FROM ({PARSE_EVENTS_SQL}) WHERE event_id IN ('clickItem', 'addCart', 'addFavor', 'addComment', 'coupon') GROUP BY ALL
  UNION ALL SELECT day, product_id, 0, 0, 0, 0, 0, count(DISTINCT order_id), coalesce(sum(sku_num), 0), coalesce(sum(revenue), 0)
  FROM sold GROUP BY day, product_id)
WHERE product_id <> '' GROUP BY day, product_id"""

RELATED_PRODUCTS_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, sku_id FROM ({PARSE_ORDER_LINES_SQL}) WHERE order_id <> '' AND sku_id <> ''),
counts AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
pairs AS (SELECT a.sku_id, b.sku_id AS related_sku_id, count(*) AS together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL HAVING count(*) >= 2),
ranked AS (SELECT p.*, p.together / sqrt(a.n * b.n) AS score,
                  CAST(row_number() OVER (PARTITION BY p.sku_id ORDER BY p.together * p.together / b.n DESC, p.together DESC,
                                          p.related_sku_id) AS INTEGER) AS rank
           FROM pairs p JOIN counts a ON a.sku_id = p.sku_id JOIN counts b ON b.sku_id = p.related_sku_id)
SELECT sku_id, related_sku_id, together, score, rank FROM ranked WHERE rank <= 10"""

SQL_BY_QUERY = {
    "parse_events": PARSE_EVENTS_SQL,
    "log_rejects": LOG_REJECTS_SQL,
    "route_logs": ROUTE_LOGS_SQL,
    "route_logs_substring": ROUTE_LOGS_SUBSTRING_SQL,
    "route_changes": ROUTE_CHANGES_SQL,
    "parse_orders": PARSE_ORDERS_SQL,
    "order_rejects": ORDER_REJECTS_SQL,
    "mask_names": MASK_NAMES_SQL,
    "mask_phones": MASK_PHONES_SQL,
    "gmv_total": GMV_TOTAL_SQL,
    "gmv_by_hour": GMV_BY_HOUR_SQL,
    "gmv_daily": GMV_DAILY_SQL,
    "hourly_gmv_vs_yesterday": HOURLY_GMV_VS_YESTERDAY_SQL,
    "order_current_state": ORDER_CURRENT_STATE_SQL,
    "user_dim_current": USER_DIM_CURRENT_SQL,
    "parse_order_lines": PARSE_ORDER_LINES_SQL,
    "pair_orders": PAIR_ORDERS_SQL,
    "join_order_lines": JOIN_ORDER_LINES_SQL,
    "unmatched_order_lines": UNMATCHED_ORDER_LINES_SQL,
    "user_dim": USER_DIM_SQL,
    "user_age": USER_AGE_SQL,
    "join_users": JOIN_USERS_SQL,
    "sale_detail": SALE_DETAIL_SQL,
    "match_keyword": MATCH_KEYWORD_SQL,
    "rank_hits": RANK_HITS_SQL,
    "page_hits": PAGE_HITS_SQL,
    "hit_count": HIT_COUNT_SQL,
    "terms_facet": TERMS_FACET_SQL,
    "gender_breakdown": GENDER_BREAKDOWN_SQL,
    "age_breakdown": AGE_BREAKDOWN_SQL,
    "day_summary": DAY_SUMMARY_SQL,
    "serve_total_requests": SERVE_TOTAL_REQUESTS_SQL,
    "serve_hour_requests": SERVE_HOUR_REQUESTS_SQL,
    "indexed_hits": INDEXED_HITS_SQL,
    "user_history": USER_HISTORY_SQL,
    "level_revenue": LEVEL_REVENUE_SQL,
    "purchase_funnel": PURCHASE_FUNNEL_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "related_products": RELATED_PRODUCTS_SQL,
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement, for the queries plain SQL can state."""
    return dict(SQL_BY_QUERY)
