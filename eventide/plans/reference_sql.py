"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is a complete query over the stored tables, registered as views under their
own names. The tests run them beside the Spark jobs and compare the results as multisets;
they are written for clarity (plain windows and range joins), not for scale.
"""

from __future__ import annotations


def epoch_floor(col: str, seconds: int) -> str:
    """Start of the epoch-aligned window of ``seconds`` holding TIMESTAMPTZ ``col``."""
    us = seconds * 1_000_000
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(epoch_us({col}) - (epoch_us({col}) % {us})))"


def local_to_instant(col: str) -> str:
    """'yyyy-MM-dd HH:mm:ss' text at +08:00 to TIMESTAMPTZ, null unless the shape is exact."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({col} || ' +08:00', '%Y-%m-%d %H:%M:%S %z') END")


CLEAN_ACTIONS = """
SELECT action_id, any_value(user_id) AS user_id,
       lower(regexp_replace(any_value(action), '^\\s+|\\s+$', '', 'g')) AS action,
       any_value(event_time) AS event_time, any_value(received_at) AS received_at,
       any_value(value) AS value, any_value(city) AS city, any_value(context) AS context
FROM user_actions GROUP BY action_id
HAVING any_value(user_id) IS NOT NULL AND any_value(action) IS NOT NULL AND any_value(event_time) IS NOT NULL
"""

FIRST_ORDERS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at) AS rn FROM currency_orders) WHERE rn = 1
"""

PARSED_SEARCHES = """
SELECT kafka_partition, kafka_offset, received_at, search_time, user_id, word FROM (
  SELECT kafka_partition, kafka_offset, received_at,
         CASE WHEN regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?')
              THEN TRY_CAST(p[1] AS TIMESTAMP) END AS local_time,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS user_id,
         p[3] AS word, len(p) AS n
  FROM (SELECT kafka_partition, kafka_offset, any_value(received_at) AS received_at,
               string_split(any_value(line), ',') AS p
        FROM search_log GROUP BY kafka_partition, kafka_offset))
  CROSS JOIN LATERAL (SELECT CAST(local_time - INTERVAL 8 HOUR AS VARCHAR) || '+00' AS _t)
  CROSS JOIN LATERAL (SELECT CAST(_t AS TIMESTAMPTZ) AS search_time)
WHERE n = 3 AND local_time IS NOT NULL AND user_id IS NOT NULL
"""


def _changelog(table: str, fields: list[tuple[str, str]]) -> str:
    cols = []
    checks = [f"len(p) >= {len(fields) + 1}", "op IS NOT NULL"]
    for i, (name, kind) in enumerate(fields, start=2):
        if kind in ("INTEGER", "BIGINT"):
            cols.append(f"CASE WHEN regexp_full_match(p[{i}], '[+-]?[0-9]+') THEN TRY_CAST(p[{i}] AS {kind}) END AS {name}")
        elif kind == "TIME":
            cols.append(f"{local_to_instant(f'p[{i}]')} AS {name}")
        else:
            cols.append(f"p[{i}] AS {name}")
        checks.append(f"{name} IS NOT NULL")
    op = ("CASE p[1] WHEN 'INSERT' THEN '+I' WHEN 'UPDATE_BEFORE' THEN '-U' "
          "WHEN 'UPDATE_AFTER' THEN '+U' WHEN 'DELETE' THEN '-D' END")
    return (f"SELECT line_no, op, {', '.join(n for n, _ in fields)} FROM ("
            f"SELECT line_no, p, {op} AS op, {', '.join(cols)} FROM "
            f"(SELECT line_no, string_split(line, '|') AS p FROM {table})) WHERE {' AND '.join(checks)}")


PARSED_PRICES = _changelog("seat_price_log", [("order_id", "BIGINT"), ("seat_price", "INTEGER"), ("price_time", "TIME")])
PARSED_SCORES = _changelog("score_changes", [("name", "TEXT"), ("score", "INTEGER")])


def _image(side: str) -> str:
    rate = f"json_extract(payload, '$.{side}.conversion_rate')::VARCHAR"
    return (f"json_extract_string(payload, '$.{side}.currency') AS {side[0]}_cur, "
            f"CASE WHEN regexp_full_match({rate}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({rate} AS DECIMAL(32,2)) END AS {side[0]}_rate, "
            f"{local_to_instant(f'json_extract_string(payload, {chr(39)}$.{side}.update_time{chr(39)})')} AS {side[0]}_time")


DECODED_RATES = f"""
WITH rec AS (
  SELECT kafka_partition, kafka_offset, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM (
    SELECT kafka_partition, kafka_offset, any_value(received_at) AS received_at, any_value(payload) AS payload
    FROM rate_changelog GROUP BY kafka_partition, kafka_offset)),
img AS (
  SELECT kafka_partition, kafka_offset, received_at, json_extract_string(payload, '$.op') AS op,
         TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(TRY_CAST(json_extract(payload, '$.source.ts_ms') AS BIGINT)) AS version_time,
         {_image('before')}, {_image('after')}
  FROM rec WHERE payload IS NOT NULL),
ok AS (
  SELECT *, (b_cur IS NOT NULL AND b_rate IS NOT NULL AND b_time IS NOT NULL) AS b_ok,
            (a_cur IS NOT NULL AND a_rate IS NOT NULL AND a_time IS NOT NULL) AS a_ok
  FROM img WHERE version_time IS NOT NULL)
SELECT kafka_partition, kafka_offset, received_at, 0 AS sub, '+I' AS op, a_cur AS currency, a_rate AS conversion_rate, a_time AS update_time, version_time FROM ok WHERE op IN ('r', 'c') AND a_ok
UNION ALL
SELECT kafka_partition, kafka_offset, received_at, 0, '-U', b_cur, b_rate, b_time, version_time FROM ok WHERE op = 'u' AND a_ok AND b_ok
UNION ALL
SELECT kafka_partition, kafka_offset, received_at, 1, '+U', a_cur, a_rate, a_time, version_time FROM ok WHERE op = 'u' AND a_ok AND b_ok
UNION ALL
SELECT kafka_partition, kafka_offset, received_at, 0, '-D', b_cur, b_rate, b_time, version_time FROM ok WHERE op = 'd' AND b_ok
"""

def rate_intervals(decoded: str) -> str:
    """Currency versions with their validity intervals, from decoded change rows."""
    return f"""
WITH d AS ({decoded}),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY currency, version_time
                ORDER BY received_at DESC, kafka_partition DESC, kafka_offset DESC, sub DESC) AS rn FROM d) WHERE rn = 1),
n AS (SELECT *, lead(version_time) OVER (PARTITION BY currency ORDER BY version_time) AS valid_to FROM last)
SELECT currency, conversion_rate, update_time, version_time AS valid_from, valid_to FROM n WHERE op IN ('+I', '+U')
"""


def valued_orders_left(decoded: str) -> str:
    """First arrivals of the shop orders valued at the version valid at their order time."""
    return f"""
WITH o AS ({FIRST_ORDERS}), v AS ({rate_intervals(decoded)})
SELECT o.order_id, o.user_id, o.currency, o.amount, o.order_time, v.conversion_rate, v.valid_from AS version_time,
       CAST(o.amount * v.conversion_rate AS DECIMAL(38,2)) AS value
FROM o LEFT JOIN v ON o.currency = v.currency AND v.valid_from <= o.order_time
                  AND (v.valid_to IS NULL OR o.order_time < v.valid_to)
"""


RATE_INTERVALS = rate_intervals(DECODED_RATES)
VALUED_ORDERS_LEFT = valued_orders_left(DECODED_RATES)

ORDER_VALUE_ASOF_CDC = f"SELECT * FROM ({VALUED_ORDERS_LEFT}) WHERE version_time IS NOT NULL"

WATERMARKED_ACTIONS = f"""
SELECT *, max_before - INTERVAL 3 SECOND AS watermark_before,
       greatest(max_before, event_time) - INTERVAL 3 SECOND AS watermark_after,
       {epoch_floor('event_time', 10)} AS window_start,
       {epoch_floor('event_time', 10)} + INTERVAL 10 SECOND AS window_end
FROM (SELECT *, max(event_time) OVER (ORDER BY action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM ({CLEAN_ACTIONS}))
"""

def priced_tickets(prices: str) -> str:
    """Ticket orders with the last price change of their order id at or before the order time."""
    return f"""
WITH p AS ({prices}),
m AS (SELECT t.order_id, t.movie_id, t.user_id, t.order_time, p.op, p.seat_price, p.price_time,
             row_number() OVER (PARTITION BY t.order_id ORDER BY p.price_time DESC, p.line_no DESC) AS rn
      FROM ticket_orders t LEFT JOIN p ON p.order_id = t.order_id AND p.price_time <= t.order_time)
SELECT order_id, movie_id, user_id, order_time,
       CASE WHEN op IN ('+I', '+U') THEN seat_price END AS seat_price,
       CASE WHEN op IN ('+I', '+U') THEN price_time END AS price_time
FROM m WHERE rn = 1
"""


PRICED_TICKETS = priced_tickets(PARSED_PRICES)

PRICE_RECORDS = f"SELECT order_id AS price_order_id, line_no, seat_price, price_time FROM ({PARSED_PRICES}) WHERE op IN ('+I', '+U')"

RATE_CDC_DECODE_SQL = f"""SELECT kafka_partition, kafka_offset, sub, op, currency, conversion_rate, update_time, version_time
    FROM ({DECODED_RATES})"""

RATE_CURRENT_TABLE_SQL = f"""SELECT currency, conversion_rate, update_time, version_time FROM (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY received_at DESC, kafka_partition DESC,
           kafka_offset DESC, sub DESC) AS rn FROM ({DECODED_RATES})) WHERE rn = 1 AND op IN ('+I', '+U')"""

RATE_VERSION_INTERVALS_SQL = RATE_INTERVALS

RATE_CDC_LATENESS_REPORT_SQL = f"""SELECT currency, count(*) AS n_records,
    count(*) FILTER (WHERE version_time < mb) AS n_out_of_order,
    max(floor((epoch_us(received_at) - epoch_us(version_time)) / 1000)::BIGINT) AS max_lag_ms
    FROM (SELECT *, max(version_time) OVER (PARTITION BY currency ORDER BY received_at, kafka_partition, kafka_offset
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM ({DECODED_RATES}) WHERE sub = 0) GROUP BY currency"""

CURRENCY_ORDERS_FIRST_ARRIVAL_SQL = FIRST_ORDERS

CURRENCY_AMOUNT_TUMBLING_SUM_SQL = f"""SELECT currency, {epoch_floor('order_time', 10)} AS window_start,
    {epoch_floor('order_time', 10)} + INTERVAL 10 SECOND AS window_end, sum(amount)::BIGINT AS total_amount,
    count(*) AS n_orders FROM ({FIRST_ORDERS}) WHERE currency IS NOT NULL GROUP BY ALL"""

ORDER_VALUE_ASOF_CDC_SQL = ORDER_VALUE_ASOF_CDC

ORDER_VALUE_ASOF_CDC_LEFT_SQL = VALUED_ORDERS_LEFT

ORDER_VALUE_ASOF_TICKS_SQL = f"""SELECT order_id, currency, amount, order_time, tick_id, conversion_rate, update_time,
    CAST(amount * conversion_rate AS DECIMAL(38,2)) AS value FROM (
      SELECT o.order_id, o.currency, o.amount, o.order_time, t.tick_id, t.conversion_rate, t.update_time,
             row_number() OVER (PARTITION BY o.order_id ORDER BY t.update_time DESC, t.tick_id DESC) AS rn
      FROM ({FIRST_ORDERS}) o JOIN rate_ticks t ON t.currency = o.currency AND t.update_time <= o.order_time)
    WHERE rn = 1"""

HOURLY_CURRENCY_REVENUE_SQL = f"""SELECT currency, {epoch_floor('order_time', 3600)} AS hour_start, count(*) AS n_orders,
    sum(amount)::BIGINT AS total_amount, CAST(sum(value) AS DECIMAL(38,2)) AS total_value
    FROM ({ORDER_VALUE_ASOF_CDC}) GROUP BY ALL"""

DAILY_USER_SPEND_SQL = f"""SELECT user_id, CAST({epoch_floor('order_time', 86400)} AT TIME ZONE 'UTC' AS DATE) AS day,
    count(*) AS n_orders, CAST(sum(value) AS DECIMAL(38,2)) AS spend
    FROM ({ORDER_VALUE_ASOF_CDC}) WHERE value IS NOT NULL GROUP BY ALL"""

RATE_TICKS_LATEST_SNAPSHOT_SQL = """SELECT currency, tick_id, conversion_rate, update_time FROM (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY update_time DESC, tick_id DESC) AS rn FROM rate_ticks)
    WHERE rn = 1"""

ORDER_CURRENT_RATE_LOOKUP_SQL = f"""SELECT o.order_id, o.currency, o.amount, o.order_time, r.conversion_rate, r.update_time,
    CAST(o.amount AS DOUBLE) * CAST(r.conversion_rate AS DOUBLE) AS value
    FROM ({FIRST_ORDERS}) o JOIN latest_rates r ON r.currency = o.currency"""

ORDER_RATE_INTERVAL_JOIN_SQL = f"""SELECT o.order_id, o.currency, o.amount, o.order_time, t.tick_id, t.conversion_rate, t.update_time
    FROM ({FIRST_ORDERS}) o JOIN rate_ticks t ON t.currency = o.currency
    AND t.update_time BETWEEN o.order_time AND o.order_time + INTERVAL 45 MINUTE"""

SEAT_PRICE_CHANGELOG_PARSE_SQL = PARSED_PRICES

TICKET_PRICE_ASOF_LEFT_SQL = PRICED_TICKETS

TICKET_PRICE_INNER_JOIN_SQL = f"""SELECT t.order_id, t.movie_id, t.order_time, p.line_no, p.seat_price, p.price_time
    FROM ticket_orders t JOIN ({PRICE_RECORDS}) p ON p.price_order_id = t.order_id"""

TICKET_PRICE_LEFT_JOIN_SQL = f"""SELECT t.order_id, t.movie_id, t.order_time, p.line_no, p.seat_price, p.price_time
    FROM ticket_orders t LEFT JOIN ({PRICE_RECORDS}) p ON p.price_order_id = t.order_id"""

TICKET_PRICE_FULL_JOIN_SQL = f"""SELECT t.order_id, t.movie_id, t.order_time, p.price_order_id, p.line_no, p.seat_price, p.price_time
    FROM ticket_orders t FULL JOIN ({PRICE_RECORDS}) p ON p.price_order_id = t.order_id"""

TICKET_PRICE_INTERVAL_INNER_SQL = f"""SELECT t.order_id, t.movie_id, t.order_time, p.line_no, p.seat_price, p.price_time
    FROM ticket_orders t JOIN ({PRICE_RECORDS}) p ON p.price_order_id = t.order_id
    AND p.price_time BETWEEN t.order_time - INTERVAL 1 SECOND AND t.order_time + INTERVAL 10 SECOND"""

TICKET_PRICE_INTERVAL_LEFT_SQL = f"""SELECT t.order_id, t.movie_id, t.order_time, p.line_no, p.seat_price, p.price_time
    FROM ticket_orders t LEFT JOIN ({PRICE_RECORDS}) p ON p.price_order_id = t.order_id
    AND p.price_time BETWEEN t.order_time - INTERVAL 1 SECOND AND t.order_time + INTERVAL 10 SECOND"""

TICKET_PRICE_INTERVAL_RIGHT_SQL = f"""SELECT t.order_id, t.movie_id, t.order_time, p.price_order_id, p.line_no, p.seat_price, p.price_time
    FROM ticket_orders t RIGHT JOIN ({PRICE_RECORDS}) p ON p.price_order_id = t.order_id
    AND p.price_time BETWEEN t.order_time - INTERVAL 1 SECOND AND t.order_time + INTERVAL 10 SECOND"""

TICKET_PRICE_INTERVAL_FULL_SQL = f"""SELECT t.order_id, t.movie_id, t.order_time, p.price_order_id, p.line_no, p.seat_price, p.price_time
    FROM ticket_orders t FULL JOIN ({PRICE_RECORDS}) p ON p.price_order_id = t.order_id
    AND p.price_time BETWEEN t.order_time - INTERVAL 1 SECOND AND t.order_time + INTERVAL 10 SECOND"""

LIVE_MOVIE_SEAT_REVENUE_SQL = f"""SELECT t.movie_id, sum(CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END)::BIGINT AS live,
    sum(CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END * seat_price)::BIGINT AS revenue
    FROM ({PARSED_PRICES}) p JOIN ticket_orders t ON t.order_id = p.order_id GROUP BY t.movie_id HAVING live > 0"""

TOP_MOVIES_BY_DAILY_REVENUE_SQL = f"""SELECT day, rank::INTEGER AS rank, movie_id, revenue, n_orders FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY revenue DESC, movie_id) AS rank FROM (
      SELECT CAST({epoch_floor('order_time', 86400)} AT TIME ZONE 'UTC' AS DATE) AS day, movie_id,
             sum(seat_price)::BIGINT AS revenue, count(*) AS n_orders
      FROM ({PRICED_TICKETS}) WHERE seat_price IS NOT NULL GROUP BY ALL)) WHERE rank <= 5"""

SEARCH_LOG_PARSE_SQL = f"SELECT kafka_partition, kafka_offset, search_time, user_id, word FROM ({PARSED_SEARCHES})"

SEARCH_WORD_TUMBLING_COUNT_SQL = f"""SELECT user_id, {epoch_floor('search_time', 10)} + INTERVAL 10 SECOND AS window_end,
    count(*) AS cnt FROM ({PARSED_SEARCHES}) GROUP BY ALL"""

TRENDING_SEARCH_WORDS_HOURLY_SQL = f"""SELECT hour_start, rank::INTEGER AS rank, word, searches, users FROM (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY searches DESC, word) AS rank FROM (
      SELECT {epoch_floor('search_time', 3600)} AS hour_start, word, count(*) AS searches,
             count(DISTINCT user_id) AS users FROM ({PARSED_SEARCHES}) GROUP BY ALL)) WHERE rank <= 5"""

CATEGORY_PRODUCT_SET_SQL = """SELECT category, count(DISTINCT product_id) AS n_products,
    list_sort(list(DISTINCT product_id)) AS products FROM product_sales GROUP BY category"""

CATEGORY_SALES_TOTALS_SQL = """SELECT category, sum(sales)::BIGINT AS total_sales, count(*) AS n_reports
    FROM product_sales GROUP BY category"""

CATEGORY_TOP5_SALES_SQL = """SELECT category, rank::INTEGER AS rank, report_id, product_id, product_name, sales FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY sales DESC, report_id) AS rank FROM product_sales
    WHERE category IS NOT NULL AND sales IS NOT NULL) WHERE rank <= 5"""

SALES_RUNNING_SUM_METRIC_SQL = """SELECT coalesce(sum(rs) FILTER (WHERE pos > 1), 0)::BIGINT AS metric, sum(sales)::BIGINT AS total
    FROM (SELECT sales, sum(sales) OVER w AS rs, row_number() OVER w AS pos FROM product_sales WHERE sales IS NOT NULL
          WINDOW w AS (PARTITION BY category ORDER BY report_id ROWS UNBOUNDED PRECEDING))"""

SCORE_CHANGELOG_PARSE_SQL = PARSED_SCORES

SCORE_CHANGELOG_TOTALS_SQL = f"""SELECT name, sum(CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END * score)::BIGINT AS total,
    sum(CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END)::BIGINT AS live FROM ({PARSED_SCORES}) GROUP BY name HAVING live > 0"""

SCORE_CHANGELOG_SNAPSHOT_SQL = f"""SELECT name, score FROM (
    SELECT name, score, sum(CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END) AS n FROM ({PARSED_SCORES}) GROUP BY ALL)
    CROSS JOIN LATERAL generate_series(1, n::BIGINT) WHERE n > 0"""

USER_ACTIONS_CLEAN_SQL = CLEAN_ACTIONS

USER_RUNNING_VALUE_SUM_SQL = f"""SELECT action_id, user_id, value,
    sum(value) OVER (PARTITION BY user_id ORDER BY action_id ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum
    FROM ({CLEAN_ACTIONS})"""

USER_RUNNING_COUNT_SQL = f"""SELECT action_id, user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY action_id)::BIGINT AS running_count FROM ({CLEAN_ACTIONS})"""

USER_PAIR_MEAN_SQL = f"""SELECT user_id, max(action_id) AS pair_end_id, CAST(trunc(sum(value) / 2) AS BIGINT) AS mean FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY action_id) - 1) // 2 AS pair
    FROM ({CLEAN_ACTIONS}) WHERE value IS NOT NULL) GROUP BY user_id, pair HAVING count(*) = 2"""

USER_LATEST_ACTION_WINDOW_SQL = f"""SELECT user_id, ws AS window_start, ws + INTERVAL 14 SECOND AS window_end,
    arg_max(action_id, (event_time, -action_id)) AS action_id, arg_max(action, (event_time, -action_id)) AS action,
    max(event_time) AS event_time
    FROM (SELECT *, {epoch_floor('event_time', 14)} AS ws FROM ({CLEAN_ACTIONS})) GROUP BY user_id, ws"""

ACTION_VALUE_AVG_WINDOW_SQL = f"""SELECT action, {epoch_floor('received_at', 15)} + INTERVAL 15 SECOND AS window_end,
    avg(value) AS avg_value FROM ({CLEAN_ACTIONS}) GROUP BY ALL"""

ACTION_VALUE_MAX_WINDOW_SQL = f"""SELECT action, {epoch_floor('received_at', 15)} + INTERVAL 15 SECOND AS window_end,
    max(value) AS max_value FROM ({CLEAN_ACTIONS}) GROUP BY ALL"""

ACTION_WINDOW_ROWS_SQL = f"""SELECT action_id, user_id, event_time, {epoch_floor('event_time', 10)} AS window_start,
    {epoch_floor('event_time', 10)} + INTERVAL 10 SECOND AS window_end FROM ({CLEAN_ACTIONS})"""

ACTION_WATERMARK_AUDIT_SQL = f"""SELECT action_id, event_time, max_before, watermark_before, watermark_after, window_end,
    coalesce(event_time < watermark_before, false) AS behind, coalesce(window_end <= watermark_before, false) AS window_closed
    FROM ({WATERMARKED_ACTIONS})"""

LATE_ACTION_SPLIT_SQL = f"""SELECT action_id, CASE WHEN window_end <= watermark_before THEN 'late' ELSE 'main' END AS route,
    CASE WHEN window_end <= watermark_before THEN 'late' ELSE CAST(user_id AS VARCHAR) END AS key, window_start, window_end
    FROM ({WATERMARKED_ACTIONS})"""

ON_TIME_VALUE_WINDOW_SUM_SQL = f"""SELECT user_id, window_end - INTERVAL 1 MILLISECOND AS label, sum(CAST(value AS DOUBLE)) AS total
    FROM ({WATERMARKED_ACTIONS}) WHERE NOT coalesce(event_time < watermark_before, false) GROUP BY user_id, window_end"""

USER_INACTIVITY_ALERTS_SQL = f"""SELECT user_id, event_time + INTERVAL 60 SECOND AS alert_time, cnt AS count FROM (
    SELECT user_id, event_time, row_number() OVER w AS cnt, lead(event_time) OVER w AS nxt FROM ({CLEAN_ACTIONS})
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, action_id))
    WHERE nxt IS NULL OR nxt > event_time + INTERVAL 60 SECOND"""

LOCALIZE_ACTION_TIMES_SQL = f"""SELECT action_id, floor(epoch_us(event_time) / 1000)::BIGINT AS event_ms,
    strftime(event_time AT TIME ZONE 'UTC' + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS local_text FROM ({CLEAN_ACTIONS})"""

ACTION_SIDE_ROUTING_SQL = f"""SELECT 'main' AS route, action_id, user_id, action, NULL AS label FROM ({CLEAN_ACTIONS})
    UNION ALL SELECT 'side', action_id, user_id, action, 'sideout-' || action_id FROM ({CLEAN_ACTIONS}) WHERE action = 'error'"""

PURCHASE_FIRST_SIGNUP_ENRICH_SQL = f"""WITH c AS ({CLEAN_ACTIONS}),
    s AS (SELECT user_id, arg_min(action_id, action_id) AS signup_id, arg_min(city, action_id) AS signup_city
          FROM c WHERE action = 'signup' GROUP BY user_id)
    SELECT p.user_id, s.signup_id, s.signup_city, p.action_id AS purchase_id, p.event_time AS purchase_time, p.value
    FROM c p JOIN s ON s.user_id = p.user_id WHERE p.action = 'purchase' AND p.action_id > s.signup_id"""

CLICK_SEARCH_WINDOW_JOIN_SQL = f"""WITH c AS (SELECT * FROM ({CLEAN_ACTIONS}) WHERE action = 'click'), s AS ({PARSED_SEARCHES})
    SELECT c.user_id, {epoch_floor('c.event_time', 10)} AS window_start, {epoch_floor('c.event_time', 10)} + INTERVAL 10 SECOND AS window_end,
           c.action_id, c.event_time AS click_time, s.kafka_partition, s.kafka_offset, s.search_time, s.word
    FROM c JOIN s ON s.user_id = c.user_id AND {epoch_floor('c.event_time', 10)} = {epoch_floor('s.search_time', 10)}"""

WATCHED_USER_ACTION_PAIRS_SQL = f"""WITH r AS (SELECT user_id, min(rule_seq) AS since FROM control_rules
          WHERE lower(kind) = 'watch' AND user_id IS NOT NULL GROUP BY user_id),
    a AS (SELECT c.user_id, c.action_id, c.action,
                 lag(c.action_id) OVER (PARTITION BY c.user_id ORDER BY c.action_id) AS prev_action_id,
                 lag(c.action) OVER (PARTITION BY c.user_id ORDER BY c.action_id) AS prev_action
          FROM ({CLEAN_ACTIONS}) c JOIN r ON r.user_id = c.user_id WHERE c.action_id > r.since)
    SELECT user_id, prev_action_id, prev_action, action_id, action FROM a WHERE prev_action_id IS NOT NULL"""

BLOCKED_USER_ACTIONS_FILTER_SQL = f"""WITH r AS (SELECT user_id, min(rule_seq) AS since FROM control_rules
          WHERE lower(kind) = 'block' AND user_id IS NOT NULL GROUP BY user_id)
    SELECT c.action_id, c.user_id, c.action, c.event_time, c.value FROM ({CLEAN_ACTIONS}) c
    LEFT JOIN r ON r.user_id = c.user_id WHERE r.since IS NULL OR c.action_id < r.since"""

BLOCKED_USER_PURCHASE_IMPACT_SQL = f"""WITH r AS (SELECT user_id, min(rule_seq) AS since FROM control_rules
          WHERE lower(kind) = 'block' AND user_id IS NOT NULL GROUP BY user_id),
    p AS (SELECT * FROM ({CLEAN_ACTIONS}) WHERE action = 'purchase')
    SELECT r.user_id, r.since AS first_block_seq,
           count(p.action_id) FILTER (WHERE p.action_id < r.since) AS kept_purchases,
           coalesce(sum(p.value) FILTER (WHERE p.action_id < r.since), 0)::BIGINT AS kept_value,
           count(p.action_id) FILTER (WHERE p.action_id > r.since) AS blocked_purchases,
           coalesce(sum(p.value) FILTER (WHERE p.action_id > r.since), 0)::BIGINT AS blocked_value
    FROM r LEFT JOIN p ON p.user_id = r.user_id GROUP BY r.user_id, r.since"""

# Streaming jobs that judge each record against the watermark before it: W is the greatest
# event time of all earlier valid records (in arrival order) minus the delay.

STREAM_SEARCH_WINDOW_COUNTS_SQL = f"""SELECT user_id, window_end, count(*) AS cnt FROM (
    SELECT user_id, {epoch_floor('search_time', 10)} + INTERVAL 10 SECOND AS window_end,
           max(search_time) OVER (ORDER BY received_at, kafka_partition, kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
    FROM ({PARSED_SEARCHES})) WHERE w IS NULL OR window_end > w GROUP BY ALL"""

ON_TIME_PRICES = f"""SELECT * EXCLUDE (w) FROM (
    SELECT *, max(price_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 3 SECOND AS w FROM ({PARSED_PRICES})) WHERE w IS NULL OR price_time > w"""

STREAM_TICKET_PRICE_ASOF_SQL = priced_tickets(ON_TIME_PRICES)

ON_TIME_RATES = f"""WITH d AS ({DECODED_RATES}),
    k AS (SELECT kafka_partition, kafka_offset FROM (
        SELECT kafka_partition, kafka_offset, version_time,
               max(version_time) OVER (ORDER BY received_at, kafka_partition, kafka_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 SECOND AS w
        FROM d WHERE sub = 0) WHERE w IS NULL OR version_time > w)
    SELECT d.* FROM d JOIN k USING (kafka_partition, kafka_offset)"""

STREAM_ORDER_VALUE_ASOF_SQL = valued_orders_left(ON_TIME_RATES)

STREAM_ORDERS_DEDUPE_SQL = FIRST_ORDERS

ACTION_VALUE_ARGMAX_WINDOW_SQL = f"""SELECT action, window_end, action_id, user_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY action, window_end ORDER BY value DESC, action_id DESC) AS rn FROM (
      SELECT action, {epoch_floor('received_at', 15)} + INTERVAL 15 SECOND AS window_end, action_id, user_id, value
      FROM ({CLEAN_ACTIONS}) WHERE value IS NOT NULL)) WHERE rn = 1"""

USER_EXPIRING_VALUE_SUM_SQL = f"""WITH v AS (
      SELECT action_id, user_id, value, received_at,
             lag(received_at) OVER (PARTITION BY user_id ORDER BY action_id) AS prev
      FROM ({CLEAN_ACTIONS}) WHERE value IS NOT NULL),
    s AS (SELECT *, sum(CASE WHEN prev IS NULL OR received_at >= prev + INTERVAL 10 SECOND THEN 1 ELSE 0 END)
                    OVER (PARTITION BY user_id ORDER BY action_id ROWS UNBOUNDED PRECEDING) AS seg FROM v)
    SELECT action_id, user_id, value,
           sum(value) OVER (PARTITION BY user_id, seg ORDER BY action_id ROWS UNBOUNDED PRECEDING)::BIGINT AS expiring_sum
    FROM s"""

SEARCH_COUNT_CHANGELOG_IDLE_SQL = f"""WITH l AS (
      SELECT *, lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at, kafka_partition, kafka_offset) AS prev
      FROM ({PARSED_SEARCHES})),
    s AS (SELECT *, sum(CASE WHEN prev IS NULL OR received_at >= prev + INTERVAL 10 SECOND THEN 1 ELSE 0 END)
                    OVER (PARTITION BY user_id ORDER BY received_at, kafka_partition, kafka_offset
                          ROWS UNBOUNDED PRECEDING) AS seg FROM l),
    c AS (SELECT *, row_number() OVER (PARTITION BY user_id, seg
                                       ORDER BY received_at, kafka_partition, kafka_offset) AS cnt FROM s)
    SELECT kafka_partition AS trigger_partition, kafka_offset AS trigger_offset, 0 AS sub, user_id, '+I' AS op, cnt
    FROM c WHERE cnt = 1
    UNION ALL SELECT kafka_partition, kafka_offset, 0, user_id, '-U', cnt - 1 FROM c WHERE cnt > 1
    UNION ALL SELECT kafka_partition, kafka_offset, 1, user_id, '+U', cnt FROM c WHERE cnt > 1"""

SCORE_TOTALS_CHANGELOG_SQL = f"""WITH w AS (
      SELECT *, CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END AS wt FROM ({PARSED_SCORES})),
    r AS (SELECT *, sum(wt) OVER x AS live, sum(wt * score) OVER x AS total FROM w
          WINDOW x AS (PARTITION BY name ORDER BY line_no ROWS UNBOUNDED PRECEDING)),
    b AS (SELECT *, live - wt AS live0, total - wt * score AS total0 FROM r)
    SELECT line_no, 0 AS sub, '+I' AS op, name, total::BIGINT AS total FROM b WHERE live0 <= 0 AND live > 0
    UNION ALL SELECT line_no, 0, '-U', name, total0::BIGINT FROM b WHERE live0 > 0 AND live > 0
    UNION ALL SELECT line_no, 1, '+U', name, total::BIGINT FROM b WHERE live0 > 0 AND live > 0
    UNION ALL SELECT line_no, 0, '-D', name, total0::BIGINT FROM b WHERE live0 > 0 AND live <= 0"""

RATE_TICKS_LATEST_CHANGELOG_SQL = """WITH a AS (
      SELECT *, max(update_time) OVER (PARTITION BY currency ORDER BY tick_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM rate_ticks),
    p AS (SELECT *, lag(tick_id) OVER w AS p_id, lag(conversion_rate) OVER w AS p_rate, lag(update_time) OVER w AS p_time
          FROM a WHERE mb IS NULL OR update_time >= mb WINDOW w AS (PARTITION BY currency ORDER BY tick_id))
    SELECT tick_id AS trigger_id, '+I' AS op, tick_id, currency, conversion_rate, update_time FROM p WHERE p_id IS NULL
    UNION ALL SELECT tick_id, '-U', p_id, currency, p_rate, p_time FROM p WHERE p_id IS NOT NULL
    UNION ALL SELECT tick_id, '+U', tick_id, currency, conversion_rate, update_time FROM p WHERE p_id IS NOT NULL"""

WINDOW_REFIRINGS_WITH_LATENESS_SQL = f"""WITH c AS (
      SELECT user_id, window_start, action_id,
             CASE WHEN watermark_before IS NULL OR window_end > watermark_before THEN 'on'
                  WHEN watermark_before < window_end + INTERVAL 3 SECOND THEN 're' END AS kind
      FROM ({WATERMARKED_ACTIONS})),
    k AS (SELECT user_id, window_start, max(CASE WHEN kind = 'on' THEN 1 ELSE 0 END) AS has_on FROM c GROUP BY ALL),
    f AS (SELECT c.user_id, c.window_start, c.action_id AS f_id,
                 k.has_on + row_number() OVER (PARTITION BY c.user_id, c.window_start ORDER BY c.action_id) AS firing
          FROM c JOIN k USING (user_id, window_start) WHERE c.kind = 're')
    SELECT user_id, window_start, 1 AS firing, action_id FROM c WHERE kind = 'on'
    UNION ALL
    SELECT f.user_id, f.window_start, f.firing, c.action_id FROM f JOIN c
      ON c.user_id = f.user_id AND c.window_start = f.window_start
     AND (c.kind = 'on' OR (c.kind = 're' AND c.action_id <= f.f_id))"""



def _session_pairs(rows: str) -> str:
    """Views and purchases (``action``) of one user and session, from rows of both kinds."""
    return f"""WITH r AS ({rows}),
    l AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, action, action_id) AS prev FROM r),
    s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time > prev + INTERVAL 5 SECOND THEN 1 ELSE 0 END)
                    OVER (PARTITION BY user_id ORDER BY event_time, action, action_id ROWS UNBOUNDED PRECEDING) AS seg FROM l),
    b AS (SELECT user_id, seg, min(event_time) AS session_start, max(event_time) + INTERVAL 5 SECOND AS session_end
          FROM s GROUP BY ALL)
    SELECT v.user_id, b.session_start, b.session_end, v.action_id AS view_id, v.event_time AS view_time,
           p.action_id AS purchase_id, p.event_time AS purchase_time, p.value AS purchase_value
    FROM s v JOIN s p ON v.user_id = p.user_id AND v.seg = p.seg AND v.action = 'view' AND p.action = 'purchase'
    JOIN b ON b.user_id = v.user_id AND b.seg = v.seg"""


VIEW_PURCHASE_SESSION_JOIN_SQL = _session_pairs(
    f"SELECT action_id, user_id, action, event_time, value FROM ({CLEAN_ACTIONS}) WHERE action IN ('view', 'purchase')")
STREAM_VIEW_PURCHASE_SESSION_JOIN_SQL = _session_pairs("""
    SELECT DISTINCT view_id AS action_id, user_id, 'view' AS action, view_time AS event_time, NULL AS value FROM shop_views WHERE user_id IS NOT NULL
    UNION ALL SELECT DISTINCT purchase_id, user_id, 'purchase', purchase_time, value FROM shop_purchases WHERE user_id IS NOT NULL""")
STREAM_ORDER_VALUE_ASOF_TICKS_SQL = ORDER_VALUE_ASOF_TICKS_SQL

# Streaming forms whose result, over a feed delivered in one batch, is their batch form's.
STREAM_ORDER_CURRENT_RATE_LOOKUP_SQL = ORDER_CURRENT_RATE_LOOKUP_SQL
STREAM_CLICK_SEARCH_WINDOW_JOIN_SQL = CLICK_SEARCH_WINDOW_JOIN_SQL
STREAM_ACTION_SIDE_ROUTING_SQL = ACTION_SIDE_ROUTING_SQL
STREAM_BLOCKED_USER_ACTIONS_FILTER_SQL = BLOCKED_USER_ACTIONS_FILTER_SQL
STREAM_WATCHED_USER_ACTION_PAIRS_SQL = WATCHED_USER_ACTION_PAIRS_SQL
STREAM_PURCHASE_FIRST_SIGNUP_ENRICH_SQL = PURCHASE_FIRST_SIGNUP_ENRICH_SQL
STREAM_USER_RUNNING_VALUE_SUM_SQL = USER_RUNNING_VALUE_SUM_SQL
STREAM_USER_EXPIRING_VALUE_SUM_SQL = USER_EXPIRING_VALUE_SUM_SQL
STREAM_SCORE_TOTALS_CHANGELOG_SQL = SCORE_TOTALS_CHANGELOG_SQL

RATE_CHANGELOG_SNAPSHOT_AT_SQL = f"""SELECT currency, conversion_rate, update_time, version_time FROM (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY received_at DESC, kafka_partition DESC,
           kafka_offset DESC, sub DESC) AS rn FROM ({DECODED_RATES})
    WHERE received_at <= TIMESTAMPTZ '2025-03-16 00:00:00+00') WHERE rn = 1 AND op IN ('+I', '+U')"""

ORDER_VALUE_RESTATEMENT_SQL = f"""
WITH changes AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY version_time, received_at, kafka_partition, kafka_offset, sub) AS place,
         CASE WHEN op IN ('+I', '+U') THEN conversion_rate END AS rate FROM ({DECODED_RATES})),
places AS (
  SELECT o.order_id, max(c.place) AS final_place, max(c.place) FILTER (WHERE c.received_at <= o.received_at) AS booked_place
  FROM ({FIRST_ORDERS}) o JOIN changes c ON c.currency = o.currency AND c.version_time <= o.order_time GROUP BY o.order_id)
SELECT o.order_id, o.user_id, o.currency, o.amount, o.order_time, o.received_at, b.rate AS booked_rate, f.rate AS final_rate,
       CAST(o.amount * b.rate AS DECIMAL(38,2)) AS booked_value, CAST(o.amount * f.rate AS DECIMAL(38,2)) AS final_value,
       b.rate IS DISTINCT FROM f.rate AS restated
FROM ({FIRST_ORDERS}) o LEFT JOIN places p ON p.order_id = o.order_id
LEFT JOIN changes b ON b.place = p.booked_place LEFT JOIN changes f ON f.place = p.final_place"""

SEARCH_WORD_REVENUE_SQL = f"""
WITH searches AS MATERIALIZED (SELECT * FROM ({PARSED_SEARCHES})),
credited AS (
  SELECT a.action_id, any_value(a.value) AS value,
         arg_max(s.word, (s.search_time, s.received_at, s.kafka_partition, s.kafka_offset)) AS word
  FROM ({CLEAN_ACTIONS}) a LEFT JOIN searches s ON s.user_id = a.user_id AND s.search_time <= a.event_time
  WHERE a.action = 'purchase' GROUP BY a.action_id)
SELECT word, sum(s)::BIGINT AS searches, sum(p)::BIGINT AS purchases, coalesce(sum(v), 0)::BIGINT AS revenue FROM (
  SELECT word, 1 AS s, 0 AS p, NULL AS v FROM searches UNION ALL SELECT word, 0, 1, value FROM credited) GROUP BY word"""

USER_PROFILE_SQL = f"""
WITH feeds AS (
  SELECT user_id, event_time AS seen, 'a' AS feed, NULL::DECIMAL(38,2) AS value, NULL::INTEGER AS price FROM ({CLEAN_ACTIONS})
  UNION ALL SELECT user_id, search_time, 's', NULL, NULL FROM ({PARSED_SEARCHES})
  UNION ALL SELECT user_id, order_time, 'o', value, NULL FROM ({VALUED_ORDERS_LEFT})
  UNION ALL SELECT user_id, order_time, 't', NULL, seat_price FROM ({PRICED_TICKETS}))
SELECT user_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) FILTER (WHERE feed = 'a') AS n_actions,
       count(*) FILTER (WHERE feed = 's') AS n_searches, count(*) FILTER (WHERE feed = 'o') AS n_orders,
       coalesce(sum(value), 0)::DECIMAL(38,2) AS order_spend, count(*) FILTER (WHERE feed = 't') AS n_tickets,
       coalesce(sum(price), 0)::BIGINT AS seat_spend,
       user_id IN (SELECT user_id FROM control_rules WHERE lower(kind) = 'block' AND user_id IS NOT NULL) AS blocked
FROM feeds WHERE user_id IS NOT NULL GROUP BY user_id"""


def _intake(feed: str, key: str, accepted: str) -> str:
    """Delivered, distinct and rejected records of a feed by day; ``accepted`` selects the keys of its good records."""
    return f"""SELECT '{feed}' AS feed, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(n)::BIGINT AS delivered,
        count(*) AS records, count(*) FILTER (WHERE NOT good) AS rejected FROM (
          SELECT {key}, any_value(received_at) AS received_at, count(*) AS n, ({key}) IN ({accepted}) AS good
          FROM {feed} GROUP BY {key}) GROUP BY ALL"""


_OFFSET = "kafka_partition, kafka_offset"
FEED_INTAKE_REPORT_SQL = " UNION ALL ".join([
    _intake("user_actions", "action_id", f"SELECT action_id FROM ({CLEAN_ACTIONS})"),
    _intake("search_log", _OFFSET, f"SELECT ({_OFFSET}) FROM ({PARSED_SEARCHES})"),
    _intake("rate_changelog", _OFFSET, f"SELECT ({_OFFSET}) FROM ({DECODED_RATES}) UNION SELECT ({_OFFSET}) FROM rate_changelog WHERE payload IS NULL"),
    _intake("seat_price_log", "line_no", f"SELECT line_no FROM ({PARSED_PRICES})"),
    _intake("score_changes", "line_no", f"SELECT line_no FROM ({PARSED_SCORES})"),
])

STREAM_SHOP_TRAFFIC_REPORT_SQL = """
WITH traffic AS (
    SELECT DISTINCT 'v' AS kind, view_id AS id, view_time AS seen_at, user_id, 0 AS value FROM shop_views
    UNION ALL SELECT DISTINCT 'p', purchase_id, purchase_time, user_id, value FROM shop_purchases)
SELECT date_trunc('hour', seen_at) AS hour_start, count(*) FILTER (kind = 'v') AS views, count(*) FILTER (kind = 'p') AS purchases,
       count(DISTINCT user_id) AS visitors, CAST(coalesce(sum(value), 0) AS BIGINT) AS revenue
FROM traffic GROUP BY ALL
"""

def _once(feed: str, key: str, time: str, detail: str, value: str) -> str:
    """The records of a feed with a user, each once, in the shape of histories."""
    return f"""SELECT DISTINCT '{feed}' AS feed, {key}::VARCHAR AS record, user_id, {time} AS happened_at, {detail}::VARCHAR AS detail, {value}::BIGINT AS value
        FROM {feed} WHERE user_id IS NOT NULL"""


_USER_RECORDS = " UNION ALL ".join([
    f"SELECT 'user_actions' AS feed, action_id::VARCHAR AS record, user_id, event_time AS happened_at, action AS detail, value FROM ({CLEAN_ACTIONS})",
    f"SELECT 'search_log', kafka_partition || '-' || kafka_offset, user_id, search_time, word, NULL FROM ({PARSED_SEARCHES})",
    _once("currency_orders", "order_id", "order_time", "currency", "amount"), _once("ticket_orders", "order_id", "order_time", "movie_id", "NULL"),
    _once("shop_views", "view_id", "view_time", "NULL", "NULL"), _once("shop_purchases", "purchase_id", "purchase_time", "NULL", "value")])

USER_TIMELINE_SQL = f"""SELECT feed, record, user_id, row_number() OVER w AS position, happened_at, lag(happened_at) OVER w AS previous_at, detail, value
    FROM ({_USER_RECORDS}) WINDOW w AS (PARTITION BY user_id ORDER BY happened_at, feed, record)"""

USER_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, CAST(happened_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ({_USER_RECORDS})),
     starts AS (SELECT user_id, min(day) AS cohort FROM days GROUP BY user_id),
     sizes AS (SELECT cohort, count(*) AS cohort_users FROM starts GROUP BY cohort)
SELECT cohort, (day - cohort)::INTEGER AS day_number, any_value(cohort_users) AS cohort_users, count(*) AS active_users
FROM days JOIN starts USING (user_id) JOIN sizes USING (cohort) GROUP BY ALL"""

SEAT_PRICE_CHANGELOG_AUDIT_SQL = f"""
SELECT *, CASE WHEN op = '+I' AND coalesce(previous_op, '-D') = '-D' THEN NULL WHEN op = '+U' AND previous_op = '-U' THEN NULL
               WHEN op IN ('-U', '-D') AND previous_op IN ('+I', '+U') THEN if(seat_price = previous_seat_price, NULL, 'price')
               ELSE 'order' END AS problem
FROM (SELECT line_no, order_id, op, seat_price, lag(line_no) OVER w AS previous_line_no, lag(op) OVER w AS previous_op,
             lag(seat_price) OVER w AS previous_seat_price FROM ({PARSED_PRICES}) WINDOW w AS (PARTITION BY order_id ORDER BY line_no))
WHERE problem IS NOT NULL"""

SHOP_VISITS_SQL = """
WITH feed AS (SELECT DISTINCT view_id AS id, user_id, view_time AS seen_at, false AS purchase, NULL AS value FROM shop_views WHERE user_id IS NOT NULL
              UNION ALL SELECT DISTINCT purchase_id, user_id, purchase_time, true, value FROM shop_purchases WHERE user_id IS NOT NULL),
     marked AS (SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY user_id ORDER BY seen_at) + INTERVAL 5 SECOND AS opens FROM feed),
     visits AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY seen_at) AS visit FROM marked),
     bought AS (SELECT *, min(seen_at) FILTER (WHERE purchase) OVER (PARTITION BY user_id, visit) AS first_purchase_at FROM visits)
SELECT user_id, min(seen_at) AS session_start, max(seen_at) + INTERVAL 5 SECOND AS session_end, count(*) FILTER (WHERE NOT purchase) AS views,
       count(*) FILTER (WHERE purchase) AS purchases, coalesce(sum(value), 0)::BIGINT AS revenue, first_purchase_at,
       CASE WHEN first_purchase_at IS NOT NULL THEN count(*) FILTER (WHERE NOT purchase AND seen_at <= first_purchase_at) END AS views_before_purchase
FROM bought GROUP BY user_id, visit, first_purchase_at"""

DAILY_PLAYER_LEADERBOARD_SQL = f"""
WITH changes AS (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, name, if(op IN ('+I', '+U'), 1, -1) AS w, score
                 FROM ({PARSED_SCORES.replace("line_no", "received_at")})),
     days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day
              FROM (SELECT (received_at AT TIME ZONE 'UTC')::DATE AS d FROM score_changes)),
     totals AS (SELECT d.day, name, sum(w * score)::BIGINT AS total FROM days d JOIN changes c ON c.day <= d.day GROUP BY ALL HAVING sum(w) > 0),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY total DESC, name) AS rank FROM totals QUALIFY rank <= 5)
SELECT r.day, r.rank, r.name, r.total, p.rank AS previous_rank FROM ranked r LEFT JOIN ranked p ON p.name = r.name AND p.day = r.day - 1"""

DAILY_RATE_SUMMARY_SQL = """
WITH kept AS (SELECT * FROM rate_ticks WHERE currency IS NOT NULL AND update_time IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY currency, update_time ORDER BY tick_id DESC) = 1),
     days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS day FROM (SELECT date_trunc('day', update_time AT TIME ZONE 'UTC') AS d FROM rate_ticks)),
     held AS (SELECT currency, conversion_rate AS rate, update_time AT TIME ZONE 'UTC' AS since,
                     coalesce(lead(update_time AT TIME ZONE 'UTC') OVER (PARTITION BY currency ORDER BY update_time), TIMESTAMP '9999-01-01') AS until FROM kept),
     parts AS (SELECT *, epoch(least(until, day + INTERVAL 1 DAY)) - epoch(greatest(since, day)) AS seconds
               FROM held JOIN days ON since < day + INTERVAL 1 DAY AND until > day)
SELECT currency, day::DATE AS day, arg_min_null(rate, since) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate, arg_max_null(rate, since) AS close_rate,
       sum(rate::DOUBLE * seconds) / sum(seconds) FILTER (rate IS NOT NULL) AS avg_rate
FROM parts GROUP BY ALL"""

RELATED_SEARCH_WORDS_SQL = f"""
WITH held AS (SELECT DISTINCT word, user_id FROM ({PARSED_SEARCHES})), sizes AS (SELECT word, count(*) AS size FROM held GROUP BY word),
     pairs AS (SELECT a.word, b.word AS related_word, count(*) AS common_users FROM held a JOIN held b ON a.user_id = b.user_id AND a.word <> b.word GROUP BY ALL),
     alike AS (SELECT p.*, common_users / (a.size + b.size - common_users) AS similarity FROM pairs p JOIN sizes a USING (word) JOIN sizes b ON b.word = p.related_word)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, related_word) AS rank, related_word, common_users, similarity
FROM alike QUALIFY rank <= 5"""
