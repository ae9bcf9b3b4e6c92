"""Reference SQL for DuckDB that states, apart from Spark, what the jobs return.

Each constant is one statement over the views ``web_hits``, ``feed_lines``, ``feed_objects`` and
``landed_hits`` (the landed tables under their own names) and returns the columns of the job
it is named after. Tests run the Spark job and the statement on the same small tables and
compare the rows. The approximate jobs (distinct keywords, revenue quantiles) have no entry:
their results are estimates, checked against exact values with a tolerance instead.

DuckDB differs from Spark in a few ways that the fragments below account for: lists index
from 1, string literals do not read backslash escapes (tab and CR come from ``chr``), sums of
BIGINT are HUGEINT (cast back), and its ``lower`` maps 'İ' and a word-final 'Σ' with the
simple rather than the full Unicode mapping.
"""

from __future__ import annotations

TAB = "chr(9)"
CR = "chr(13)"

# The twelve hit columns of a delivered file, in standard order.
_HIT_COLUMNS = (
    "hit_time_gmt",
    "date_time",
    "user_agent",
    "ip",
    "event_list",
    "geo_city",
    "geo_region",
    "geo_country",
    "pagename",
    "page_url",
    "product_list",
    "referrer",
)
_STANDARD_HEADER = "[" + ", ".join(f"'{c}'" for c in _HIT_COLUMNS) + "]"


def _engine(r: str) -> str:
    return f"string_split(regexp_extract({r}, '//.*/', 0), '.')[2]"


def _term(r: str) -> str:
    return (
        f"regexp_extract_all(replace({r}, '%20', '+'), "
        r"'[?&|][pq|]=([\p{L}\p{N}_+]*)&', 1)[1]"
    )


def _keyword(r: str) -> str:
    return f"trim(replace({_term(r)}, '+', ' '), ' ')"


def _amount(a: str) -> str:
    return (
        f"CASE WHEN {a} = '' THEN 0::BIGINT "
        f"WHEN regexp_full_match({a}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({a}, ' ') AS BIGINT) END"
    )


def _revenue(pl: str) -> str:
    amount = _amount("string_split(p, ';')[4]")
    return (
        f"list_reduce(list_transform(string_split({pl}, ','), lambda p: {amount}), "
        "lambda t, a: t + a)"
    )


def _lower(x: str) -> str:
    # Full mapping of capital I with dot above, and the final form of sigma.
    dotted = f"replace({x}, 'İ', 'i' || chr(775))"
    final_sigma = rf"regexp_replace({dotted}, '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return f"lower({final_sigma})"


def _utc_day(epoch: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({epoch} / 86400) AS INTEGER))"


# Completed orders with their fields and outcome; attributed ones with lower-cased keys.
_ORDERS_CTE = f"""
orders AS (
    SELECT *,
           {_engine('referrer')} AS engine,
           {_keyword('referrer')} AS keyword,
           {_revenue('product_list')} AS revenue
    FROM web_hits
    WHERE pagename = 'Order Complete'
),
classified AS (
    SELECT *,
           CASE WHEN engine IS NULL THEN 'bad_referrer'
                WHEN engine = 'myshop' THEN 'own_site'
                WHEN keyword IS NULL THEN 'no_keyword'
                WHEN revenue IS NULL THEN 'bad_product_list'
                ELSE 'attributed' END AS outcome
    FROM orders
),
attributed AS (
    SELECT *, {_lower('engine')} AS search_engine_domain, {_lower('keyword')} AS search_keyword
    FROM classified
    WHERE outcome = 'attributed'
),
totals AS (
    SELECT search_engine_domain, search_keyword, CAST(sum(revenue) AS BIGINT) AS revenue
    FROM attributed
    GROUP BY search_engine_domain, search_keyword
)"""

_REPORT_CTE = f"""{_ORDERS_CTE},
report AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, search_engine_domain, search_keyword)
                AS INTEGER) AS position,
           search_engine_domain, search_keyword,
           CASE WHEN abs(revenue) < 10000000000 THEN CAST(revenue AS DECIMAL(10, 0)) END AS revenue
    FROM totals
)"""


def _unquote(f: str) -> str:
    return (
        f"CASE WHEN {f} = '' THEN NULL "
        f"""WHEN starts_with({f}, '"') THEN replace(regexp_extract({f}, '(?s)^"(.*?)"?$', 1), '""', '"') """
        f"ELSE {f} END"
    )


def _by_name(c: str) -> str:
    return _unquote(f"fields[list_position(header, '{c}')]")


def _fields(line: str) -> str:
    return f"string_split(regexp_replace({line}, '\\r$', ''), {TAB})"


# Data lines of every delivered file, bound to the header of their file.
_BOUND_CTE = f"""
headers AS (
    SELECT feed_file, {_fields('line')} AS header FROM feed_lines WHERE line_no = 1
),
bound AS (
    SELECT l.feed_file, l.line_no, l.line, {_fields('l.line')} AS fields, h.header
    FROM feed_lines l JOIN headers h ON l.feed_file = h.feed_file
    WHERE l.line_no > 1
),
scanned AS (
    SELECT feed_file, line_no, line, fields, header,
           {', '.join(f'{_by_name(c)} AS {c}' for c in _HIT_COLUMNS)}
    FROM bound
),
checked AS (
    SELECT *,
           CASE WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN hit_time_gmt IS NULL OR NOT regexp_full_match(hit_time_gmt, '[+-]?[0-9]+')
                     OR try_cast(hit_time_gmt AS BIGINT) IS NULL THEN 'bad_hit_time' END AS reason
    FROM scanned
    WHERE ends_with(feed_file, '.tsv')
)"""

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_US = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}'"


def _parse_date_time(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, {_ISO}) AND CAST(right({t}, 2) AS INTEGER) < 60 "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, {_US}) THEN try_strptime({t}, '%m/%d/%Y %H:%M') END"
    )


_TYPED_HIT_COLUMNS = ", ".join(
    "CAST(hit_time_gmt AS BIGINT) AS hit_time_gmt"
    if c == "hit_time_gmt"
    else f"{_parse_date_time('date_time')} AS date_time"
    if c == "date_time"
    else c
    for c in _HIT_COLUMNS
)


def _report_line(engine: str, keyword: str, revenue: str) -> str:
    def text(x: str) -> str:
        return f"""CASE WHEN {x} IS NULL THEN '' WHEN {x} = '' THEN '""' ELSE {x} END"""

    return (
        f"{text(engine)} || {TAB} || {text(keyword)} || {TAB} || "
        f"coalesce(CAST(CAST({revenue} AS BIGINT) AS VARCHAR), '')"
    )


_REPORT_HEADER_LINE = f"'Search Engine Domain' || {TAB} || 'Search Keyword' || {TAB} || 'Revenue'"


# Extraction -----------------------------------------------------------------------------------

REFERRER_ENGINE_SQL = f"SELECT referrer, {_engine('referrer')} AS engine FROM web_hits"

REFERRER_QUERY_TERM_SQL = f"SELECT referrer, {_term('referrer')} AS term FROM web_hits"

KEYWORD_DECODE_SQL = f"SELECT referrer, {_keyword('referrer')} AS keyword FROM web_hits"

PRODUCT_AMOUNTS_SQL = """
SELECT product_list,
       CAST(generate_subscripts(string_split(product_list, ','), 1) - 1 AS INTEGER) AS pos,
       unnest(list_transform(string_split(product_list, ','),
                             lambda p: string_split(p, ';')[4])) AS amount
FROM web_hits
WHERE product_list IS NOT NULL
"""

ORDER_REVENUE_SQL = f"SELECT product_list, {_revenue('product_list')} AS revenue FROM web_hits"

# Attribution ----------------------------------------------------------------------------------

COMPLETED_ORDERS_SQL = "SELECT * FROM web_hits WHERE pagename = 'Order Complete'"

EXTERNAL_ORDERS_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT referrer, product_list, engine FROM orders WHERE engine <> 'myshop'
"""

ATTRIBUTED_ORDERS_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_engine_domain, search_keyword, revenue FROM attributed
"""

LOWERCASE_KEYS_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT engine AS engine_raw, keyword AS keyword_raw,
       search_engine_domain AS engine, search_keyword AS keyword
FROM attributed
"""

MALFORMED_ORDERS_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT hit_time_gmt, feed_file, received_at, referrer, product_list, outcome AS reason
FROM classified
WHERE outcome IN ('bad_referrer', 'no_keyword', 'bad_product_list')
"""

# Totals ---------------------------------------------------------------------------------------

REVENUE_BY_ENGINE_KEYWORD_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT * FROM totals
"""

REVENUE_BY_ENGINE_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_engine_domain, count(*) AS orders, CAST(sum(revenue) AS BIGINT) AS revenue
FROM attributed
GROUP BY search_engine_domain
"""

REVENUE_BY_KEYWORD_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_keyword, count(DISTINCT search_engine_domain) AS engines, count(*) AS orders,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM attributed
GROUP BY search_keyword
"""

KEYWORD_REVENUE_BY_DAY_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT {_utc_day('hit_time_gmt')} AS day, search_engine_domain, search_keyword,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM attributed
GROUP BY ALL
"""

SEARCH_PRODUCT_REVENUE_SQL = f"""
WITH {_ORDERS_CTE.strip()},
items AS (
    SELECT search_engine_domain, search_keyword,
           string_split(unnest(string_split(product_list, ',')), ';') AS fields
    FROM attributed
)
SELECT search_engine_domain, search_keyword, fields[2] AS product, count(*) AS items,
       CAST(sum({_amount('fields[4]')}) AS BIGINT) AS revenue
FROM items
GROUP BY ALL
"""

# Hits with the search they come from (NULL unless an engine other than the shop and a keyword).
_SEARCHES_CTE = f"""
hits AS (
    SELECT ip, user_agent, hit_time_gmt, event_list, pagename,
           CASE WHEN pagename = 'Order Complete' THEN {_revenue('product_list')} END AS revenue,
           CASE WHEN {_engine('referrer')} <> 'myshop' AND {_keyword('referrer')} IS NOT NULL
                THEN {{'engine': {_lower(_engine('referrer'))}, 'keyword': {_lower(_keyword('referrer'))}}}
           END AS search
    FROM web_hits
)"""

LAST_SEARCH_REVENUE_SQL = f"""
WITH {_SEARCHES_CTE.strip()},
seconds AS (
    SELECT ip, user_agent, hit_time_gmt, min(search) AS latest
    FROM hits
    WHERE search IS NOT NULL AND ip IS NOT NULL AND user_agent IS NOT NULL
    GROUP BY ALL
),
credited AS (
    SELECT coalesce(h.search, s.latest) AS search, h.revenue,
           CASE WHEN h.search IS NOT NULL THEN h.revenue END AS direct
    FROM (SELECT * FROM hits WHERE revenue IS NOT NULL) h
    ASOF LEFT JOIN seconds s
    ON h.ip = s.ip AND h.user_agent = s.user_agent AND h.hit_time_gmt >= s.hit_time_gmt
)
SELECT search.engine AS search_engine_domain, search.keyword AS search_keyword, count(*) AS orders,
       CAST(sum(revenue) AS BIGINT) AS revenue, CAST(coalesce(sum(direct), 0) AS BIGINT) AS direct_revenue
FROM credited
WHERE search IS NOT NULL
GROUP BY ALL
"""

SEARCH_VISIT_FUNNEL_SQL = f"""
WITH {_SEARCHES_CTE.strip()},
timed AS (
    SELECT *, hit_time_gmt - lag(hit_time_gmt) OVER (PARTITION BY ip, user_agent ORDER BY hit_time_gmt)
              AS pause
    FROM hits
    WHERE ip IS NOT NULL AND user_agent IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN pause IS NULL OR pause > 1800 THEN 1 ELSE 0 END) OVER (
        PARTITION BY ip, user_agent ORDER BY hit_time_gmt RANGE UNBOUNDED PRECEDING) AS visit
    FROM timed
),
visits AS (
    SELECT ip, user_agent, visit,
           (SELECT min(search) FROM numbered f WHERE f.ip = n.ip AND f.user_agent = n.user_agent
            AND f.visit = n.visit AND f.hit_time_gmt = min(n.hit_time_gmt)) AS search,
           bool_or(list_contains(string_split(event_list, ','), '2')) AS product,
           bool_or(list_contains(string_split(event_list, ','), '12')) AS cart,
           bool_or(list_contains(string_split(event_list, ','), '11')) AS checkout,
           bool_or(pagename = 'Order Complete') AS ordered
    FROM numbered n
    GROUP BY ip, user_agent, visit
)
SELECT search.engine AS search_engine_domain, search.keyword AS search_keyword, count(*) AS visits,
       count(*) FILTER (WHERE product) AS product_visits, count(*) FILTER (WHERE cart) AS cart_visits,
       count(*) FILTER (WHERE checkout) AS checkout_visits, count(*) FILTER (WHERE ordered) AS order_visits
FROM visits
WHERE search IS NOT NULL
GROUP BY ALL
"""

RETURNING_BUYERS_BY_SEARCH_SQL = f"""
WITH {_SEARCHES_CTE.strip()},
timed AS (
    SELECT * FROM hits
    WHERE ip IS NOT NULL AND user_agent IS NOT NULL AND hit_time_gmt BETWEEN -62135596800 AND 253402300799
),
seconds AS (
    SELECT ip, user_agent, hit_time_gmt, min(search) AS latest
    FROM timed
    WHERE search IS NOT NULL
    GROUP BY ALL
),
credited AS (
    SELECT o.ip, o.user_agent, o.hit_time_gmt, o.revenue, coalesce(o.search, s.latest).engine AS engine
    FROM (SELECT * FROM timed WHERE revenue IS NOT NULL) o
    ASOF LEFT JOIN seconds s
    ON o.ip = s.ip AND o.user_agent = s.user_agent AND o.hit_time_gmt >= s.hit_time_gmt
),
buyers AS (
    SELECT ip, user_agent, hit_time_gmt AS first, min(engine) AS engine
    FROM credited
    GROUP BY ip, user_agent, hit_time_gmt
    QUALIFY row_number() OVER (PARTITION BY ip, user_agent ORDER BY hit_time_gmt) = 1
)
SELECT CAST(date_trunc('week', {_utc_day('first')}) AS DATE) AS first_week,
       b.engine AS search_engine_domain, (hit_time_gmt - first) // 604800 AS week,
       count(DISTINCT (ip, user_agent)) AS buyers, CAST(sum(revenue) AS BIGINT) AS revenue
FROM credited c JOIN buyers b USING (ip, user_agent)
WHERE b.engine IS NOT NULL
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH orders AS (
    SELECT list_distinct(list_transform(string_split(product_list, ','), lambda p: string_split(p, ';')[2]))
           AS products
    FROM web_hits
    WHERE pagename = 'Order Complete' AND {_revenue('product_list')} IS NOT NULL
),
sold AS (SELECT product, count(*) AS orders FROM (SELECT unnest(products) AS product FROM orders) GROUP BY ALL),
pairs AS (
    SELECT product_a, product_b, count(*) AS orders
    FROM (SELECT product_a, unnest(products) AS product_b
          FROM (SELECT products, unnest(products) AS product_a FROM orders))
    WHERE product_a < product_b
    GROUP BY ALL
)
SELECT product_a, product_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       p.orders * (SELECT count(*) FROM orders)::DOUBLE / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p JOIN sold a ON a.product = product_a JOIN sold b ON b.product = product_b
"""

LATE_REPORT_REVISIONS_SQL = f"""
WITH {_ORDERS_CTE.strip()},
timed AS (
    SELECT *, {_utc_day('hit_time_gmt')} AS day,
           epoch(received_at) < (floor(hit_time_gmt / 86400) + 1) * 86400 AS in_time
    FROM attributed
),
reports AS (
    SELECT day, search_engine_domain, search_keyword,
           CAST(sum(revenue) FILTER (WHERE in_time) AS BIGINT) AS published_revenue,
           CAST(sum(revenue) AS BIGINT) AS revised_revenue,
           count(*) FILTER (WHERE NOT in_time) AS late_orders
    FROM timed
    GROUP BY ALL
)
SELECT * FROM reports WHERE published_revenue IS DISTINCT FROM revised_revenue
"""

KEYWORD_ORDERS_AND_REVENUE_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_engine_domain, search_keyword, count(*) AS orders,
       count(*) FILTER (WHERE revenue = 0) AS zero_revenue_orders,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM attributed
GROUP BY ALL
"""

MALFORMED_REASON_COUNTS_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT outcome AS reason, count(*) AS orders
FROM classified
WHERE outcome IN ('bad_referrer', 'no_keyword', 'bad_product_list')
GROUP BY outcome
"""

TOP_KEYWORDS_PER_ENGINE_SQL = f"""
WITH {_ORDERS_CTE.strip()},
ranked AS (
    SELECT search_engine_domain,
           CAST(row_number() OVER (PARTITION BY search_engine_domain
                                   ORDER BY revenue DESC, search_keyword) AS INTEGER) AS rank,
           search_keyword, revenue
    FROM totals
)
SELECT * FROM ranked WHERE rank <= 10
"""

KEYWORD_REVENUE_SHARE_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_engine_domain, search_keyword, revenue,
       CASE WHEN sum(revenue) OVER () <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM totals
"""

REVENUE_ROLLUP_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT CASE grouping(search_engine_domain, search_keyword)
            WHEN 0 THEN 'keyword' WHEN 1 THEN 'engine' ELSE 'all' END AS level,
       search_engine_domain, search_keyword, count(*) AS orders,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM attributed
GROUP BY ROLLUP (search_engine_domain, search_keyword)
"""

KEYWORD_CASE_VARIANTS_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_engine_domain, search_keyword, keyword AS keyword_raw, count(*) AS orders,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM attributed
GROUP BY ALL
"""

ENGINE_LABEL_HOSTS_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT engine,
       CASE WHEN contains(referrer, '//') THEN regexp_extract(referrer, '//([^/?]*)', 1) END AS host,
       count(*) AS orders, count(*) FILTER (WHERE outcome = 'attributed') AS attributed
FROM classified
WHERE engine IS NOT NULL
GROUP BY ALL
"""

ATTRIBUTION_FUNNEL_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT (SELECT count(*) FROM web_hits) AS hits,
       count(*) AS orders,
       count(*) FILTER (WHERE outcome = 'bad_referrer') AS bad_referrer,
       count(*) FILTER (WHERE outcome = 'own_site') AS own_site_orders,
       count(*) FILTER (WHERE outcome = 'no_keyword') AS no_keyword,
       count(*) FILTER (WHERE outcome = 'bad_product_list') AS bad_product_list,
       count(*) FILTER (WHERE outcome = 'attributed') AS attributed,
       CAST(coalesce(sum(revenue) FILTER (WHERE outcome = 'attributed'), 0) AS BIGINT) AS revenue,
       (SELECT count(*) FROM totals) AS report_rows
FROM classified
"""

ORDER_OUTCOMES_BY_ENGINE_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT {_lower('engine')} AS engine, outcome, count(*) AS orders,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM classified
GROUP BY ALL
"""

KEYWORD_REVENUE_BY_ARRIVAL_DAY_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day,
       search_engine_domain, search_keyword, count(*) AS orders,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM attributed
GROUP BY ALL
"""

# Report ---------------------------------------------------------------------------------------

SORT_BY_REVENUE_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, search_engine_domain, search_keyword)
            AS INTEGER) AS position,
       search_engine_domain, search_keyword, revenue
FROM totals
"""

REVENUE_DECIMAL_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_engine_domain, search_keyword, revenue AS total,
       CASE WHEN abs(revenue) < 10000000000 THEN CAST(revenue AS DECIMAL(10, 0)) END AS revenue
FROM totals
"""

REPORT_COLUMNS_SQL = f"""
WITH {_REPORT_CTE.strip()}
SELECT * FROM report
"""

TOP_REPORT_ROWS_SQL = f"""
WITH {_REPORT_CTE.strip()}
SELECT * FROM report WHERE position <= 20
"""

WRITE_REPORT_TSV_SQL = f"""
WITH {_REPORT_CTE.strip()}
SELECT {_report_line('search_engine_domain', 'search_keyword', 'revenue')} AS line FROM report
"""

# The file name carries the run date, today in UTC.
PUBLISH_DATED_REPORT_SQL = f"""
WITH {_REPORT_CTE.strip()},
lines AS (
    SELECT 1 AS line_no, {_REPORT_HEADER_LINE} AS line
    UNION ALL
    SELECT position + 1, {_report_line('search_engine_domain', 'search_keyword', 'revenue')}
    FROM report
)
SELECT strftime(CAST(timezone('UTC', now()) AS DATE), '%Y-%m-%d') || '_SearchKeywordPerformance.tab'
           AS file_name,
       CAST(line_no AS INTEGER) AS line_no, line
FROM lines
"""

READ_PUBLISHED_REPORT_SQL = REPORT_COLUMNS_SQL

# Hit-log quality ------------------------------------------------------------------------------

DUPLICATE_ORDER_HITS_SQL = f"""
SELECT hit_time_gmt, feed_file, received_at, referrer, product_list, count(*) AS copies
FROM web_hits
WHERE pagename = 'Order Complete'
GROUP BY {', '.join(_HIT_COLUMNS)}, feed_file, received_at
HAVING count(*) >= 2
"""

LANDING_FILE_STATS_SQL = """
SELECT feed_file, count(*) AS rows,
       count(*) FILTER (WHERE pagename = 'Order Complete') AS orders,
       min(hit_time_gmt) AS min_hit_time, max(hit_time_gmt) AS max_hit_time,
       min(received_at) AS first_received, max(received_at) AS last_received,
       ends_with(feed_file, '_redo.tsv') AS redo
FROM web_hits
GROUP BY feed_file
"""

REDELIVERED_HITS_SQL = f"""
SELECT r.hit_time_gmt, r.feed_file, r.received_at, r.pagename,
       EXISTS (
           SELECT 1 FROM web_hits o
           WHERE NOT ends_with(o.feed_file, '_redo.tsv')
             AND {' AND '.join(f'o.{c} IS NOT DISTINCT FROM r.{c}' for c in _HIT_COLUMNS)}
       ) AS original_found
FROM web_hits r
WHERE ends_with(r.feed_file, '_redo.tsv')
"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH lags AS (
    SELECT {_utc_day('hit_time_gmt')} AS day,
           CAST(floor(epoch(received_at)) AS BIGINT) - hit_time_gmt AS lag
    FROM web_hits
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE lag > 3600) AS late_1h,
       count(*) FILTER (WHERE lag > 86400) AS late_1d, max(lag) AS max_lag
FROM lags
GROUP BY day
"""

PARSE_DATE_TIME_SQL = f"""
WITH parsed AS (
    SELECT hit_time_gmt, date_time, {_parse_date_time('date_time')} AS parsed FROM web_hits
)
SELECT hit_time_gmt, date_time, parsed,
       CASE WHEN parsed IS NOT NULL THEN
            CASE WHEN regexp_full_match(date_time, {_ISO})
                 THEN CAST(epoch(parsed) AS BIGINT) = hit_time_gmt
                 ELSE CAST(epoch(parsed) AS BIGINT) = hit_time_gmt - (hit_time_gmt % 60 + 60) % 60
            END END AS agrees
FROM parsed
"""

# Feed files -----------------------------------------------------------------------------------

SCAN_INPUT_LOCATION_SQL = """
SELECT object_key, size_bytes FROM feed_objects WHERE ends_with(object_key, '.tsv')
"""

SCAN_HITS_TSV_SQL = f"""
WITH {_BOUND_CTE.strip()}
SELECT feed_file, CAST(line_no AS INTEGER) AS line_no, {', '.join(_HIT_COLUMNS)}
FROM scanned
"""

FEED_BAD_LINES_SQL = f"""
WITH {_BOUND_CTE.strip()}
SELECT feed_file, CAST(line_no AS INTEGER) AS line_no, line, reason
FROM checked
WHERE reason IS NOT NULL
"""

HITS_INGEST_SQL = f"""
WITH {_BOUND_CTE.strip()}
SELECT feed_file, CAST(line_no AS INTEGER) AS line_no, {_TYPED_HIT_COLUMNS}
FROM checked
WHERE reason IS NULL
"""

FEED_FILE_RECONCILIATION_SQL = f"""
WITH {_BOUND_CTE.strip().replace("WHERE ends_with(feed_file, '.tsv')", "")},
landed AS (SELECT feed_file, line_no, count(*) AS times FROM landed_hits GROUP BY ALL),
lines AS (
    SELECT feed_file, line_no, true AS data, reason IS NOT NULL AS bad FROM checked
    UNION ALL SELECT feed_file, line_no, false, false FROM feed_lines WHERE line_no = 1
),
met AS (
    SELECT feed_file, line_no, coalesce(data, false) AS data, coalesce(bad, false) AS bad,
           coalesce(data AND NOT bad, false) AS good, coalesce(times, 0) AS times
    FROM lines FULL JOIN landed USING (feed_file, line_no)
)
SELECT feed_file, count(*) FILTER (WHERE data) AS data_lines, count(*) FILTER (WHERE bad) AS bad_lines,
       CAST(sum(times) AS BIGINT) AS landed_rows,
       count(*) FILTER (WHERE good AND times = 0) AS lost_lines,
       CAST(coalesce(sum(times - 1) FILTER (WHERE good AND times > 0), 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(times) FILTER (WHERE NOT good), 0) AS BIGINT) AS stray_rows
FROM met
GROUP BY feed_file
"""

FEED_FILE_SUMMARY_SQL = f"""
WITH per_file AS (
    SELECT feed_file,
           bool_and(ends_with(line, {CR})) AS crlf,
           count(*) FILTER (WHERE line_no > 1) AS data_lines
    FROM feed_lines
    GROUP BY feed_file
),
{_BOUND_CTE.strip()}
SELECT p.feed_file, ends_with(p.feed_file, '.tsv') AS selected,
       CAST(len(h.header) AS INTEGER) AS header_columns,
       list_filter({_STANDARD_HEADER}, lambda c: NOT list_contains(h.header, c)) AS missing_columns,
       h.header = {_STANDARD_HEADER} AS standard_order,
       p.crlf, p.data_lines,
       (SELECT count(*) FROM bound b
        WHERE b.feed_file = p.feed_file AND len(b.fields) <> len(b.header)) AS bad_lines
FROM per_file p LEFT JOIN headers h ON p.feed_file = h.feed_file
"""


def _attributed_from_feed() -> str:
    orders = (
        _ORDERS_CTE.replace("FROM web_hits", "FROM scanned WHERE ends_with(feed_file, '.tsv') AND")
        .replace("AND\n    WHERE", "AND")
    )
    return f"{_BOUND_CTE.strip()},{orders}"


UNION_INPUTS_SQL = f"""
WITH {_attributed_from_feed()}
SELECT feed_file, search_engine_domain, search_keyword, revenue FROM attributed
"""

SEARCH_KEYWORD_PERFORMANCE_SQL = f"""
WITH {_attributed_from_feed()},
report AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, search_engine_domain, search_keyword)
                AS INTEGER) AS position,
           search_engine_domain, search_keyword,
           CASE WHEN abs(revenue) < 10000000000 THEN CAST(revenue AS DECIMAL(10, 0)) END AS revenue
    FROM totals
)
SELECT * FROM report
"""

# Standing totals: the same totals as the batch job; last_batch is the latest UTC
# arrival date among each key's attributed orders.
KEYWORD_REVENUE_UPSERT_SQL = f"""
WITH {_ORDERS_CTE.strip()}
SELECT search_engine_domain, search_keyword, CAST(sum(revenue) AS BIGINT) AS revenue,
       max(CAST(timezone('UTC', received_at) AS DATE)) AS last_batch
FROM attributed
GROUP BY ALL
"""

SQL_OVER_ATTRIBUTED_SQL = REVENUE_BY_ENGINE_KEYWORD_SQL
