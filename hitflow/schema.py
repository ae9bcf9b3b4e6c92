"""Column names and defaults shared by the jobs."""

from __future__ import annotations

# The twelve columns of a delivered hit file, in their standard order.
HIT_COLUMNS = (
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

# Columns the landing step adds to every hit: the file that delivered it and when it landed.
LANDING_COLUMNS = ("feed_file", "received_at")

# The page label of a completed order, and the engine label of the shop's own site.
ORDER_PAGE = "Order Complete"
OWN_SITE = "myshop"

# Outcomes of a completed order, in the order the rules are tried.
BAD_REFERRER = "bad_referrer"
OWN_SITE_ORDER = "own_site"
NO_KEYWORD = "no_keyword"
BAD_PRODUCT_LIST = "bad_product_list"
ATTRIBUTED = "attributed"

# Published report: header names and file name.
REPORT_HEADER = ("Search Engine Domain", "Search Keyword", "Revenue")
REPORT_NAME = "SearchKeywordPerformance.tab"
REPORT_DECIMAL = "decimal(10,0)"

# Suffix of a landing file that re-delivers hits already sent once.
REDO_SUFFIX = "_redo.tsv"
