"""Column expressions that read engine, search term, keyword and revenue out of a hit.

Every function returns a `Column` built from built-in Spark functions, so the parsing runs
inside the JVM next to the scan, with no Python on the per-row path.

The rules are kept exact, quirks included, because they decide the published numbers:

* The engine is not a host name. It is the second dot-separated piece of the text that runs
  from the first ``//`` to the *last* ``/`` of the referrer, so ``http://www.seekly.example/``
  gives ``seekly``, ``http://uk.search.askwho.example/`` gives ``search`` and
  ``http://findr.example/search?q=a`` gives ``example/``.
* The search term is the leftmost ``q=``, ``p=`` or ``|=`` parameter after ``?``, ``&`` or
  ``|`` whose value is made only of Unicode letters, Unicode digits, ``_`` and ``+`` (``%20``
  counts as ``+``) and is followed by ``&``.
* Revenue is the sum of the fourth ``;`` field of each ``,``-separated product; quantity is
  not applied, an empty amount counts 0 and anything that is not a plain integer makes the
  whole order unreadable (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text from the first '//' to the last '/' of a URL (greedy); the engine label lives there.
ENGINE_SPAN_PATTERN = r"(?s)//.*/"

# One usable search parameter: separator, name, '=', value of letters/digits/'_'/'+', then '&'.
# A single character class keeps the Java regex iterative, so a 60,000-letter term is safe.
QUERY_TERM_PATTERN = r"[?&|][pq|]=[\p{L}\p{N}_+]*&"

# An amount that counts: optional spaces, optional sign, ASCII digits, optional spaces.
AMOUNT_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# The referrer host, case kept: after the first '//' up to the next '/', '?' or the end.
HOST_PATTERN = r"//([^/?]*)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engine_col(referrer: str | Column = "referrer") -> Column:
    """Engine label of a referrer URL, case kept; NULL when the URL has no such label."""
    span = F.regexp_extract(_col(referrer), ENGINE_SPAN_PATTERN, 0)
    return F.get(F.split(span, "[.]"), 1)


def referrer_host_col(referrer: str | Column = "referrer") -> Column:
    """Host text of a referrer URL, case kept; NULL when there is no '//'."""
    ref = _col(referrer)
    return F.when(ref.contains("//"), F.regexp_extract(ref, HOST_PATTERN, 1))


def query_term_col(referrer: str | Column = "referrer") -> Column:
    """The first usable q/p search parameter of a referrer, still '+'-encoded.

    ``%20`` is read as ``+`` first. NULL when nothing matches; an empty value gives ``''``.
    ``regexp_substr`` returns NULL on no match, which keeps "no term" and "empty term" apart.
    """
    normalised = F.replace(_col(referrer), F.lit("%20"), F.lit("+"))
    match = F.regexp_substr(normalised, F.lit(QUERY_TERM_PATTERN))
    # The match is '<sep><name>=<value>&': the value starts at character 4 and, holding no
    # '&' itself, runs up to the first '&' after it. The match is used once, so the regular
    # expression runs once per row.
    return F.substring_index(F.substr(match, F.lit(4)), "&", 1)


def decode_term_col(term: str | Column) -> Column:
    """Keyword of an encoded term: every '+' becomes a space, then spaces at both ends go."""
    return F.trim(F.replace(_col(term), F.lit("+"), F.lit(" ")))


def keyword_col(referrer: str | Column = "referrer") -> Column:
    """Decoded search keyword of a referrer, case kept; NULL when it has no usable term."""
    return decode_term_col(query_term_col(referrer))


def product_amounts_col(product_list: str | Column = "product_list") -> Column:
    """Array of each product's amount field as written; NULL entries where a product is short."""
    products = F.split(_col(product_list), ",")
    return F.transform(products, lambda p: F.get(F.split(p, ";"), 3))


def amount_value(amount: Column) -> Column:
    """Integer value of one amount field: '' is 0, a padded signed integer is its value."""
    return (
        F.when(amount == "", F.lit(0).cast("bigint"))
        .when(amount.rlike(AMOUNT_PATTERN), F.trim(amount).try_cast("bigint"))
    )


def revenue_col(product_list: str | Column = "product_list") -> Column:
    """Order revenue: the sum of the amounts, NULL when the list or any amount is unreadable.

    ``try_add`` turns a bigint overflow into NULL instead of failing the task.
    """
    return F.aggregate(
        product_amounts_col(product_list),
        F.lit(0).cast("bigint"),
        lambda total, a: F.try_add(total, amount_value(a)),
    )


def lower_key(c: str | Column) -> Column:
    """Lower-casing for the grouping keys, the same whatever the locale of the JVM.

    Plain text is lower-cased by the JVM's locale, where Turkish turns I into a dotless i. Text with the
    UNICODE collation follows the root locale.
    """
    return F.collate(F.lower(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")
