"""A copy of the hit log for readers who may not learn who searched for what."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitflow.operators.totals import KEYS
from hitflow.operators.visits import search_fields, visitor_col
from hitflow.schema import OWN_SITE
from hitflow.session import scratch_path

# Common engines or keywords go to every task up to this size, and are joined by shuffle beyond.
COMMON_BROADCAST_BYTES = 64 << 20
KEPT = ("geo_country", "event_list", "pagename", "product_list")


def keyed_digest(message: Column, secret: str) -> Column:
    """HMAC-SHA256 of a binary column in lowercase hex; NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def _withhold_rare(hits: DataFrame, name: str, common: DataFrame) -> DataFrame:
    """``hits`` with NULL for each value of column ``name`` that ``common`` lacks.

    common: a saved table of ``name``, ``value`` and the value's ``bytes``. If its values fit the bound, they
    go to the hits. Otherwise hits with a value are shuffled to them, and the others stay where they are.
    """
    kept = common.where(F.col("name") == name)
    size = kept.select(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    kept = kept.select(F.col("value").alias("kept"))

    def known(rows: DataFrame, values: DataFrame) -> DataFrame:
        joined = rows.join(values, F.col(name) == F.col("kept"), "left")
        return joined.withColumn(name, F.col("kept")).drop("kept")

    if size <= COMMON_BROADCAST_BYTES:
        return known(hits, F.broadcast(kept))
    return known(hits.where(F.col(name).isNotNull()), kept).unionByName(hits.where(F.col(name).isNull()))


def pseudonymous_hits(
    hits: DataFrame, secret: str, min_visitors: int = 5, own_site: str = OWN_SITE
) -> DataFrame:
    """Every hit with a pseudonym for its visitor, and with its search if enough visitors share it.

    secret: the same secret gives the same pseudonyms in every run. Only who knows it can tell whether a
    pseudonym stands for some ip and user_agent. Spark's event logs and printed plans hold a form
    of it, so keep those from the readers too.
    min_visitors: an engine or a keyword that fewer different visitors came from is NULL.
    """
    found = hits.select(
        "hit_time_gmt", keyed_digest(visitor_col(), secret).alias("visitor"), *KEPT, search_fields(own_site)
    )
    values = F.array(*(F.struct(F.lit(key).alias("name"), F.col(key).alias("value")) for key in KEYS))
    common = (
        found.where(F.col(KEYS[0]).isNotNull() & F.col("visitor").isNotNull())
        .select(F.unhex("visitor").alias("visitor"), F.inline(values))
        .distinct()
        .groupBy("name", "value")
        .agg(F.count("*").alias("visitors"))
        .where(F.col("visitors") >= min_visitors)
        .select("name", "value", (F.octet_length("value") + 32).alias("bytes"))
    )
    # Saved, so that it is counted once, and measured before the hits are joined to it.
    path = scratch_path(hits.sparkSession, "common_searches")
    common.write.parquet(path)
    common = hits.sparkSession.read.schema(common.schema).parquet(path)
    for key in KEYS:
        found = _withhold_rare(found, key, common)
    return found.select("hit_time_gmt", "visitor", *KEPT, *KEYS)
