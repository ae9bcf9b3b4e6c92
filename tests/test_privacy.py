"""Pseudonyms and withheld searches against the standard library. All hits are made up."""

from __future__ import annotations

import hashlib
import hmac

from hitflow.operators import privacy
from hitflow.operators.privacy import pseudonymous_hits

COLUMNS = (
    "hit_time_gmt long, ip string, user_agent string, geo_country string, event_list string, "
    "pagename string, product_list string, referrer string"
)


def hit(ip: str | None, agent: str | None, engine: str, word: str) -> tuple:
    return (7, ip, agent, "se", "2", "Home", None, f"http://www.{engine}.example/s?q={word}&x=/")


def pseudonym(ip: str, agent: str, secret: str) -> str:
    visitor = hashlib.sha256(f"{len(ip.encode())}:{ip}{agent}".encode()).digest()
    return hmac.new(secret.encode(), visitor, "sha256").hexdigest()


def test_pseudonyms_and_rare_searches(spark):
    rows = [hit(f"1.1.1.{k}", "a", "Seekly", "Lamp" if k < 3 else "rug") for k in range(5)]
    rows += [hit("1.1.1.0", "a", "findr", "lamp")] * 4  # one visitor, however often
    rows += [hit(None, "a", "findr", "lamp"), hit("1.1.1.9", None, "findr", "sofa")]
    rows += [hit("1.1.1.8", "a", "myshop", "lamp"), (8, "1.1", "1a", None, None, None, None, None)]
    rows.append((9, "1.11", "a", None, None, None, None, None))
    hits = spark.createDataFrame(rows, COLUMNS)
    for secret in ("first", "long" * 30):
        found = pseudonymous_hits(hits, secret, min_visitors=3).collect()
        expected = []
        for time, ip, agent, country, events, page, products, referrer in rows:
            who = None if ip is None or agent is None else pseudonym(ip, agent, secret)
            engine = "seekly" if referrer and "Seekly" in referrer else None
            searched = referrer and "myshop" not in referrer
            word = "lamp" if searched and "lamp" in referrer.lower() else None
            expected.append((time, who, country, events, page, products, engine, word))
        assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert pseudonym("1.1", "1a", "first") != pseudonym("1.11", "a", "first")


def test_no_hits(spark):
    assert pseudonymous_hits(spark.createDataFrame([], COLUMNS), "any").isEmpty()


def test_hits_stay_in_place_unless_many_searches_are_common(spark, monkeypatch):
    rows = [hit(f"1.1.1.{k % 9}", "a", "seekly", f"word{k % 3}") for k in range(90)]
    rows += [hit("1.1.1.1", "a", "findr", "sofa"), (8, "1.1", "1a", None, None, None, None, None)]
    hits = spark.createDataFrame(rows, COLUMNS)
    found = pseudonymous_hits(hits, "any", min_visitors=3)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(privacy, "COMMON_BROADCAST_BYTES", 0)
    shuffled = pseudonymous_hits(hits, "any", min_visitors=3)
    assert sorted(map(tuple, shuffled.collect()), key=repr) == sorted(map(tuple, found.collect()), key=repr)
