"""Builders of made-up landed search pages for tests (all content is invented)."""

import datetime
import json

SCHEMA = (
    "page_id bigint, crawl_id string, query_state string, page_number int, "
    "fetched_at timestamp, http_status int, body string"
)


def article(uid, **fields):
    doc = {"_id": f"arc://article/{uid}", "source": "The Morning Ledger", "pub_date": "2020-01-01T10:00:00+0000"}
    doc.update(fields)
    return doc


def body(docs, hits=None):
    return json.dumps({"status": "OK", "response": {"docs": docs, "meta": {"hits": hits or len(docs), "offset": 0}}})


def page(page_id, docs=None, state="OHIO", hour=0, status=200, raw=None, crawl="c0", number=0):
    ts = datetime.datetime(2025, 3, 4, hour)
    text = raw if raw is not None else body(docs or [])
    return (page_id, crawl, state, number, ts, status, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
