"""Revisits against a search through all earlier responses."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from geodensity.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "capture_id int, url string, captured_at timestamp, status int, headers map<string,string>"


def test_latest_earlier_response(spark):
    rng, start = random.Random(6), datetime(2024, 1, 1)
    rows = [
        (i, f"http://h.org/{rng.randrange(4)}", start + timedelta(hours=rng.randrange(200)), rng.choice([200, 304, 304, 404]), {"ETag": rng.choice("ab")})
        for i in range(300)
    ]
    rows += [(300, None, start, 304, None), (301, "http://h.org/0", None, 304, None), (302, None, start - timedelta(1), 200, None)]
    got = {r["capture_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    for i, url, at, status, headers in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if url and at and r[1] == url and r[3] == 200 and r[2] < at]
        best = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        assert got[i]["response_id"] == (best and best[0])
        assert got[i]["outcome"] == ("missing" if not best else "resolved" if best[4] == headers else "changed")


def test_headers_and_urls(spark):
    at = datetime(2024, 1, 1)
    rows = [
        (1, "HTTP://H.org:80#x", at, 200, {"Content-Length": "9", "etag": '"a"', "Date": "1"}),
        (2, "http://h.org/", at + timedelta(9), 304, {"content-length": "0", "ETag": 'W/"a"', "DATE": "2"}),
    ]
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got["outcome"], got["headers"]) == ("resolved", {"content-length": "9", "etag": 'W/"a"', "date": "2"})
    urls = spark.createDataFrame([("https://A.b:443/C?d=E#f",), ("rel/ative",), (None,)], "u string").select(canonical_url(F.col("u")))
    assert [r[0] for r in urls.collect()] == ["https://a.b/C?d=E", "rel/ative", None]
