import re

from riskledger.llm import queries
from riskledger.llm.url_cascade import Cascade

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def plain(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, a) for h, p, a in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts(spark, tmp_path, small_dir):
    urls = [None, "", "no scheme", "http://", "http://COM/", "http://example.com", "http://example.com/en/x?/fr/",
            "http://a.WWW.example.com/en/", "https://notexample.com/en/", "http://x.net/es/#a", "x://net/fr/y://net/es/",
            "http://É.net/fr/", "http://.net/es/", "http://a..com//", "http://net/e", "ftp://example.com:80/en/1", "http://x.net?/es/"]
    urls += [r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()]
    rows = [(i, u, "made up", "made up") for i, u in enumerate([*urls, urls[5]])]
    spark.createDataFrame(rows, "page_id long, url string, host string, rule string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: plain(u) for i, u, *_ in rows}


def test_membership_is_exact(spark):
    universe = spark.range(20_000).selectExpr("concat('key', id) key")
    listed = spark.range(0, 20_000, 13).selectExpr("concat('key', id) key")
    cascade = Cascade.of(listed.union(listed), universe)
    assert len(cascade.levels) > 1
    found = universe.filter(cascade.has(universe.key))
    assert sorted(r.key for r in found.collect()) == sorted(r.key for r in listed.collect())
    assert universe.filter(Cascade.of(listed.limit(0), universe).has(universe.key)).count() == 0
