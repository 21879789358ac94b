import random
import re

from reviewlens.llm import url_filter

RULES = [("allow", "com", "/"), ("block", "ads.com", "/en/"), ("allow", "www.ads.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/")]


def plain_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_plain_rules(spark):
    rng = random.Random(2)
    hosts = ["ads.com", "www.ads.com", "a.www.ads.com", "bads.com", "WWW.Ads.com", "x.net", "net", "com", "site.org", "", "ünï.net", "a..net"]
    paths = ["", "/", "/en", "/en/", "/en/a/b", "/es/x", "/EN/", "?q=/en/", "#/es/", "/es/?a://b.com/"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{host}{path}" for host in hosts for path in paths]
    urls += [None, "", "ads.com/en/", "http:/ads.com/", "://", "x\n://ads.com/en/\n"] + [f"http://h{i}.example{i % 40}.com/en/{i}" for i in range(2000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {row["page_id"]: tuple(row)[1:] for row in url_filter.judge_urls(pages, RULES).collect()}
    assert rows == {i: plain_verdict(url) for i, url in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_cascade_is_exact_for_every_key(spark):
    universe = spark.range(20_000).selectExpr("concat('key', id) key")
    listed = universe.where("hash(key) % 7 = 0")
    filters = url_filter.build_cascade(listed, universe)
    assert len(filters) > 2
    wrong = universe.withColumn("found", url_filter.is_listed(universe["key"], filters)).where("found != (hash(key) % 7 = 0)")
    assert wrong.count() == 0


def test_a_large_filter_is_one_constant(spark):
    universe = spark.range(300_000).selectExpr("concat('key', id) key")
    listed = universe.where("hash(key) % 3 = 0")
    filters = url_filter.build_cascade(listed, universe)
    assert max(len(level.words) for level in filters) > 2_000
    judged = universe.withColumn("found", url_filter.is_listed(universe["key"], filters))
    # The words were parsed while planning, not once per row.
    assert "split(" not in judged._jdf.queryExecution().optimizedPlan().toString()
    assert judged.where("found != (hash(key) % 3 = 0)").count() == 0
