import random
import re

from lodestar.llm.url_rules import SITE_RULES, GlobAutomaton, judge_urls


def test_automaton_equals_regular_expressions():
    rng = random.Random(9)
    patterns = ["".join(rng.choice(["a", "b", "/", ".", "*", "**"]) for _ in range(rng.randrange(0, 30))) for _ in range(60)]
    patterns = [re.sub(r"\*{3,}", "**", p) for p in patterns]
    texts = ["".join(rng.choice("ab/.") for _ in range(rng.randrange(0, 25))) for _ in range(400)]
    texts += [p.replace("*", "a") for p in patterns]
    found = GlobAutomaton(patterns).matches(texts)
    for column, pattern in enumerate(patterns):
        rule = "".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|\*|[^*]", pattern))
        assert [bool(re.fullmatch(rule, t)) for t in texts] == found[:, column].tolist(), pattern


def brute(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [h + p for _, h, p in SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def test_longest_rule_decides(spark):
    urls = [None, "", "no scheme", "http://", "http://com/", "http://com", "HTTPS://WWW.Example.COM/en/1?x=://", "http://x.net/es",
            "http://x.net/es/", "http://a.net/fr/?q#f", "http://example.com/en/", "http://badexample.com/en/", "http://x.org#/com/",
            "http://www.example.com/EN/", "http://x.org/a.com/", "http://casino-win.example.org/", "http://é.com/\n/en",
            "http://example.com/" + "a" * 20000, "http://m.www.example.com/en/x", "a://b.net/fr/://c.com/"] * 2
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = judge_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [brute(u) for u in urls]
    verdicts = {h + p: v for v, h, p in SITE_RULES}
    assert all(r.verdict == verdicts[r.rule] for r in rows if r.rule)
    assert rows[15].verdict == "block" and rows[0].verdict == "allow"
    assert judge_urls(pages.limit(0)).count() == 0
