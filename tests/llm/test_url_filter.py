"""URL parts and rules on hand-made URLs; the classifier on hosts it never saw."""

from airshed.llm.url_filter import filter_urls, fit_url_classifier, labelled_urls

CASES = [  # url, host, path, rule, verdict
    ("https://A.Example.NET/en/1?x=/y", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("http://myexample.com/de/1", "myexample.com", "/de/1", None, None),
    ("http://example.com/de/1#a", "example.com", "/de/1", "example.com/de/", "block"),
    ("http://x.org/fr/?q", "x.org", "/fr/", "org/fr/", "allow"),
    ("http://x.net", "x.net", "", None, None),
    ("http://x.net?a=http://y.net/", "x.net", "", None, None),
    ("no scheme.net/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
    ("a\nb://É.org/fr/\n?", "É.org", "/fr/\n", "org/fr/", "allow"),
]


def test_parts_rules_and_classifier(spark):
    more = ["https://www.casino-royal.example.com/en/4", "https://free-bets-now.example.org/en/1",
            "https://thering.example.org/en/5", "https://weathermap.example.com/en/77"]
    rows = [(i, u) for i, u in enumerate([c[0] for c in CASES] + more)]
    pages = spark.createDataFrame([(i, u, "x", 1.0) for i, u in rows], "page_id long, url string, host string, label double")
    got = {r.page_id: r for r in filter_urls(pages, fit_url_classifier(labelled_urls(spark))).collect()}
    assert len(got) == len(rows)
    for i, (_, host, path, rule, verdict) in enumerate(CASES):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert [got[i + len(CASES)].verdict for i in range(4)] == ["block", "block", "allow", "allow"]


def test_paths_decide_on_the_same_host(spark):
    paths = {"online-casino/free-bets": "block", "en/poker-night": "block", "cheap-viagra.html": "block",
             "garden/recipes": "allow", "en/history-museum": "allow", "en/51": "allow", "": "allow"}
    urls = [(f"https://{host}/{path}", verdict) for host in ("www.library.example.org", "city-museum.example.com")
            for path, verdict in paths.items()]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, fit_url_classifier(labelled_urls(spark))).collect()}
    assert [(u, got[i]) for i, (u, _) in enumerate(urls)] == urls


ORDINARY = """github.com adobe.com wikipedia.org stackoverflow.com nytimes.com bbc.co.uk lemonde.fr spiegel.de elpais.com
python.org apache.org mozilla.org debian.org nature.com arxiv.org harvard.edu ox.ac.uk nasa.gov who.int europa.eu
amazon.com ikea.com booking.com lufthansa.com sncf-connect.com deutschebahn.com imdb.com spotify.com goodreads.com
allrecipes.com marmiton.org chefkoch.de weather.com meteofrance.com yr.no openstreetmap.org linkedin.com reddit.com
medium.com wordpress.org dropbox.com paypal.com ing.com hsbc.co.uk lego.com nintendo.com decathlon.fr zalando.de
essex.ac.uk sussex.gov.uk""".split()
UNWANTED = """www.thepiratebay.org onlyfans.com pornhub.com xvideos-sex.net royalcasino777.com bestpokerroom.net
bet365.com megaslots.io viagra-online.biz cheappills24.com cracked-keygen.net paydayloansnow.com replica-watches-shop.cn
hotsexcams.tv freeporntube.me winjackpot.info adultdating-xxx.com""".split()


def test_hosts_of_other_forms(spark):
    urls = [(f"https://{h}/", 0) for h in ORDINARY] + [(f"http://{h}/index.html?x=1", 1) for h in UNWANTED]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    judged = filter_urls(pages, fit_url_classifier(labelled_urls(spark)), rules=()).collect()
    blocked = {r.url for r in judged if r.verdict == "block"}
    assert len([u for u, bad in urls if not bad and u in blocked]) <= 2, blocked
    assert len([u for u, bad in urls if bad and u not in blocked]) <= 2, blocked
