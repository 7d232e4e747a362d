"""URL rules, secret spans and exact duplicates against brute-force versions, on rows made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from matchlab.llm import secret_scan, stream_dedup, url_filter
from matchlab.session import scratch_path

URLS = [None, "", "no scheme/at all", "http://net", "http://NET/", "http://a.b.Example.NET/en/x?q=/de/", "http://xexample.net/en/",
        "https://example.com/de/1", "https://example.com/de", "http://org/fr/", "http://org?/fr/", "x://a://b/c", "http://example.org/fr/é#",
        "http:///path", "http://ads.example.net/en" + "/long" * 3000]


def test_url_parts_and_rules_match_a_plain_parser(spark):
    rows = [(i, u) for i, u in enumerate(URLS)]
    got = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), url_filter.PAGE_RULES).collect()}
    for i, url in rows:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [(r, v) for r, v in url_filter.PAGE_RULES
                if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
        rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, None))
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")


def test_model_tells_unseen_urls_apart(spark):
    # Made-up addresses: the rules label .net hosts; the words in them repeat on hosts that no rule covers.
    names = [("casino", "net"), ("win", "net"), ("library", "org"), ("museum", "org")]
    rows = [(i, f"http://{w}{i % 97}.example.{tld}/fr/{w}/{i}") for i in range(400) for w, tld in [names[i % 4]]]
    rows += [(1000 + i, f"http://{w}{i}.example.info/{w}") for i, w in enumerate(["casino", "library"] * 20)]
    out = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), url_filter.PAGE_RULES)
    unseen = out.where("page_id >= 1000").collect()
    right = sum((r.verdict == "allow") == ("library" in r.url) for r in unseen)
    assert right >= 0.9 * len(unseen)


def test_the_query_string_is_judged_too(spark):
    # Made-up addresses that differ only after the question mark.
    rows = [(i, f"http://a.example.{tld}/fr/page?ref={word}{i}") for i in range(300) for tld, word in [[("net", "casino"), ("org", "library")][i % 2]]]
    rows += [(1000, "http://a.example.info/page?ref=casino"), (1001, "http://a.example.info/page?ref=library")]
    out = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), url_filter.PAGE_RULES)
    assert {r.page_id: r.verdict for r in out.where("page_id >= 1000").collect()} == {1000: "block", 1001: "allow"}


def test_empty_pages_give_no_rows(spark):
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string"), url_filter.PAGE_RULES).count() == 0


# Invented credentials.
SECRETS = [None, "", "password = hunter2hunter2 and token:'abc'", "secret=token: abcdefgh", "éé API-KEY api_key=\"A1b2C3d4\" APIKEY : zzzzzz",
           "AKIA" + "B" * 16 + " AKIA" + "B" * 15, "x" + "0123456789abcdef" * 2 + "g" + "f" * 23, "secret=" + "ab12" * 10,
           "😀 token=" + "deadbeef" * 3, "a1" * 3000 + " ", ("token=abcdef " * 300)]


def brute_spans(text):
    out = []
    for order, (kind, (pattern, group, least)) in enumerate(secret_scan.RULES.items()):
        out += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return sorted(out)


def test_secret_spans_match_a_regex_scan(spark):
    rows = [(i, t) for i, t in enumerate(SECRETS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = secret_scan.create_ledger(spark, scratch_path(spark, "ledger"))
    secret_scan.scan_new_blobs(docs, ledger)
    got = {r.doc_id: [(s.start, s.kind_order, s.end, s.kind) for s in r.spans] for r in secret_scan.findings_by_path(docs, ledger).collect()}
    assert got == {i: brute_spans(t) for i, t in rows}


def test_ledger_scans_each_blob_once_per_rule_version(spark):
    docs = spark.createDataFrame([(1, "token=abcdef"), (2, "token=abcdef"), (3, "plain")], "doc_id long, text string")
    ledger = secret_scan.create_ledger(spark, scratch_path(spark, "ledger"))
    secret_scan.scan_new_blobs(docs, ledger)
    secret_scan.scan_new_blobs(docs.union(spark.createDataFrame([(4, "new")], docs.schema)), ledger)
    assert spark.read.parquet(ledger).count() == 3
    secret_scan.scan_new_blobs(docs, ledger, {"hex": (r"[0-9a-f]+", 0, 8)})
    assert spark.read.parquet(ledger).count() == 5


def write_documents(spark, rows, name):
    base = scratch_path(spark, name)
    spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(3).write.parquet(f"{base}/documents.parquet")
    return base


def test_equal_texts_match_a_dictionary(spark):
    texts = [None, "", " \t\n", "a b", "ab", "a\x0bb\r\n", "a\u00a0b", "same text", "same  text", "é", "e\u0301", "long " * 9000]
    rows = [(i, t, "clash") for i, t in enumerate(texts * 3)] + [(100 + i, "popular copy", "clash") for i in range(200)]
    got = {r.doc_id: r for r in stream_dedup.deduplicated_documents(spark, write_documents(spark, rows, "docs")).collect()}
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), i))
    assert len(got) == len(rows)
    for text, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(members), i == keep)
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_state_carries_over_to_later_deliveries(spark):
    base = write_documents(spark, [(5, "x y", ""), (6, "z", "")], "docs")
    path, state = f"{base}/documents.parquet", scratch_path(spark, "state")
    stream_dedup.fold_into_state(stream_dedup.arriving(spark, path), state)
    spark.createDataFrame([(1, "xy", ""), (7, "x  y", "")], "doc_id long, text string, digest string").write.mode("append").parquet(path)
    stream_dedup.fold_into_state(stream_dedup.arriving(spark, path), state)
    kept = {r.keep_id: r.group_size for r in stream_dedup.read_state(spark, state).collect()}
    assert kept == {7: 3, 6: 1}


def test_empty_documents_give_no_rows(spark):
    base = write_documents(spark, [], "docs")
    assert stream_dedup.deduplicated_documents(spark, base).count() == 0
    assert secret_scan.document_secrets(spark, base).where(F.col("doc_id") > 0).count() == 0
