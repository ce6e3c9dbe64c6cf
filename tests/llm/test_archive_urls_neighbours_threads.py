import hashlib
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from staylens.llm.neighbours import nearest_neighbours
from staylens.llm.quotations import rebuild_threads
from staylens.llm.url_rules import judge, mine_rules
from staylens.llm.web_archive import header_field, page_of, read_records, record_bytes, write_archive


def test_archive_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 200
    rows = [(-5, "http://a.example/\r\nX: 1", big), (7, None, big), (8, "u", None), (9, "u", "é"), (10, "u", "é"),
            (None, "u", "no id")]
    archive = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"),
                            str(tmp_path / "archive"))
    records = read_records(spark, archive)
    got = {page_of_row: (kind, refers, digest, size) for page_of_row, kind, refers, digest, size in records.select(
        page_of(header_field(F.col("header"), "WARC-Record-ID")), header_field(F.col("header"), "WARC-Type"),
        page_of(header_field(F.col("header"), "WARC-Refers-To")), "payload_digest", "payload_bytes").collect()}
    for page_id, _, html in rows[:-1]:
        payload = (html or "").encode()
        expected = ("revisit", 7) if page_id == -5 else ("response", None)
        assert got.pop(page_id) == (*expected, hashlib.sha1(payload).hexdigest(), len(payload))
    assert not got
    assert spark.read.parquet(archive.payloads).count() == 3
    for (record,) in record_bytes(records).collect():
        header, _, rest = bytes(record).partition(b"\r\n\r\n")
        length = int(header.split(b"Content-Length: ")[1])
        assert rest[length:] == b"\r\n\r\n" and b"\nX: 1" not in header


def test_longest_site_rule_decides(spark):
    cases = {
        "http://X.Example.ORG/es/1": ("example.org/es/", "block"), "https://example.org/en/2": ("org/", "allow"),
        "https://example.org/en/12?x": ("example.org/en/1", "block"), "http://badexample.org/es/": ("org/", "allow"),
        "http://a.com/de/": ("com/de/", "block"), "http://a.com/fr/x#y": ("com/fr/", "allow"),
        "http://example.org": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    rows = [(i, url) for i, url in enumerate(cases)]
    # Made-up hosts whose marked pages are all unwanted, and one that is fine.
    rows += [(100 + i, f"http://win-{'now' if i % 2 else 'big'}.example.net/en/{i}") for i in range(20)]
    rows += [(200 + i, f"http://news.example.net/en/{i}") for i in range(20)]
    marks = [(i, i < 200) for i, _ in rows if i >= 100 and i % 3]
    got = {r.page_id: r for r in judge(spark.createDataFrame(rows, "page_id long, url string"),
                                       spark.createDataFrame(marks, "page_id long, unwanted boolean")).collect()}
    for i, expected in enumerate(cases.values()):
        assert (got[i].rule, got[i].verdict) == expected
    assert {got[i].verdict for i in range(100, 120)} == {"block"}
    assert {got[i].verdict for i in range(200, 220)} == {"allow"}


def test_unwanted_sites_are_blocked_in_large_tables(spark):
    # Made-up hosts: four casino pages on two domains, four marked pages of one site, and many good ones.
    urls = [f"http://casino-{i % 2}.test/{i}" for i in range(4)] + [f"http://dull.test/{i}" for i in range(4)]
    good = spark.range(100, 10_100).select(F.col("id").alias("page_id"), F.format_string(
        "http://site%d.test/x", F.col("id") % 500).alias("url"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").unionByName(good)
    got = judge(pages, pages.select("page_id", (F.col("page_id") < 100).alias("unwanted")))
    assert {r.page_id for r in got.where("verdict = 'block'").collect()} == set(range(8))


def test_long_repeated_urls_and_copies_of_a_table_are_judged_alike(spark):
    # Made-up pages: one article of 60 words crawled four times, and a site whose pages are unwanted.
    article = "http://news.test/" + "-".join("".join(chr(97 + int(d)) for d in str(i + 100)) for i in range(60))
    urls = [article] * 4 + [f"http://bad.test/{w}" for w in "abcdef"] + [f"http://good{i % 9}.test/{i}" for i in range(44)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    copies = pages.select("*", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("copy")).select(
        (F.col("page_id") + 1000 * F.col("copy")).alias("page_id"), "url")

    def verdicts(pages):
        marks = pages.select("page_id", (F.col("url").contains("bad") | (F.col("url") == article)).alias("unwanted"))
        return {(r.host, r.path, r.verdict) for r in judge(pages, marks).collect()}

    once = verdicts(pages)
    assert verdicts(copies) == once
    assert {host for host, _, verdict in once if verdict == "block"} == {"bad.test"}


def test_mined_rules_equal_trying_all_combinations(spark):
    random = np.random.default_rng(9)
    rows = []
    for url in range(120):
        tokens = sorted({f"t{t}" for t in random.integers(0, 7, random.integers(1, 5))})
        rows.append((url, tokens, bool({"t1", "t2"} <= set(tokens) or "t5" in tokens or random.random() < 0.1)))
    got = mine_rules(spark.createDataFrame(rows, "url long, tokens array<string>, unwanted boolean"), least_support=0.03)
    expected = {}
    for size in range(1, 5):
        for rule in combinations([f"t{i}" for i in range(7)], size):
            marks = [unwanted for _, tokens, unwanted in rows if set(rule) <= set(tokens)]
            n, hits = len(marks), sum(marks)
            if hits >= 0.03 * len(rows) and hits >= 0.8 * n:
                share, z = hits / n, 1.96
                low = (share + z * z / (2 * n) - z * (share * (1 - share) / n + z * z / (4 * n * n)) ** 0.5) / (1 + z * z / n)
                if low > 0.5:
                    expected[rule] = round(share, 9)
    assert expected and {tuple(r.tokens): round(r.confidence, 9) for r in got.collect()} == expected


def test_neighbours_reach_the_recall_of_comparing_all(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 24))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] + [1.0] * 23), (1050, [])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 50):
        cosine = (unit * unit[query]).sum(axis=1)
        cosine[query] = -2
        found = got[got.query_id == query].sort_values("rank")
        assert len(found) == 5 and np.allclose(found.score, cosine[found.vec_id])
        hits += len(set(found.vec_id) & set(np.lexsort((np.arange(600), -cosine.round(12)))[:5]))
    assert hits >= 0.9 * 60
    assert got[got.query_id == 100].sort_values("rank").vec_id.tolist() == [101, 102, 103, 104, 105]
    # Vectors of another length are searched among themselves.
    short = spark.createDataFrame([(2000 + i, [1.0, float(i)]) for i in range(8)], "vec_id long, embedding array<double>")
    both = embeddings.where("vec_id < 20").unionByName(short)
    mixed = nearest_neighbours(both, both.where("vec_id % 50 = 0")).toPandas()
    assert mixed[mixed.query_id == 2000].sort_values("rank").vec_id.tolist() == [2001, 2002, 2003, 2004, 2005]
    assert (mixed[mixed.query_id == 0].vec_id < 20).all() and len(mixed) == 10
    few = embeddings.where("vec_id < 3")
    assert nearest_neighbours(few, few.where("vec_id = 0")).count() == 2
    assert nearest_neighbours(few.limit(0), few).count() == 0


def test_threads_follow_quotes(spark):
    # Made-up mail: 3 answers 1, 4 answers 3 though 3's text is trimmed, 5 quotes a lost message.
    mail = [
        ("t", 1, "ann", "Shall we meet?\nOn Monday perhaps."), ("t", 2, "bob", "Another matter."),
        ("t", 3, "bob", "On 1 May, Ann wrote:\n> shall we  meet?\n> On Monday perhaps.\nYes."),
        ("t", 4, "ann", ">> Shall we meet?\n> Yes.\nGood."), ("t", 5, "cy", "> unknown\n>> Another matter.\nAgreed."),
        ("t", 6, "cy", None), ("u", 4, "ann", "> Good.\nOther thread."), (None, 1, "x", "y"), ("t", None, "x", "y"),
    ]
    got = {(r.thread, r.number): r for r in rebuild_threads(
        spark.createDataFrame(mail, "thread string, number int, author string, text string")).collect()}
    assert {k: (r.root, r.depth, r.parent) for k, r in got.items()} == {
        ("t", 1): (1, 0, None), ("t", 2): (2, 0, None), ("t", 3): (1, 1, 1), ("t", 4): (1, 2, 3),
        ("t", 5): (2, 1, 2), ("t", 6): (6, 0, None), ("t", 7): (7, 0, None), ("u", 4): (4, 0, None)}
    assert got["t", 3].text == "Yes." and got["t", 6].text == ""


def test_threads_keep_messages_with_equal_numbers_or_none(spark):
    # Made-up chat: two messages share number 1, one was delivered twice, two have no number.
    chat = [("t", 1, "ann", "First."), ("t", 1, "bob", "Second."), ("t", 5, "cy", "> Second.\nYes."),
            ("t", 5, "cy", "> Second.\nYes."), ("t", 9, "ann", "Ninth."), ("t", None, "bob", "> First.\nLate."),
            ("t", None, "cy", None)]
    got = rebuild_threads(spark.createDataFrame(chat[::-1], "thread string, number int, author string, text string"))
    assert sorted((r.number, r.parent, r.author, r.text) for r in got.collect()) == [
        (1, None, "ann", "First."), (2, None, "bob", "Second."), (5, 2, "cy", "Yes."), (6, 2, "cy", "Yes."),
        (9, None, "ann", "Ninth."), (10, 1, "bob", "Late."), (11, None, "cy", "")]


def test_repeated_lines_belong_to_the_message_that_was_quoted(spark):
    # Made-up chat: "ok" and "thanks" are written again and again; 7 quotes 2 as a whole, 8 a part of 5.
    chat = [(1, "ok"), (2, "ok\nthanks\nbye"), (3, "ok"), (4, "> ok\nfine"), (5, "thanks\nSee you on Monday."),
            (6, "bye\nthanks"), (7, "> ok\n> thanks\n> bye\nok"), (8, "> thanks\n> See you on Monday.\nok"),
            (9, "> ok\nthanks"), (10, "> fine\n>> ok\nyes")]
    rows = spark.createDataFrame([("t", i, "ann", text) for i, text in chat],
                                 "thread string, number int, author string, text string")
    assert {r.number: r.parent for r in rebuild_threads(rows).collect()} == {
        1: None, 2: None, 3: None, 4: 3, 5: None, 6: None, 7: 2, 8: 5, 9: 8, 10: 4}
