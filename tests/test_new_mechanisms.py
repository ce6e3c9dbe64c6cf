"""Areas, past prices, bursts, mistyped licences, column links, sentences and learned valences against plain versions."""

import datetime as dt
import itertools
import math
import re
import tempfile

import duckdb
import numpy as np
from conftest import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from staylens import jobs
from staylens.operators.column_links import find_column_links
from staylens.operators.sentences import register_split_sentences
from staylens.operators.word_valences import extend_lexicon
from staylens.plans import areas, pricing, registry
from staylens.plans.dashboard import dashboard_totals
from staylens.schemas import REVIEWS_BRONZE
from staylens.streaming import bursts


def test_price_at_review_equals_sql(spark, small_dir, odd_dir):
    for source in (small_dir, odd_dir):
        assert_matches_sql(jobs.price_at_review(spark, source), source, pricing.PRICE_AT_REVIEW_SQL)


def _brute_areas(points, radius, least):
    def near(a, b):
        (la, oa), (lb, ob) = (map(math.radians, points[p]) for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
        return 2 * areas.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h))) <= radius

    around = {a: [b for b in points if near(a, b)] for a in points}
    core, area = {a for a in points if len(around[a]) >= least}, {}
    for a in sorted(core):
        todo = [] if a in area else [a]
        while todo:
            b = todo.pop()
            if b not in area:
                area[b] = a
                todo += [c for c in around[b] if c in core]
    edges = {a: min((area[b] for b in around[a] if b in core), default=None) for a in set(points) - core}
    return sorted([(radius, a, "core", area[a]) for a in core]
                  + [(radius, a, "edge" if e else "single", e) for a, e in edges.items()], key=repr)


def test_areas_equal_comparing_all_listings(spark):
    random = np.random.default_rng(1)
    # Made-up places: a crowd, a chain leading away from it, a thin spread, one address shared by many.
    crowd, spread = random.normal((43.65, -79.38), 0.0012, (200, 2)), random.uniform((43.6, -79.5), (43.7, -79.3), (200, 2))
    chain = [(43.66 + i * 0.0008, -79.38 + i % 2 * 0.001) for i in range(60)]
    seam = [(0.0005 * i, 179.9995 if i % 2 else -179.9995) for i in range(12)]
    places = [*map(tuple, crowd.tolist()), *map(tuple, spread.tolist()), *chain, *seam, *[(43.62, -79.45)] * 6]
    points = dict(enumerate(places, start=1))
    rows = [(i, *p) for i, p in points.items()]
    df = spark.createDataFrame([*rows, (9000, None, 1.0)], "listing_id long, latitude double, longitude double")
    for radius in (250, 500):
        assert rows_of(areas.dense_areas(df, radius)) == _brute_areas(points, radius, 5)
    assert areas.dense_areas(df.where("listing_id > 8000"), 250).count() == 0


def test_corrections_equal_comparing_all_numbers(spark):
    numbers = ["AB12", "AB1", "XB12", "QQQQ", "A", "AB123", None]
    licences = ["AB12", "AB13", "BA12", "AB12X", "B12", "ABB12", "AAAA", "", None, "QQQ", "XB12Y", "AB13", "Ä", "QQQQQ" * 9]
    listings = spark.createDataFrame(list(enumerate(licences)), "listing_id long, str_license string")
    registered = spark.createDataFrame([(n, i) for i, n in enumerate(numbers)], "registration_number string, ward_number long")

    def one_edit(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    expected = [(i, x, n, w, {-1: "missing", 0: "wrong", 1: "extra"}[len(x) - len(n)])
                for i, x in enumerate(licences) for w, n in enumerate(numbers)
                if x is not None and n and x not in numbers and one_edit(x, n)]
    assert rows_of(registry.suggest_licence_corrections(listings, registered)) == sorted(expected, key=repr)


def _brute_bursts(rows):
    found = []
    for listing, group in itertools.groupby(sorted(set(rows)), key=lambda r: r[0]):
        group, runs = sorted(group, key=lambda r: r[3]), []
        for r in group:
            if not runs or (r[3] - runs[-1][-1][3]).days > 7:
                runs.append([])
            runs[-1].append(r)
        found += [(listing, run[0][3], run[-1][3], len({r[1] for r in run}), len({r[2] for r in run} - {None}))
                  for run in runs if len({r[1] for r in run}) >= 3]
    return sorted(found, key=repr)


def test_streamed_bursts_equal_the_whole_table(spark, small_dir):
    raw = jobs.reviews_raw(spark, small_dir)
    expected = _brute_bursts([tuple(r) for r in bursts.dated_reviews(raw).collect()])
    assert expected and rows_of(bursts.review_bursts(bursts.dated_reviews(raw).distinct())) == expected
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = raw.withColumn("p", F.pmod(F.xxhash64("id", "comments"), F.lit(3)))
    for p in range(3):
        parts.where(F.col("p") == p).drop("p").write.parquet(f"{base}/in/p={p}")
        source = spark.readStream.schema(REVIEWS_BRONZE).option("recursiveFileLookup", "true").parquet(f"{base}/in")
        bursts.review_bursts_stream(source, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert rows_of(bursts.read_bursts(spark, f"{base}/out")) == expected


def test_column_links_equal_comparing_all_columns(spark):
    a = spark.createDataFrame([(i, i % 5, "NULL" if i % 3 else f"k{i}", None) for i in range(20)],
                              "id long, small long, text string, nothing string")
    b = spark.createDataFrame([(i, f"k{i}") for i in range(18)], "ref long, text string")
    values = {(t, c): [r[c] for r in df.collect() if r[c] not in (None, "", "NULL")]
              for t, df in (("a", a), ("b", b)) for c in df.columns}
    expected = []
    for x, y in itertools.permutations(values, 2):
        share = values[x] and isinstance(values[x][0], type((values[y] or [None])[0])) and sum(
            v in values[y] for v in values[x]) / len(values[x])
        if share and share >= 0.9:
            expected.append((*x, *y, share, len(set(values[y])) == len(values[y])))
    got = rows_of(find_column_links({"a": a, "b": b}))
    assert expected and got == sorted(((*r[:4], round(r[4], 9), r[5]) for r in expected), key=repr)


def test_sentences_from_sql_hold_every_letter_once(spark, small_dir):
    register_split_sentences(spark)
    # Made-up notes with odd marks and white space.
    notes = [(1, "Hi there!  It was 3.5 km... far?\nOK\r\n!!! \tBye."), (2, None), (3, ""), (4, "no end")]
    spark.createDataFrame(notes, "id long, body string").createOrReplaceTempView("notes")
    got = spark.sql("SELECT id, s.* FROM notes, LATERAL split_sentences(body) s")
    assert rows_of(got) == [(1, 1, 1, "Hi there!"), (1, 2, 12, "It was 3.5 km..."), (1, 3, 29, "far?"), (1, 4, 34, "OK"),
                            (1, 5, 43, "Bye."), (4, 1, 1, "no end")]
    texts = {r.review_id: r.processed_comments for r in jobs.clean_reviews(spark, small_dir).where("review_id IS NOT NULL").collect()}
    kept = {}
    for r in jobs.split_review_sentences(spark, small_dir).where("review_id IS NOT NULL").orderBy("sentence_no").collect():
        assert texts[r.review_id][r.start_pos - 1:].startswith(r.sentence)
        kept[r.review_id] = kept.get(r.review_id, "") + r.sentence
    assert {k: re.sub("[^0-9A-Za-z]", "", v) for k, v in kept.items()} == {
        k: re.sub("[^0-9A-Za-z]", "", v) for k, v in texts.items()}


def test_held_out_words_get_the_right_sign(spark, small_dir):
    source = small_dir.replace("sf0.001", "sf0.01")
    lexicon, reviews = jobs.sentiment_lexicon(spark, source), jobs.clean_reviews(spark, source)
    learned = extend_lexicon(reviews, lexicon)
    known = {r.token.lower(): r.valence for r in lexicon.collect()}
    tested = [(known[r.token], r.learned_valence) for r in learned.where("held_out AND review_count >= 20").collect()]
    for sign in (1, -1):
        right = [learned * sign > 0 for valence, learned in tested if valence * sign >= 1]
        assert len(right) >= 10 and np.mean(right) >= 0.8
    assert learned.where("abs(learned_valence) > 4").count() == 0

    # Made-up reviews: "far" is linked over "mid" only, and nothing links "alone".
    few = spark.createDataFrame([("Bad mid!",), ("MID far",), ("alone",), ("fun fun",), (None,)], "processed_comments string")
    rated = spark.createDataFrame([("bad", -3.0), ("fun", 2.0), ("mean", -1.0)], "token string, valence double")
    got = {r.token: r for r in extend_lexicon(few, rated).collect()}
    assert got["bad"].learned_valence == -3 and got["fun"].review_count == 1 and got["alone"].learned_valence is None
    assert got["mid"].learned_valence < 0 and got["far"].learned_valence is not None


def test_dashboard_totals_equal_sql(spark):
    # Made-up report rows, with missing values beside the totals.
    report = [(1, "A", "Room", "Active", 7, 10.5), (2, "A", None, "Active", 7, None), (3, None, "Room", "Inactive", 8, 1.25),
              (4, "B", "Room", "Inactive", None, None)]
    listings = spark.createDataFrame(report, "listing_id long, neighbourhood string, room_type string, license_status string, "
                                             "host_id long, revenue double").select(
        "*", F.col("revenue").cast("decimal(31,2)").alias("my_est_annual_revenue"),
        (F.col("listing_id") % 3).alias("total_reviews")).drop("revenue")
    labels = spark.createDataFrame([(1, "Positive"), (2, "Neutral"), (2, "Negative"), (4, "Non-English")],
                                   "listing_id long, sentiment_label string")
    con = duckdb.connect()
    con.register("report", listings.toArrow())
    con.register("labels", labels.toArrow())
    counts = ", ".join(f"CAST(sum((SELECT count(*) FROM labels s WHERE s.listing_id = r.listing_id AND s.sentiment_label = "
                       f"'{label}')) AS BIGINT)" for label in ("Positive", "Negative", "Neutral", "Non-English"))
    expected = con.execute(f"""
        SELECT neighbourhood, room_type, license_status, grouping(neighbourhood) = 1, grouping(room_type) = 1,
          grouping(license_status) = 1, count(*), count(DISTINCT host_id), sum(my_est_annual_revenue),
          CAST(sum(total_reviews) AS BIGINT), {counts}
        FROM report r GROUP BY CUBE (neighbourhood, room_type, license_status)""").fetchall()
    assert rows_of(dashboard_totals(listings, labels)) == sorted(expected, key=repr)


def test_burst_gap_is_seven_days(spark):
    day = dt.date(2024, 3, 1)
    rows = [(1, i, 5, day + dt.timedelta(d)) for i, d in enumerate((0, 7, 14, 22, 29, 36, 60))]
    df = spark.createDataFrame(rows, "listing_id long, id long, reviewer_id long, day date")
    assert rows_of(bursts.review_bursts(df)) == _brute_bursts(rows) and len(_brute_bursts(rows)) == 2


def test_learning_valences_writes_no_uncompressed_checkpoints(spark, small_dir):
    from pathlib import Path
    from urllib.parse import urlparse

    from staylens.operators import word_valences

    # Made-up reviews.
    reviews = spark.createDataFrame([("good quiet flat",), ("bad loud flat",), (None,)], "processed_comments string")
    lexicon = spark.createDataFrame([("bad", -3.0), ("good", 3.0), ("fun", 2.0)], "token string, valence double")
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.glob("rdd-*"))
    learned = {r.token: r.learned_valence for r in word_valences.extend_lexicon(reviews, lexicon).collect()}
    assert learned.keys() == {"good", "quiet", "flat", "bad", "loud"} and learned["bad"] == -3.0
    assert set(folder.glob("rdd-*")) == before
