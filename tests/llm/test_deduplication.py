import random

from pyspark.sql import functions as F

from staylens.llm import near_dedup
from staylens.llm.exact_dedup import buckets_for, build_index, find_known_texts, keep_one_copy, text_classes
from staylens.llm.near_dedup import keep_one_of_each_group, least_matches, near_duplicates
from staylens.llm.shingles import shingle_set
from staylens.operators.components import connected_components


def shingles(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = words.encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_reachable(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def test_components_of_chains_stars_and_single_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(120)]
    links += [(1000 + i, 1001 + i) for i in range(30)] + [(2000, 2001 + i) for i in range(40)] + [(7, 7)]
    expected = least_reachable({x for link in links if link[0] != link[1] for x in link},
                               [x for x in links if x[0] != x[1]])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == expected


def corpus_rows():
    """Made-up texts: families of copies with some words changed, repeats, and odd rows."""
    rng, rows = random.Random(2), []
    for _ in range(25):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 12, 80, 150]))]
        for _ in range(rng.choice([1, 1, 4, 9])):
            words = [f"v{rng.randrange(500)}" if rng.random() < 0.03 else w for w in base]
            rows.append((len(rows), " ".join(words), "src"))
    odd = [None, "", "  \n", "one", "ONE ", "é É", "a b c d e", "a  b\tc d E"]
    return rows + [(len(rows) + i, text, None) for i, text in enumerate(odd)]


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rows = corpus_rows()
    sets = {i: shingles(text) for i, text, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = least_reachable(sets, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_repeated_rows_lose_no_links(spark):
    rows = corpus_rows()
    # Made-up families of a text and two copies that were changed in different places.
    for family in range(60):
        words = [f"w{family}x{i}" for i in range(200)]
        for changed in (), range(10, 100, 20), range(105, 200, 20):
            rows.append((len(rows), " ".join("new" if i in changed else w for i, w in enumerate(words)), "src"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    once = sorted(map(tuple, near_duplicates(docs).collect()))
    twice = sorted(map(tuple, near_duplicates(docs.unionByName(docs)).collect()))
    assert twice == sorted(once + once)


def test_each_text_of_a_repeated_id_is_linked(spark):
    # Made-up texts: document 3 has the text of 1 and one that is nearly the text of 2.
    first, second = (" ".join(f"{letter}{i}" for i in range(100)) for letter in "ab")
    docs = spark.createDataFrame([(1, first), (2, second), (3, first), (3, second + " end")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(1, 1), (2, 1), (3, 1)}


def test_pruning_keeps_pairs_that_may_still_be_similar():
    assert least_matches(32) < 0.75 * 32 and least_matches(160) < 0.75 * 160
    assert least_matches(160) > least_matches(32)


def test_exact_copies_with_colliding_hashes(spark):
    texts = ["a", "b", "a", None, "", "c", "a ", "A", "b", "long " * 5000, "long " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    expected = sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)
    few_keys = lambda text: F.xxhash64(F.length(text) % 2)
    for options in ({}, {"hash_function": few_keys, "bucket_keys": 1}):
        got = text_classes(docs, **options).drop("text_sha256").collect()
        assert sorted(map(tuple, got)) == expected
        kept = keep_one_copy(docs, **options).collect()
        assert sorted(r.doc_id for r in kept) == sorted(max(g) for g in groups.values())
    assert text_classes(docs.limit(0)).count() == 0


def test_a_later_delivery_reads_only_its_buckets(spark):
    texts = [f"text {i % 60}" for i in range(90)]
    index = build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bucket_keys=4)
    sizes = [r["count"] for r in index.groupBy("depth", "bucket").count().collect()]
    assert max(sizes) <= 4 and sum(sizes) == 60
    assert index.select("depth").distinct().count() > 1

    later = spark.createDataFrame([(100, "text 3"), (101, "text 70"), (102, None), (103, "text 40")],
                                  "doc_id long, text string")
    assert sorted(map(tuple, find_known_texts(later, index).collect())) == [(100, 63, 2), (103, 40, 1)]
    read = buckets_for(later, index)
    assert 1 <= read.select("depth", "bucket").distinct().count() <= 4 < len(sizes)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_of_repeated_rows_with_one_id_one_stays(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (None, "b", "z"), (None, "b", "z"),
                                  (3, None, None)], "doc_id long, text string, text_copy string")
    kept = keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == [(2, "a", "y"), (3, None, None), (None, "b", "z")]


def test_words_with_equal_short_hashes_stay_apart():
    # These two words have the same CRC-32.
    assert len(shingle_set("a b c d plumless a b c d buckeroo")) == 6


def test_ids_repeated_many_times_are_compared_once(spark, monkeypatch):
    compared = []
    confirm = near_dedup._confirm

    def watched(pairs, sketches, sets):
        compared.append(sets.count())
        return confirm(pairs, sketches, sets)

    monkeypatch.setattr(near_dedup, "_confirm", watched)
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " end")], "doc_id long, text string").crossJoin(spark.range(300))
    got = near_dedup.near_duplicates(docs.drop("id"))
    assert compared == [2]
    assert got.count() == 600 and got.select("component_id").distinct().count() == 1
