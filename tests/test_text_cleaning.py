"""Review text cleaning and filter cases."""

from pyspark.sql import functions as F

from staylens.functions import text as tx
from staylens.operators import sentiment as st
from staylens.plans import silver

# Made-up review comments, with the cleaned text each should give (None when dropped).
CASES = [
    ("Great<br/>stay \U0001F600 again", "Great stay again"),
    ("très bien", "trs bien"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("bed &amp; bath", "bed &amp; bath"),
    ("No<br/>Review", None),
    ("piano reviews", None),
    ("很好", None),
    ("!!!", None),
    ("<p></p>", None),
    (None, None),
    ("good\nplace", "good\nplace"),
    ("ok", "ok"),
    ("a   b\t c  ", "a b\t c"),
]


def _raw(spark, comments):
    rows = [(1, i, "2024-01-01", 9, "Ann", c) for i, c in enumerate(comments)]
    return spark.createDataFrame(rows, "listing_id long, id long, date string, reviewer_id long, "
                                       "reviewer_name string, comments string")


def test_cleaning_and_filters(spark):
    out = {r.review_id: r.processed_comments
           for r in silver.silver_reviews(_raw(spark, [c for c, _ in CASES])).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert out.get(i) == expected, CASES[i]


def test_single_line_option_drops_multiline(spark):
    out = silver.silver_reviews(_raw(spark, ["good\nplace", "fine"]), single_line_only=True)
    assert [r.processed_comments for r in out.collect()] == ["fine"]


def test_drop_reasons(spark):
    df = silver.clean_review_comments(_raw(spark, [None, "No review", "!!!", "fine"]))
    got = {r.id: (r.kept, r.drop_reason) for r in df.collect()}
    assert got == {0: (False, "null_comment"), 1: (False, "placeholder"),
                   2: (False, "no_alnum"), 3: (True, None)}


def test_cleaned_text_laws(spark, odd_dir):
    from staylens import jobs
    df = jobs.clean_reviews(spark, odd_dir)
    p = F.col("processed_comments")
    bad = df.where(p.rlike("[^\\x00-\\x7F]") | p.startswith(" ") | p.endswith(" ") | p.rlike("<[^>]+>"))
    assert bad.count() == 0
    assert df.count() == df.select("review_id").distinct().count()


# Made-up comments: spaces, markup and accents at the ends, next to each other and alone.
SPACED = ["plain text", " a é b ", "a<br>  b", "<p>a</p>", "é", "  ", "", "a < b", "a  b", "\ta \n b\r\n", None]


def test_patterns_run_only_on_comments_that_can_match(spark):
    c = F.col("c")
    df = spark.createDataFrame([(t,) for t in SPACED], "c string")
    whole_chain = tx.collapse_spaces(tx.strip_non_ascii(tx.strip_html(c)))
    cleaned = df.select("c", tx.clean_comment(c).alias("cleaned"), whole_chain.alias("expected"))
    assert cleaned.where(~F.col("cleaned").eqNullSafe(F.col("expected"))).collect() == []
    plan = df.select(tx.clean_comment(c))._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN Contains(c" in plan


def test_tokens_are_split_at_any_whitespace(spark):
    df = spark.createDataFrame([(t,) for t in SPACED[:-1] + ["one\x0btwo\fthree  four five\tsix x", " so  good "]], "c string")
    for row in df.select("c", st.tokens(F.col("c")).alias("toks")).collect():
        assert row.toks == [t for t in row.c.split() if len(t) > 1]
    plan = df.select(st.tokens(F.col("c")))._jdf.queryExecution().optimizedPlan().toString()
    assert "split(c#" in plan and "ELSE split" in plan
