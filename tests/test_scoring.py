import math

from pyspark.sql import functions as F

from postpulse.operators import live, scoring
from postpulse.sources.tables import read_table

from . import brute

# Invented valences for the rule tests (not a real lexicon).
LEXICON = [
    ("good", 2.0),
    ("great", 3.0),
    ("love", 3.0),
    ("bad", -2.0),
    ("hate", -3.0),
    ("terrible", -3.0),
    ("awful", -3.0),
    (":(", -2.0),
    (" Good", 4.0),
]
MODIFIERS = [
    ("very", "booster", 0.293),
    ("slightly", "dampener", -0.293),
    ("not", "negator", -0.74),
    ("but", "contrast", None),
    ("rather", "booster", None),
]


def _score_rows(spark, texts):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, kind string, scalar double")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k long, text string")
    looked_up = scoring.score_texts(rows, ["k"], scoring.scorer_tables(lex, mods))
    joined = scoring.score_texts(rows, ["k"], scoring.scorer_tables(lex, mods, largest=0))
    found = {r["k"]: r["score"] for r in looked_up.collect()}
    assert found == {r["k"]: r["score"] for r in joined.collect()}
    return found


def test_scoring_shuffles_and_sorts_no_tokens(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, kind string, scalar double")
    rows = spark.range(3).selectExpr("id AS k", "'good ' || id AS text")
    plan = scoring.score_texts(rows, ["k"], scoring.scorer_tables(lex, mods))._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange", "Sort", "Join"))


def _expected(s):
    return brute.round_half_away(s / math.sqrt(s * s + 15), 4) if s else 0.0


def test_rule_examples(spark):
    cases = {
        None: 0.0,
        "": 0.0,
        "plain day": 0.0,
        "good day": 3.0,  # lexicon 'good' averages 2 and 4 after normalising ' Good'
        "GOOD DAY": 3.0,
        "GOOD day": 3.0 + 0.733,
        "very good": 3.0 + 0.293,
        "slightly bad": -2.0 + 0.293,
        "not good": 3.0 * -0.74,
        "good but terrible": 3.0 * 0.5 + -3.0 * 1.5,
        "good day!!!": 3.0 + 3 * 0.292,
        "love it, great": 6.0,
        "awful :(": -5.0,
        "good!!!!!!": 3.0 + 4 * 0.292,
        "rather good": 3.0,  # a modifier without a scalar changes nothing
        "love hate!!": 0.0,  # valences that cancel give no mood to strengthen
    }
    got = _score_rows(spark, list(cases))
    for i, (text, s) in enumerate(cases.items()):
        assert got[i] == _expected(s), (text, got[i], _expected(s))


def test_matches_plain_python_on_odd_texts(spark):
    texts = [
        "Not very GOOD, but I LOVE it!!",
        "  spaced out\tgood  ",
        "...good... bad?? :( :(",
        "i don't hate it but not great",
        "multi\nline\r\ngood\rbad",
        "a b c good",
        "GREAT",
        "very very very bad",
    ]
    got = _score_rows(spark, texts)
    lex = {}
    for tok, val in LEXICON:
        lex.setdefault(tok.strip().lower(), []).append(val)
    lex = {k: sum(v) / len(v) for k, v in lex.items()}
    mods = {t: (k, s) for t, k, s in MODIFIERS}
    for i, text in enumerate(texts):
        assert got[i] == brute.score(text, lex, mods), text


def test_whole_small_feed_matches_plain_python(spark, sf_small):
    feed = read_table(spark, sf_small, "post_feed")
    lexicon = read_table(spark, sf_small, "lexicon")
    modifiers = read_table(spark, sf_small, "modifiers")
    scored = live.scored_lines(feed, lexicon, modifiers).select("src_file", "line_no", "text", "score").collect()
    lex_rows = scoring.load_lexicon(lexicon).collect()
    lex = {r["token"]: r["valence"] for r in lex_rows}
    mods = {r["token"]: (r["kind"], r["scalar"]) for r in scoring.load_modifiers(modifiers).collect()}
    assert len(scored) > 700
    mismatches = [(r["text"], r["score"], brute.score(r["text"], lex, mods)) for r in scored
                  if abs(r["score"] - brute.score(r["text"], lex, mods)) > 1e-9]
    assert not mismatches, mismatches[:5]


def test_lexicon_is_normalised(spark, sf_small):
    lex = scoring.load_lexicon(read_table(spark, sf_small, "lexicon"))
    rows = lex.collect()
    tokens = [r["token"] for r in rows]
    assert len(tokens) == len(set(tokens))
    assert all(t == t.strip().lower() and t for t in tokens)
    assert sum(r["source_rows"] for r in rows) == read_table(spark, sf_small, "lexicon").count()


def test_labels_are_inclusive(spark):
    df = spark.createDataFrame([(0.05,), (0.0499,), (-0.05,), (-0.0499,), (0.0,)], "score double")
    got = [r[0] for r in df.select(scoring.label("score")).collect()]
    assert got == ["positive", "neutral", "negative", "neutral", "neutral"]
    assert df.select(scoring.label("score", upper=True)).first()[0] == "POSITIVE"
    assert F is not None


def test_large_lexicon(spark):
    lexicon = spark.range(150_000).selectExpr("concat('word', id) AS token", "double(id % 5 - 2) AS valence")
    mods = spark.createDataFrame(MODIFIERS, "token string, kind string, scalar double")
    rows = spark.createDataFrame([(0, "word149999 word3"), (1, "none")], "k long, text string")
    out = scoring.score_texts(rows, ["k"], scoring.scorer_tables(lexicon, mods))
    assert {r["k"]: r["score"] for r in out.collect()} == {0: _expected(3.0), 1: 0.0}


def test_words_split_at_any_white_space_without_a_pattern(spark):
    text = " Good  day,\t\r\n　BAD\x1cnews :) \U0001f600\U0001f600 a  "
    rows = spark.createDataFrame([(text,), ("",), (None,)], "text string").select(scoring.tokens("text").alias("t"))
    assert [r.t for r in rows.collect()] == [["Good", "day", "BAD", "news", ":)", "\U0001f600\U0001f600"], [], []]
    # Spark compiles a longer pattern for every row.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "]+" not in plan
