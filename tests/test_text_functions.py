"""Tests for text cleaning, tokenization, stemming, sentiment scoring and term matching.

All texts are synthetic, including the malformed ones.
"""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from tests.support import Dataset, as_tuples, assert_same_rows, at, write_tables
from trendloom.catalog import get_reference_sql
from trendloom.functions.cleaning import clean
from trendloom.functions.stemming import stem_all, stem_word
from trendloom.functions.words import cleaned_letter_tokens, letter_tokens
from trendloom.operators.sentiment import with_sentiment
from trendloom.operators.tokens import MessageTokenizer, with_tokens
from trendloom.plans import moods, text
from trendloom.sources.word_lists import english_stop_words, read_xml_lexicon


def results_by_text(spark, texts, transform, column):
    df = spark.createDataFrame([(sample,) for sample in texts], "text string")
    return dict(transform(df).select("text", column).collect())


def clean_texts(spark, texts, **options):
    return results_by_text(spark, texts, lambda df: df, clean(F.col("text"), **options))


def test_cleaning_steps_are_applied_in_order(spark):
    expected = {
        "link RT @Bob_1 see http://t.example/x1 [link]": "  see  ",
        "a\\b [x] don't t_end #Tag_1 â •": "a\\b  x  don t t end #Tag     ",
        "@a @1ab @ab- ok 2nd": " a  ab  ok nd",
        "bitXly/abc bit.ly/q bit\nly/q z": "  bit\nly q z",
        "nice look": "ce loo",
        "a\u00a0http://x\u00a0b http c": "a\u00a0\u00a0b http c",
        "a.1.b": "a  b",
        "": "",
        None: None,
    }
    assert clean_texts(spark, expected) == expected


def test_cleaning_options_apply_independently(spark):
    sample = "[link][link]nice #fit_of_day #x #Élan look[link]"
    assert clean_texts(spark, [sample], literal_link_mark=True) == {
        sample: " link nice #fit of day #x #Élan look"
    }
    assert clean_texts(spark, [sample], drop_hashtags=True) == {
        sample: "ce  of day #x #Élan loo"
    }


@pytest.fixture(scope="module")
def shredded(spark, tmp_path_factory):
    """Return a dataset of fuzzed posts built from fragments that trigger the text rules."""
    fragments = [
        *"http bit ly/ RT @ ab # [link] k . 7 _ - â • É 옷 😍 \\ ing s".split()
    ]
    fragments += [" ", " ", "\n", "\u00a0", "\u2003", "\u0085", "\u0301", "\x1c"]
    rng = random.Random(1)
    posts = [
        {
            "post_id": post_id,
            "posted_at": at(0),
            "text": "".join(rng.choices(fragments, k=12)),
        }
        for post_id in range(5000)
    ]
    return Dataset(
        spark, write_tables(tmp_path_factory.mktemp("shredded"), posts=posts)
    )


@pytest.mark.parametrize(
    "query", [text.clean_text, text.clean_text_without_hashtags, text.prepare_tokens]
)
def test_text_queries_match_reference_sql_on_fuzzed_posts(shredded, query):
    assert_same_rows(shredded.run(query), shredded.sql(get_reference_sql(query)))


def test_cleaned_letter_tokens_matches_cleaning_then_tokenizing(shredded):
    text_with_sigmas = F.translate("text", "És", "ΣΣ")
    tokens_match = cleaned_letter_tokens(text_with_sigmas) == letter_tokens(
        clean(text_with_sigmas)
    )
    assert shredded.tables.posts.filter(~tokens_match).isEmpty()


@pytest.mark.parametrize(
    "pair",
    """
    caresses:caress ponies:poni cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat sized:size hopping:hop falling:fall filing:file
    happy:happi sky:sky relational:relat rational:ration hopefulness:hope adoption:adopt
    replacement:replac probate:probat rate:rate controll:control generalizations:gener
    deliveries:deliveri organization:organ today:todai possibly:possibli is:is cafés:cafés
    """.split(),
)
def test_stems_of_known_words(pair):
    word, expected = pair.split(":")
    assert stem_word(word) == expected


@given(st.text("abeilnostuyzé", min_size=1, max_size=14))
def test_stem_is_nonempty_and_no_longer_than_word(word):
    assert 0 < len(stem_word(word)) <= len(word)


def test_stemming_preserves_nulls_and_empty_arrays(spark):
    rows = [(0, ["shipping", None, "ships"]), (1, None), (2, []), (3, ["a", "ponies"])]
    df = spark.createDataFrame(rows, "id int, words array<string>").coalesce(1)
    stems = dict(df.select("id", stem_all(F.col("words"))).collect())
    assert stems == {0: ["ship", None, "ship"], 1: None, 2: [], 3: ["a", "poni"]}


@pytest.mark.parametrize("n_further", [0, 5000])
def test_tokenization_keeps_hashtag_words_and_removes_stop_words(spark, n_further):
    expected = {
        "The  #Shipping\u00a0was\nsl😍ow, THE end": ["ship", "slow", "end"],
        "Doings": ["do"],
        "😍 123": [],
    }
    stop_words = english_stop_words(spark).union(
        spark.range(n_further).selectExpr("string(id)")
    )
    actual = results_by_text(
        spark, expected, lambda df: with_tokens(df, stop_words), "tokens"
    )
    assert actual == expected


def test_tokenizer_is_saved_and_loaded_with_an_mllib_model(spark, tmp_path):
    df = spark.createDataFrame([("Dresses and DRESS and shoes",)], "text string")
    stages = [
        MessageTokenizer(["AND"]),
        CountVectorizer(inputCol="tokens", outputCol="features"),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "model"))
    row = PipelineModel.load(str(tmp_path / "model")).transform(df).first()
    assert (row.tokens, list(row.features)) == (["dress", "dress", "shoe"], [2, 1])


def test_sentiment_applies_negation_intensity_and_clipping(spark, odd):
    expected = {
        "good": [1, 0.7, 0.6],
        "Not good": [1, -0.35, 0.6],
        "very good": [2, 0.91 / 2, (0.3 + 0.78) / 2],
        "really awful!": [2, (0.2 - 1) / 2, (0.2 + 1) / 2],
        "Not so good": [1, 0.7, 0.6],
        "go2od, BAD!": [2, 0, 0.635],
        "top notch": [0, 0, 0],
        None: [None, None, None],
    }
    scores = F.array("n_hits", "polarity", "subjectivity")
    lexicon = odd.tables.lexicon
    actual = results_by_text(
        spark, expected, lambda df: with_sentiment(df, lexicon), scores
    )
    assert actual == {
        sample: pytest.approx(values) for sample, values in expected.items()
    }


def test_xml_lexicon_averages_scores_across_word_senses(spark, tmp_path):
    (tmp_path / "words.xml").write_text("""<?xml version="1.0" encoding="utf-8"?>
        <sentiment language="en">
        <word form="Neat" pos="JJ" polarity="0.5" subjectivity="1.0" intensity="1.0" />
        <word form="neat" sense="tidy" polarity="0.2" subjectivity="0.5" intensity="1.0" />
        <word form="very" intensity="1.3" />
        <word form="not" polarity="-0.1" />
        </sentiment>""")
    assert as_tuples(
        read_xml_lexicon(spark, str(tmp_path / "words.xml"), ["not", "no"])
    ) == [
        ("neat", 350, 750, 1000, 0),
        ("no", 0, 0, 1000, 1),
        ("not", -100, 0, 1000, 1),
        ("very", 0, 0, 1300, 0),
    ]


def test_segments_are_split_on_any_literal_delimiter(spark, odd):
    posts_df = spark.createDataFrame(
        [(1, "good.|.|bad")], "post_id bigint, text string"
    )
    segments_df = moods.score_segments(posts_df, odd.tables.lexicon, ".|").orderBy(
        "segment_no"
    )
    actual = [(row.segment, row.polarity) for row in segments_df.collect()]
    assert actual == [("good", 0.7), ("", 0.0), ("bad", -0.7)]
