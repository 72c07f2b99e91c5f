"""Lexicon-based sentiment with negation and intensifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.words import cleaned_letter_tokens
from trendloom.operators.dictionary import lookup_entries
from trendloom.operators.frames import with_column_evaluated_once
from trendloom.operators.messages import filter_complete_messages

# Lexicon scores and factors are in thousandths, so their products are whole millionths. These sum
# exactly, and the only rounding is in the final division.
LEXICON_SCALE = 1000.0
HIT_SCALE = LEXICON_SCALE * LEXICON_SCALE
NEGATION_FACTOR = -0.5


def _build_scoring_entries(lexicon: DataFrame) -> DataFrame:
    """Build each term's scores (null polarity for negations) and multipliers for the next word."""
    is_negation = F.col("neg") != 0
    intensity = F.col("intensity").cast("double")
    entry = F.struct(
        F.when(~is_negation, F.col("polarity")).alias("polarity"),
        F.col("subjectivity"),
        F.when(is_negation, NEGATION_FACTOR * LEXICON_SCALE)
        .otherwise(intensity)
        .alias("on_polarity"),
        F.when(is_negation, LEXICON_SCALE)
        .otherwise(intensity)
        .alias("on_subjectivity"),
    )
    return lexicon.select("term", entry.alias("entry"))


def _score_hit(entry: Column, position: Column) -> Column:
    previous_entry = F.get("_entries", position - 1)

    def compute_score(field: str, lower_bound: float) -> Column:
        scaled = entry[field] * F.coalesce(
            previous_entry[f"on_{field}"], F.lit(LEXICON_SCALE)
        )
        return F.least(F.greatest(scaled, F.lit(lower_bound)), F.lit(HIT_SCALE)).alias(
            field
        )

    term = F.get("_words", position).alias("term")
    hit = F.struct(
        term, compute_score("polarity", -HIT_SCALE), compute_score("subjectivity", 0.0)
    )
    return F.when(entry["polarity"].isNotNull(), hit)


def _mean_over_hits(field: str) -> Column:
    total = F.aggregate("hits", F.lit(0.0), lambda acc, hit: acc + hit[field])
    return total / (F.greatest(F.size("hits"), F.lit(1)) * HIT_SCALE)


def with_sentiment(
    df: DataFrame, lexicon: DataFrame, text: Column | None = None
) -> DataFrame:
    """Score the sentiment of each row's raw `text`.

    A hit is a word of the cleaned text that is in the lexicon and is not a negation. An immediately
    preceding negation halves and flips its polarity; any other immediately preceding lexicon word
    scales both scores by that word's intensity. Adds `polarity` (-1 to 1) and `subjectivity`
    (0 to 1) as means over the hits, or 0 if there are none. Also adds `n_words`, `n_hits` and
    `hits`, whose scores are in millionths. All added columns are null if the text is null.
    """
    text = F.col("text") if text is None else text
    words_df = with_column_evaluated_once(df, "_words", cleaned_letter_tokens(text))
    entries_df = lookup_entries(
        words_df, "_words", _build_scoring_entries(lexicon), "_entries"
    )
    hits_df = with_column_evaluated_once(
        entries_df, "hits", F.array_compact(F.transform("_entries", _score_hit))
    )
    scores = {
        "n_words": F.array_size("_words").cast("bigint"),
        "n_hits": F.array_size("hits").cast("bigint"),
        "polarity": _mean_over_hits("polarity"),
        "subjectivity": _mean_over_hits("subjectivity"),
    }
    return hits_df.withColumns(scores).drop("_words", "_entries")


def explode_scored_hashtags(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per raw `hashtag` entry of each complete message, with the text's sentiment.

    Each message is scored once, regardless of how many hashtags it has.
    """
    scored = with_sentiment(filter_complete_messages(messages), lexicon)
    return scored.withColumn("hashtag", F.explode("hashtags")).filter(
        F.col("hashtag").isNotNull()
    )
