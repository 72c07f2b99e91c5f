"""Tests for comparing window lengths using counts shared across lengths. All data is synthetic."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tests.support import create_df, payload, get_physical_plan
from trendloom.plans.tuning import compare_window_lengths, window_length_study
from trendloom.sources.word_lists import term_list

EPOCH = datetime(1970, 1, 1)
# These words are unchanged by cleaning and stemming.
WORDS = ["bag", "cap", "coat", "hat", "red", "top"]


def generate_edge_case_messages() -> list[tuple]:
    """Generate (epoch seconds, text, created_at) tuples, with up to five deliveries per message."""
    rng, messages = random.Random(0), []
    for _ in range(150):
        text = " ".join(rng.choices([*WORDS, "the"], k=rng.randrange(5)))
        created_at, first_arrival = rng.choice([None, "", "then", "now"]), rng.uniform(
            -40, 40
        )
        delays = [0, *rng.choices([0, 0.25, 1, 4, 19, 70, 400], k=rng.randrange(5))]
        messages += [(first_arrival + delay, text, created_at) for delay in delays]
    null_ts_messages = [
        (None, text, None) for text in ("hat", "hat", "red hat", "top hat")
    ]
    return [
        *messages,
        *null_ts_messages,
        (0, "hat", None),
        (900, "", None),
        (2000, None, "then"),
    ]


def expected_window_stats(messages: list[tuple], length: int) -> tuple:
    windows = defaultdict(set)
    for seconds, text, created_at in messages:
        if text is not None:
            windows[None if seconds is None else seconds // length].add(
                (text, created_at)
            )
    sizes = []
    for documents in windows.values():
        doc_freqs = Counter(
            word for text, _ in documents for word in set(text.split()) - {"the"}
        )
        sizes.append(sum(count >= 3 for count in doc_freqs.values()))
    avg_documents = fmean(map(len, windows.values()))
    return (
        length,
        len(windows),
        avg_documents,
        min(sizes),
        fmean(sizes),
        sizes.count(0),
        0,
    )


@pytest.mark.parametrize(
    "lengths", [(1, 5, 20, 60, 300), (14, 4, 6), (60,), (5, 5, 20), range(1, 50), ()]
)
def test_deduplicates_messages_within_each_window(spark, lengths):
    messages = generate_edge_case_messages()
    records = [
        {
            "record_ts": (
                None if seconds is None else EPOCH + timedelta(seconds=seconds)
            ),
            "payload": payload(text, created_at=created_at),
        }
        for seconds, text, created_at in messages
    ]
    log = create_df(spark, "message_log", records)
    stop_words = term_list(spark, ["the"])
    expected = [
        expected_window_stats(messages, length) for length in sorted(set(lengths))
    ]
    assert (
        sorted(compare_window_lengths(log, stop_words, lengths).collect()) == expected
    )


def test_does_not_shuffle_messages_or_tokens_per_window_length(odd):
    plan = get_physical_plan(odd.run(window_length_study))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    per_length = [columns for columns in shuffle_inputs if "window_seconds#" in columns]
    assert per_length and not any(
        re.search("digest|token", columns) for columns in per_length
    )
    assert plan.count("ReadSchema") == 1
