"""Small edge-case input tables with many nulls, duplicates, ties and boundary values.

All texts, names and malformed payloads are synthetic test data.
"""

import json
import random

from tests.support import at, payload

THEMES = [
    "dress dresses outfit fitting style knitted lovely good",
    "sale sales price deals coupon buying cheap great",
    "parcel shipping shipped refund deliveries courier bad awful",
]
NOISE = [
    *"the The not very never really a y GOOD Bad café cafe\u0301 Élan мода 옷 😍 2nd ٣".split(),
    *"t_end [link] link http://x.example bit.ly/q @a me@Some_one #Tag #x don't â€¦ • a\\b".split(),
    *"Velo velo_x velo2 (velo) #Drop x#drop j&q p.x+y pax+y 7373 73730 cotton recycled +++".split(),
    *[
        "RT @someone:",
        "\u00a0",
        "\n",
        "\u2003",
        "very very good",
        "not very bad",
        "top notch",
    ],
]
TAGS = ["Drop", "drop", "DROP", "sale", "Élan", "fit", "옷", "😍", "～", "", None]
CREATED_AT = [
    *["Mon Mar 11 11:59:58 +0000 2024", "Sun Mar 11 17:29:00 +0530 2024"] * 4,
    "Mon Mar 11 04:00:07 -0800 2024",
    "Fri Feb 30 12:00:00 +0000 2024",
    "Mon Mar 11 11:59:58 +0000 2024 ",
    "yesterday",
    "",
    None,
]
BROKEN_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"[]",
    b"420",
    b"null",
    b"{}",
    b'"text"',
    b"connection lost",
    b'[{"text":"in a list"}]',
    b'{"created_at":"x","text":"cut off","user":{"id":',
    b'{"text":"followed by junk"} junk',
    b'{"limit":{"track":3}}',
    b'{"delete":{"status":{"id":1}}}\r\n',
    b'{"limit":null,"text":null}',
    b'{"id":7,"created_at":"x","text":"good","extended_tweet":{"entities":{"hashtags":[{},null]}}}',
]
LEXICON = [
    ("good", 700, 600, 1000, 0),
    ("great", 900, 750, 1000, 0),
    ("lovely", 500, 750, 1000, 0),
    ("cheap", 0, 700, 1000, 0),
    ("bad", -700, 670, 1000, 0),
    ("awful", -1000, 1000, 1000, 0),
    ("very", 0, 300, 1300, 0),
    ("really", 200, 200, 2000, 0),
    ("not", 100, 100, 3000, 1),
    ("never", 0, 0, 1000, 2),
    ("café", 100, 100, 0, 0),
    ("Élan", 400, 400, 1000, 0),
    ("top notch", 900, 900, 1000, 0),
]
TRACK_TERMS = [
    *[
        "velo",
        "VELO",
        " velo ",
        "#drop",
        "j&q",
        "p.x+y",
        "7373",
        "recycled  cotton",
        "élan",
    ],
    *["😍", "+++", "a\\b", "sale", "unused", "", "  ", None],
]
TOPIC_LISTS = [
    *[
        (1, "Dresses"),
        (1, "dress"),
        (1, "style"),
        (2, "style"),
        (2, "SALES"),
        (3, "sale"),
    ],
    *[(3, "shipping"), (3, " parcel"), (3, "a b"), (3, ""), (None, "price"), (2, None)],
]


def _generate_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(
            [None, "", "t_end", "nice look", "RT @a_b: Pasted sale text!", "awful"]
        )
    words = rng.choices(rng.choice(THEMES).split(), k=rng.randint(1, 6)) + rng.sample(
        NOISE, 3
    )
    rng.shuffle(words)
    return " ".join(words)


def _generate_posts(rng: random.Random) -> list[dict]:
    ids = [-10, -5, 0, *range(2**53, 2**53 + 500)]
    hours = [-1, 0, 1, 12, 24, 25, 26, 84]
    posts = [
        {
            "post_id": post_id,
            "posted_at": at(
                3600 * rng.choice(hours) + rng.choice([0, 4.999999, 5, 3599.999999])
            ),
            "created_at": rng.choice(CREATED_AT),
            "user_id": rng.choice([None, 1, 1, 1, -2, *range(2, 12)]),
            "lang": rng.choice(["en", "EN", "", None]),
            "text": _generate_text(rng),
            "hashtags": rng.choice(
                [None, [], *[rng.choices(TAGS, k=rng.randint(1, 4))] * 4]
            ),
            "reply_to": rng.choice(
                [None, None, post_id, 12345, ids[3], rng.choice(ids)]
            ),
        }
        for post_id in ids
    ]
    for parent, post in zip(posts[100:170], posts[101:171]):
        post["reply_to"] = parent["post_id"]
    for i, post in enumerate(posts[200:290]):
        post["hashtags"] = [f"chain{(i // 3 + step) * 7 % 31:02d}" for step in (0, 1)]
    for i, post in enumerate(posts[300:304]):
        post["hashtags"] = ["drop", *(f"many{tag}" for tag in range(66 + 3 * (i // 2)))]
    posts[310]["text"] = "very good deliveries " * 2000 + "awful velo"
    posts += rng.sample(posts, 40)
    rng.shuffle(posts)
    return posts


def _generate_message(rng: random.Random, message_id: int) -> bytes:
    tags = rng.choices(TAGS, k=rng.randint(0, 4))
    fields = {"id": rng.choice([message_id] * 9 + [None])}
    fields["entities"] = {"hashtags": [{"text": tag} for tag in rng.sample(TAGS, 1)]}
    if rng.random() < 0.4:
        fields["retweeted_status"] = {"id": message_id + rng.randint(-140, 10)}
    if rng.random() < 0.4:
        hashtags = [{"text": tag} for tag in tags]
        extended_tweet = {
            "full_text": _generate_text(rng),
            "entities": {"hashtags": hashtags},
        }
        fields["extended_tweet"] = rng.choice(
            [extended_tweet, json.dumps(extended_tweet), None]
        )
    return payload(_generate_text(rng), tags, rng.choice(CREATED_AT), **fields)


def _generate_log_records(rng: random.Random) -> list[dict]:
    times = [tick / 2 for tick in (*range(300), *range(420, 720))]
    messages = [
        (time, _generate_message(rng, 2**62 + i)) for i, time in enumerate(times)
    ]
    messages += [
        (time + rng.choice([0, 0.001, 30]), body)
        for time, body in rng.sample(messages[:500], 60)
    ]
    messages += [(rng.choice([0, 100, 900]), body) for body in BROKEN_PAYLOADS]
    delete_events = [
        {"delete": {"status": {"id": 2**62 + i}}} for i in range(0, 700, 9)
    ] * 2
    messages += [
        (i * 37 % 360, json.dumps(event).encode())
        for i, event in enumerate(delete_events)
    ]
    messages += [
        (time, payload("awful", ["edge"])) for time in (0, 5, 10, 15, 35, 55.001, 334.5)
    ]
    return [
        {
            "partition_id": rng.choice([0, 0, 1, 7]),
            "record_offset": offset * 3,
            "record_ts": at(time),
            "appended_at": at(time // 2 * 2 + rng.choice([0] * 8 + [4, 6, 20, 130])),
            "record_key": [None, b"", b"1", b"1", b"2"][offset % 5],
            "payload": body,
        }
        for offset, (time, body) in enumerate(messages)
    ]


def _store(
    rng: random.Random, slide: int, length: int, n_rows: int, **column_choices: list
) -> list[dict]:
    window_starts = [slide * i for i in (*range(10), 15, 2000)] + [slide * 11.5]
    return [
        {
            "row_id": row_id,
            "run_id": rng.choice([1, 1, 1, 2]),
            "batch_id": rng.randint(0, 1),
            "stored_at": at(
                rng.choice([0, 59.999999, 60, 3840, rng.uniform(-9e5, 9e5)])
            ),
            "window_start": at(start),
            "window_end": at(start + length),
            **{
                column: rng.choice(choices)
                for column, choices in column_choices.items()
            },
        }
        for row_id, start in enumerate(rng.choices(window_starts, k=n_rows), -50)
    ]


def build(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    posts = _generate_posts(rng)
    labeled_post_ids = [post["post_id"] for post in rng.choices(posts, k=500)] + [999]
    log_records = _generate_log_records(rng)
    return {
        "posts": posts,
        "post_history": posts,
        "message_log": log_records,
        "long_message_log": log_records,
        "sentiment_store": _store(
            rng,
            5,
            5,
            400,
            hashtag=TAGS,
            avg_polarity=[None, -1.0, 0.25],
            n_messages=[None, 1, 4],
        ),
        "topic_store": _store(
            rng,
            20,
            60,
            500,
            token=[None, *"aAbcdé"],
            token_count=[None, 3, 9],
            topic=[None, 1, 2, 3, 4],
        ),
        "sentiment_labels": [
            {"post_id": post_id, "rating": rng.choice([-1, 0, 1, None])}
            for post_id in labeled_post_ids
        ],
        "lexicon": [
            dict(zip(("term", "polarity", "subjectivity", "intensity", "neg"), entry))
            for entry in LEXICON
        ],
        "stop_words": [
            {"term": term} for term in ("THE", "the", "a", "t", "don't", "", None)
        ],
        "track_terms": [{"term": term} for term in TRACK_TERMS],
        "topic_lists": [{"topic": topic, "term": term} for topic, term in TOPIC_LISTS],
    }
