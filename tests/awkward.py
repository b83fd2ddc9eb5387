"""Small edge-case tables. All people, posts and intentionally malformed messages are synthetic."""

import json
import random

from tests.support import at, keywords, make_post

_random = random.Random(7)

KEYWORDS = keywords(
    **{
        "Arden": ["Arden", "Mira Arden", "Arden's", "Harbour Bloc"],
        "Ardenne": ["Ardenne", "Harbour Bloc"],
        "Éloy": ["Éloy", "Элой"],
        "O'Bree": ["O'Bree", "Lt. (Res.) Bree", "team_bree"],
        "anna": ["ann"],
        "Unseen": ["Nobody Says This"],
    }
)

TITLES = [
    None,
    "",
    "Arden",
    "ARDEN meets éloy. Arden leaves! Does Éloy?  Nobody knows",
    "A good, fine walk in the garden",
    "Ardenne and ArdenArden",
    "The Harbour Bloc splits #Vote #vote @Desk a#b",
    "O'Bree, O’Bree and TEAM_BREE at https://a.example/#Arden?x=1.",
    "lt. (res.) bree and lt. xres.x bree",
    "ЭЛОЙ 選挙 🙂 cafe\u0301 x² _arden_",
    "annanna ann, plain as usual",
    "\U0001d400arden \U0001d400Bc Mira Arden",
    "Nela Quist visits Port Selm and McKay-Ross",
    "Weather report",
    "It is Mira",
]
LONG_BODY = "long words here. " * 260
BODIES = [
    None,
    "",
    "",
    "Arden said\r\nso.\tTruly... yes \n\n",
    'a "quote" and a \\ and \u00a0',
    LONG_BODY,
]
URLS = [
    None,
    "",
    "/c/politics/1",
    "https://www.a.example/x",
    "https://www.a.example/x",
    "http://a.example",
    "https://WWW.a.example:81?x=1",
    "HTTPS://b.example/",
    "ftp://c.example/?to=https://d.example/e",
    "http://www./",
    "https:///http://e.example f/",
]
RAW_METRICS = [
    "7",
    "-3",
    "+5",
    " 42 ",
    "\t4",
    "4\n",
    "12.7",
    "1.2k",
    "",
    "3000000000",
    "99999999999999999999",
    "٣",
    None,
]
DOMAINS = ["a.example", "A.example", "", None]
SCORES = [None, -4, 0, 0, 1, 5, 5, 90, 3_000_000_000]
ENTITY_IDS = [
    "Arden",
    "Arden",
    "Ardenne",
    "Éloy",
    "O'Bree",
    "arden",
    "Stranger",
    "\uffee",
    "🙂",
    "",
    None,
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "ping",
    "null",
    "17",
    "[]",
    " [ ] ",
    "{}",
    "[null]",
    "[17]",
    "[[]]",
    "[",
    "[] []",
    "[]]",
]
# Injection payloads that close any brackets a parser may wrap around them, then spoof or reopen the wrapper.
EDGE_CASE_PAYLOADS += [
    f"{value}{closing}{suffix}"
    for value in ('{"title":"Arden"}', '[{"ID":"Arden"}]', '["{}"]')
    for closing, reopened in (("]", "[1"), ("}", '{"x":1'))
    for suffix in (',"closed":true} junk', f',"more":{reopened}')
]


def _random_content() -> dict:
    return {
        "title": _random.choice(TITLES),
        "selftext": _random.choice(BODIES),
        "url": _random.choice(URLS),
        "score": _random.choice(SCORES),
        "num_comments": _random.choice(SCORES),
    }


def _generate_submissions() -> list[dict]:
    rows = []
    for post_id in range(-5, 150):
        day = _random.choice([-1, 0, 0, 1, 6, 6, 7, 15])
        hour = _random.choice([0, 0, 2, 6])
        second = _random.choice([-1, 0, 119, 120, 1800, 3601])
        created_at = at(days=day, hours=hour, seconds=second)
        metadata = {
            "created_at": created_at,
            "community": _random.choice(
                ["politics", "politics", "Politics", "", "çafé"]
            ),
            "parent_id": _random.choice(
                [
                    None,
                    None,
                    None,
                    post_id - 1,
                    post_id - 1,
                    post_id + 1,
                    post_id,
                    7,
                    999,
                ]
            ),
        }
        for delay in _random.sample(
            [0, 0.5, 600, 600.000001, 172_800], _random.choice([1, 1, 2])
        ):
            delivery = make_post(
                post_id,
                received_at=created_at + (at(seconds=delay) - at()),
                **metadata,
                **_random_content(),
            )
            rows += [delivery] * _random.choice([1, 1, 1, 2])
    parent_chain = [
        make_post(
            200 + depth,
            f"Link {depth}",
            parent_id=199 + depth if depth else None,
            url=f"http://{depth}.example",
        )
        for depth in range(21)
    ]
    duplicates = [
        make_post(
            300, "Arden again", created_at=at(days=6, hours=2), url="http://a.example"
        )
    ] * 90
    return (
        rows
        + parent_chain
        + duplicates
        + [make_post(301, "Arden", selftext="plain usual " * 5)]
    )


def _generate_readings() -> list[dict]:
    rows = []
    for post_id, created_at in {
        **{row["post_id"]: row["created_at"] for row in SUBMISSIONS},
        900: at(days=3),
    }.items():
        first_fetch = (created_at - at()) // (at(hours=6) - at())
        community = _random.choice(["politics", "politics", "Politics"])
        for fetch_offset in _random.sample(
            range(6), _random.choice([0, 1, 3]) or post_id == 900
        ):
            fetched_at = at(hours=6 * (first_fetch + fetch_offset))
            reading = make_post(
                post_id,
                created_at=created_at,
                fetched_at=fetched_at,
                community=community,
                **_random_content(),
            )
            rows += [reading] * _random.choice([1, 1, 2])
    untagged_posts = [
        make_post(
            901 + day, "Weather", created_at=at(days=day), fetched_at=at(days=day)
        )
        for day in (-3, 11)
    ]
    return rows + untagged_posts


def _generate_messages(values: list, runs: bool = False) -> list[dict]:
    _random.shuffle(values)
    return [
        {
            "msg_id": 1_000 - index,
            "published_at": at(
                days=_random.choice([0, 1, 6, 7, 7]),
                seconds=_random.choice([-1, 0, 0, 5]),
            ),
            "run_id": _random.choice([1, 1, 1, 2, -3]) if runs else None,
            "value": value,
        }
        for index, value in enumerate(values)
    ]


def _sample_fields(**fields: object) -> dict:
    return {name: value for name, value in fields.items() if _random.random() < 0.9}


def _random_post_data(metric_values: list) -> dict:
    content = _random_content()
    upvotes, comments = _random.choices(metric_values, k=2)
    title = content["title"]
    text = content["selftext"]
    url = content["url"]
    return _sample_fields(
        title=title, text=text, url=url, upvotes=upvotes, comments=comments
    )


def _generate_array_payloads(make_element) -> list:
    valid = [
        json.dumps([make_element() for _ in range(_random.randint(1, 6))])
        for _ in range(25)
    ]
    malformed = [valid[0][:-1], valid[1][:30], valid[2] + " x", valid[3][1:-1]]
    malformed += [valid[4][:-1] + ", 3]", valid[5][:-1] + ",]"]
    return valid + valid[:2] + malformed + EDGE_CASE_PAYLOADS


def _record(**fields: object) -> str:
    text = json.dumps(_sample_fields(ID=_random.choice(ENTITY_IDS), **fields))
    return _random.choice([text] * 8 + [text[:-1], text + "}", f"[{text}]", "null"])


def _random_count() -> object:
    return _random.choice(
        [0, 1, 1, 2, 3, 40, -1, 3_000_000_000, 10**20, 2.0, "2", None, True, [1]]
    )


SUBMISSIONS = _generate_submissions()
HOT_POSTS = [
    *[
        serialize(_random_post_data([*RAW_METRICS, 12, -8, 12.5]))
        for serialize in (repr, repr, json.dumps)
        for _ in range(15)
    ],
    r"""{'title': 'Arden\'s "None" \\x41', 'upvotes': 12.70, 'comments': 1e3, 'flair': 'ratio: 1.50, ok'}""",
    r"{'title': 'Arden \xe9\U0001f642\u00e9 \/', 'upvotes': -0, 'comments': +5}",
    r'{"title": "Arden \ud83d\ude42 \/", "extra": {"deep": [1.0, true]}, "upvotes": 99999999999999999999}',
    "{'title': 'Arden', 'text': null}",
    "{'title': 'Arden', 'pinned': True}",
    "{'title': __import__('os').getcwd()}",
    "{'title': 'Arden'} trailing",
    "[{'title': 'Arden'}]",
    "{'title': 'Arden', 'text': 'cut o",
    '{"title": "Arden", "upvotes": NaN}',
    *EDGE_CASE_PAYLOADS,
]
CSV_FILES = [
    'clean_text,sentiment\ngood day,positive\n\n"a, ""b""\r\nc",neutral\n'
    + 'clean_text,sentiment\n"clean_text",sentiment\n,\n',
    "sentiment,id,clean_text\r\nPositive,1, spaced \r\n\r\nneutral \r\n"
    + 'positive,2,x,surplus\r\n,3,""\r\nneutral,4,back\\',
    '"clean_text","sentiment"\nsay "hi",positive\n"closed" tail,neutral\n""\n \n"never closed,positive\nmore\n',
    "clean_text,sentiment",
    "text,sentiment\nlost,positive\n",
    "clean_text, sentiment\nlost,positive\n",
    "",
]
_WORDS_BY_SENTIMENT = {
    "positive": "good fine",
    "neutral": "plain usual",
    "negative": "bad poor",
    "Positive": "bad",
    None: "poor",
}
_LABELS = _random.choices(list(_WORDS_BY_SENTIMENT), k=90)
_ANNOTATION_FIELDS = ("start", "phrase", "kind")
_ANNOTATED = [
    (
        "Arden visits Port Selm",
        [(1, "Arden", "person"), (1, "Arden", "person"), (99, "Port Selm", "place")],
    ),
    (
        "Arden's Plan",
        [
            (None, "Arden", "person"),
            (1, None, "place"),
            (9, "Plan", None),
            (1, "", "place"),
        ],
    ),
    ("nothing here", []),
    ("Arden unread", None),
    (None, [(1, "Arden", "person")]),
    ("", []),
]

TABLES = {
    "tracked_keywords": KEYWORDS,
    "submissions": SUBMISSIONS,
    "post_readings": _generate_readings(),
    "line_messages": _generate_messages(
        [
            f"{_random.choice(TITLES)} {_random.choice(BODIES)}".encode()
            for _ in range(60)
        ]
        + [
            None,
            b"",
            "Arden é".encode()[:-1],
            b"Arden \xed\xa0\x80",
            b"Arden \xc0\x80",
            "Arden \ufffd".encode(),
        ]
    ),
    "hot_post_messages": _generate_messages(HOT_POSTS),
    "line_envelopes": _generate_messages(
        _generate_array_payloads(
            lambda: _sample_fields(
                ID=_random.choice(ENTITY_IDS), line=_random.choice(TITLES)
            )
        )
        + ['["{}"]']
    ),
    "post_envelopes": _generate_messages(
        _generate_array_payloads(
            lambda: _sample_fields(
                ID=_random.choice(ENTITY_IDS), post_data=_random_post_data(RAW_METRICS)
            )
        )
        + [
            '[{"ID": "Arden", "post_data": "gone"}, {"ID": "Only Junk", "post_data": {"upvotes": "x"}}]'
        ]
        + ["[{'ID': 'Arden'}]"]
    ),
    "engagement_snapshots": _generate_messages(
        _generate_array_payloads(
            lambda: _record(
                **{"sum(upvotes)": _random_count(), "sum(comments)": _random_count()}
            )
        ),
        runs=True,
    ),
    "domain_snapshots": [
        *_generate_messages(
            _generate_array_payloads(
                lambda: _record(domain=_random.choice(DOMAINS), count=_random_count())
            ),
            runs=True,
        ),
        {
            "msg_id": 1,
            "run_id": 9,
            "published_at": at(),
            "value": json.dumps(['{"ID": "Arden", "count": 1}']),
        },
        {"msg_id": 2, "run_id": 9, "published_at": at(), "value": '["cut o"]'},
        {
            "msg_id": 3,
            "run_id": 9,
            "published_at": at(),
            "value": '[{"ID": "Arden", "count": 5}]',
        },
    ],
    "labeled_texts": [
        {
            "text_id": text_id,
            "clean_text": title and f"{title} {_WORDS_BY_SENTIMENT[label]}",
            "sentiment": label,
        }
        for text_id, label, title in zip(range(-10, 80), _LABELS, TITLES * 6)
    ],
    "labeled_files": [
        {"file_id": index, "file_name": f"{index}.csv", "content": text}
        for index, text in enumerate(CSV_FILES)
    ],
    "annotated_texts": [
        {
            "text_id": text_id,
            "text": text,
            "marks": spans and [dict(zip(_ANNOTATION_FIELDS, span)) for span in spans],
        }
        for text_id, (text, spans) in enumerate(_ANNOTATED)
    ],
    "prompt_templates": [
        {"template_id": 1, "template": "paragraphs to summarise"},
        {"template_id": 2, "template": None},
        {
            "template_id": 4,
            "template": "Keep $1, {x} and \\.\r\nParagraphs to summarise: old Paragraphs to summarise",
        },
        {"template_id": 3, "template": "Be brief. Paragraphs to summarise"},
    ],
}
