"""Small input tables of edge-case rows. All data, including the malformed records, is synthetic."""

import json
import math
import random

from kinsift.sources.players import FIELDS
from tests.support import utc

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

_random = random.Random(7)
_WORDS = (
    "apple berry cedar delta ember fjord grove heron ivory jolly karma lemon".split()
)


def _add_row_ids(records, start=0):
    return [(start + 3 * i, *record) for i, record in enumerate(records)]


def _make_player_line(**overrides):
    defaults = dict.fromkeys(FIELDS, "7") | {
        "short_name": "A. Ana",
        "nationality": "Zed",
        "club": "Alpha",
        "age": "31",
    }
    return ",".join((defaults | overrides).values())


def _make_message(text, created_at="2024-03-25T10:15:00Z"):
    return json.dumps({"created_at": created_at, "text": text})


def _make_vector(*prefix):
    return [*prefix, *(float(_random.randrange(4)) for _ in range(128 - len(prefix)))]


def _make_features_text(*word_ids):
    return "1000000\n3\n" + "".join(
        f"{word_id} 1 2 0.1 0.2 0.3\n" for word_id in word_ids
    )


PLAYER_LINES = [
    ",".join(FIELDS),
    _make_player_line(),
    _make_player_line(),
    _make_player_line(
        short_name='"Bo, ""the Bold"""', club='"Alpha"', player_positions='"ST, CF"'
    ),
    _make_player_line(age="999999999", value_eur="999999999", club="Varnhold Rovers"),
    _make_player_line(age="-5", value_eur="-999999999", club="Varnhold Rovers "),
    _make_player_line(
        age="1000000000", value_eur="2.5M", height_cm=" 180", weight_kg="+70"
    ),
    _make_player_line(age="٣٦", club="", nationality="", value_eur=""),
    _make_player_line(club='""', nationality="", short_name=" spaced\t"),
    _make_player_line(club="Varnhold Rovers", nationality="😀", value_eur="n/a"),
    _make_player_line(club="￮", nationality="￮", value_eur="n/a"),
    _make_player_line(preferred_foot='"Left'),
    _make_player_line(preferred_foot="Left,extra"),
    _make_player_line(preferred_foot=""),
    _make_player_line()[:20],
    '"player_id",cut',
    ",".join(FIELDS),
    "",
]

ACTION_LINES = [
    '{"time":1711324800,"action":"Open"}',
    '{"time":1711324800,"action":"Open"}',
    '{"action": "Open", "time": "2024-03-25T00:59:59Z"}',
    '{"time":"2024-03-31T23:00:00Z","action":"Close "}',
    '{"time":"2024-04-06T16:40:00Z","action":""}',
    '{"time":-1,"action":"caf\\u00e9"}',
    '{"time":1711328400,"action":null,"retry":{"time":3,"action":"x"}}',
    '{"time":1711328401}',
    '{"time":"1711328401","action":"Open"}',
    '{"time":1711328401.5,"action":"Open"}',
    '{"time":"2024-02-30T00:00:00Z","action":"Open"}',
    '{"time":99999999999999999,"action":"Open"}',
    '{"time":null}',
    "{}",
    '{"time":1711324800,"action":"Op',
    '{"time":1711324800,"action":"Open"} and more',
    '{"time":1711324800},{"time":1711324800}',
    "{'time':1711324800}",
    '[{"time":1711324800}]',
    "null",
    "",
]

PAYLOADS = [
    _make_message("#velmorik #a #a  x#y"),
    _make_message("#VELMORIK, 😀 #b\n#c"),
    _make_message("#velmoriko #velmorik_ #velmorik7 #velmoriké"),
    _make_message("late #velmoriko #velmorik", "2024-03-22T23:59:59Z"),
    _make_message("#velmorik undated", "yesterday"),
    _make_message(" ".join(f"#t{i}" for i in range(12))),
    _make_message(""),
    _make_message(None),
    _make_message(["#velmorik"]),
    json.dumps({"text": "plain", "quoted": {"text": "#velmorik"}}),
    _make_message("#velmorik cut")[:-1],
    " ",
]

QUOTING_PAYLOADS = [
    json.dumps({"text": text, "quoted": quoted})
    for text, quoted in [
        ("apple berry cedar", {"text": "The CEDAR, berry  apple apple!"}),
        ("apple berry cedar", {"text": "apple berry delta"}),
        ("apple berry", {"text": "the ..."}),
        ("the", {"text": ["apple berry"]}),
        ("ember", '{"text": "apple berry"}'),
        ("ember", [{"text": "apple berry"}]),
    ]
]

POST_TEXTS = [
    "Apples apple berry, cedar the 42 ab",
    None,
    "",
    " \n\t\r\n",
    "?! 123",
    "APPLE ber-ry cedar\u0085delta it's",
    "ran running better saw wi5ldly Mevrin ledrin moglai",
    "café café 漢字語 𝒜𝒷𝒸𝒹𝑒𝒻😀x ²³½ a_b_c",
    "\n\none\ntwo\r\n \r\n\nthree\n\n \n",
    "apple " * 300 + "berry",
    *["the notice stays the same"] * 14,
    *(" ".join(_random.choices(_WORDS, k=_random.randrange(1, 9))) for _ in range(60)),
]

DIALOGUE = [
    ("Zorvik", "It's the  apple, the BERRY!"),
    ("Zorvik ", "apple berry"),
    ("zorvik", "apple berry"),
    (None, "apple berry"),
    ("Hesko", None),
    ("Hesko", ""),
    ("Hesko", "the ..."),
    ("Odrane", ' "quoted", back\\slash\r\nnext — 7 😀 '),
    *(
        (speaker, "Apple berry cedar!")
        for speaker in ["Zorvik", "Hesko", "Tavrila"] * 6
    ),
    *(
        (
            _random.choice(["Zorvik", "Plimmet"]),
            " ".join(_random.choices(_WORDS[:7], k=_random.randrange(1, 7))),
        )
        for _ in range(60)
    ),
]

VISITS = [
    (SMALLEST, utc(2024, 3, 25), SMALLEST, ""),
    (-1, None, -1, "https://a.example/😀"),
    (0, utc(2024, 3, 31, 23, 59, 59, 999999), 0, "https://a.example"),
    (1, utc(2024, 4, 1), 0, "https://a.example/"),
    (2, utc(2024, 4, 1), 0, "HTTPS://a.example"),
    (3, utc(1969, 12, 31, 23, 30), 4294967291, "x\n" * 1500),
    (4, utc(2024, 4, 2), None, None),
    (LARGEST, utc(2024, 4, 2), LARGEST, "https://a.example"),
    *(
        (
            10 + n,
            utc(2024, 3, 29 + n % 3, n % 24),
            5 if n % 3 else n,
            f"https://b.example/{n % 7}",
        )
        for n in range(90)
    ),
]

_DUPLICATE_VECTOR = _make_vector()

TABLES = {
    "player_lines": _add_row_ids(("roster.csv", line) for line in PLAYER_LINES),
    "action_lines": [
        (f"file-{i % 2}.json", line) for i, line in enumerate(ACTION_LINES)
    ],
    "feed_messages": (
        _add_row_ids((utc(2024, 3, 25), text) for text in PAYLOADS + QUOTING_PAYLOADS)
        * 2
    )[1:],
    "posts": _add_row_ids(
        ((text, (True, None, False)[n % 3]) for n, text in enumerate(POST_TEXTS)),
        start=-5,
    ),
    "review_lines": _add_row_ids(
        (line,)
        for line in [
            "The GOOD the. bad  it's -- odd*5*Kettle",
            "good\tgood “bad” 😀 flat*with*star*1*Kettle",
            "good good*5",
            "only text",
            "*3*",
            " *3*kettle ",
            "",
            "",
        ]
    ),
    "dialogue": _add_row_ids(
        ((1, None, "One, two", *line) for line in DIALOGUE), start=140
    ),
    "image_files": [
        ("words/set1_a.txt", _make_features_text(1, 2, 2, 3, 1000000)),
        (
            "words/set1_b.txt",
            "7\r\n8\r\n\t 1\t0\r\n \r\n002 0\r\n3\r\n0 0\n1000001 0\n-4 0\n5x 0\n٣ 0\n99999999999\n9",
        ),
        ("words/set1_quarter.txt", _make_features_text(1, 2, 50, 51, 52, 53)),
        ("words/set1_empty.txt", ""),
        ("words/set1_header.txt", "5\n6"),
        ("words/ab.txt", _make_features_text(77)),
        ("words/set1_a.txt.bak", _make_features_text(1)),
        *(
            (f"words/set1_copy{i}.txt", _make_features_text(3, 2, 1, 4))
            for i in range(8)
        ),
        ("queries/a_query.txt", "set1_a 1 2 3 4"),
        ("queries/b_query.txt.bak", "\r\n\tset1_a\r\n"),
        ("queries/blank_query.txt", " \n"),
        ("queries/lost_query.txt", "set1_lost 1"),
        ("queries/query.txt", "set1_empty"),
        ("queries/c_QUERY.txt", "set1_b"),
    ],
    "base_vectors": _add_row_ids(
        (vec,)
        for vec in [
            [],
            _make_vector()[:-1],
            _make_vector() + [0.0],
            *(
                _make_vector(value)
                for value in (None, math.nan, math.inf, -math.inf, 0.5, -3.0, 1e30)
            ),
            *[[0.0] * 128] * 2,
            *[_DUPLICATE_VECTOR] * 40,
            *(_make_vector() for _ in range(80)),
        ]
    ),
    "query_vectors": _add_row_ids(
        (vec,)
        for vec in [
            _DUPLICATE_VECTOR,
            _DUPLICATE_VECTOR,
            [0.0] * 128,
            _make_vector(),
            _make_vector(math.nan),
            [1.0],
        ]
    ),
    "visits": VISITS,
    "list_lines": _add_row_ids(
        [
            *(
                ("stop_words.txt", line)
                for line in ["the", "the \t", "it's ", "", " lemon", "back\\"]
            ),
            *(
                ("popular_urls.txt", line)
                for line in [
                    "https://a.example ",
                    "https://b.example/1",
                    "  ",
                    "unvisited",
                ]
            ),
            *(
                ("searches.txt", line)
                for line in ["APPLES apple berry?", "the", "", "unknown", "run", "run"]
            ),
        ]
    ),
    "lexicon": [
        ("apples", "NNS", {"noun": "apple"}, None),
        ("ran", "VBD", {"verb": "running"}, None),
        ("running", "VBG", {"verb": "run", "noun": "runner"}, None),
        ("better", "JJR", {"adjective": "good", "adverb": "well"}, None),
        ("saw", None, {"noun": "hand-sa9w of the", "verb": "see"}, None),
        ("cedar", "RB", {"noun": "tree"}, None),
        ("good", "JJ", None, 1.9),
        ("bad", "JJ", None, -2.5),
        ("odd", "JJ", None, math.nan),
        ("flat", "JJ", None, 0.0),
    ],
}
