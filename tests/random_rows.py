"""Input tables of random, deliberately corrupted text. All of the data is synthetic."""

import json
import random

from tests import odd_rows

# Delimiters, quotes, escapes, whitespace, symbols and digits that the parsers must distinguish.
TEXT_FRAGMENTS = [
    *" ,\"\\'*#_-.:{}[]\t\r\n\x00\x0b\x1c\x85\xa0 ​　́",
    *"0179aZéÉß²٣漢𝒜😀",
    *[
        " ",
        " ",
        "\n",
        '""',
        "the",
        "apple",
        "apples",
        "ran",
        " mevrin ",
        "good",
        "#velmorik",
        "1000000",
    ],
]

_random = random.Random(11)


def _generate_text(fragment_limit):
    return "".join(_random.choices(TEXT_FRAGMENTS, k=_random.randrange(fragment_limit)))


def _corrupt_text(text):
    """Insert at most one fragment at a random position and delete up to three characters there."""
    position = _random.randrange(len(text) + 1)
    return (
        text[:position]
        + _generate_text(2)
        + text[position + _random.choice([0, 0, 0, 1, 3]) :]
    )


def _generate_rows(n_rows, make_values):
    return [(row_id, *make_values()) for row_id in range(n_rows)]


def _generate_message():
    fields = {
        "created_at": "2024-03-25T10:15:00Z",
        "text": _generate_text(30),
        "quoted": {"text": _generate_text(4)},
    }
    return odd_rows.VISITS[0][1], _corrupt_text(json.dumps(fields, ensure_ascii=False))


def _generate_features_text():
    return _corrupt_text(
        _corrupt_text(
            "".join(
                f"{_random.randrange(30)} 1 2\n" for _ in range(_random.randrange(12))
            )
        )
    )


TABLES = odd_rows.TABLES | {
    "player_lines": _generate_rows(
        1500,
        lambda: ("roster.csv", _corrupt_text(_random.choice(odd_rows.PLAYER_LINES))),
    ),
    "action_lines": [
        ("day.json", _corrupt_text(_random.choice(odd_rows.ACTION_LINES[:8])))
        for _ in range(1500)
    ],
    "feed_messages": _generate_rows(800, _generate_message),
    "posts": _generate_rows(300, lambda: (_generate_text(60), False)),
    "review_lines": _generate_rows(500, lambda: (_generate_text(25),)),
    "dialogue": _generate_rows(
        400,
        lambda: (
            1,
            1,
            _generate_text(5),
            _random.choice(["Zorvik", "Hesko"]),
            f"x y {_generate_text(12)}",
        ),
    ),
    "image_files": [
        *(
            (f"words/{_generate_text(4)}{i}.txt", _generate_features_text())
            for i in range(200)
        ),
        *((f"queries/{i}query.txt", _corrupt_text("set1_a 1")) for i in range(100)),
        ("words/set1_a.txt", "\n\n1\n2\n3\n4"),
    ],
    "visits": odd_rows.VISITS
    + [
        (1000 + i, None, _random.randrange(-(2**63), 2**63), _generate_text(9))
        for i in range(500)
    ],
}
