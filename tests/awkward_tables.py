"""Small tables of edge-case rows. All content, including the corrupted lines and files, is synthetic test data."""

import math

import numpy as np

from tests.helpers import encode_png

BIG_ID = 2**62 + 1


def build_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "viewers": viewers(),
        "movies": movies(),
        "genres": [
            ("Farce", 2),
            ("Caper", 0),
            ("Ghost Story", 1),
            ("", None),
            ("Far Off", 2**40),
            ("Before", -1),
        ],
        "ratings": ratings(rng),
        "page_records": page_records(rng),
        "sparse_examples": list(enumerate(sparse_lines())),
        "hourly_rentals": hourly_rentals(rng),
        "face_files": face_files(rng),
        "posts": posts(),
        "feed_lines": feed_lines(),
        "embeddings": embeddings(rng),
    }


def viewers():
    occupations = [
        "cook",
        "Cook",
        "cook ",
        "",
        None,
        "écrivain",
        "\U0001f3ac",
        "￮",
        "cook",
    ]
    ages = [0, 117, None, 30, 30, 39, 78, -3, 57]
    return [
        (BIG_ID - n, ages[n], ("F", "", None)[n % 3], job, f"0{n % 4}")
        for n, job in enumerate(occupations)
    ]


def movies():
    return [
        (1, "Up (a b) (1995)", "01-Jan-1995", [1, 0, 1]),
        (1, "Up (a b) (1995)", "01-Jan-1995", [1, 0, 1]),
        (2, "X (V) (1990)", "1990", [0, None, 2, 1]),
        (3, " none  at all ", "unknown", None),
        (4, None, None, []),
        (5, "", "01-Jan-1900", [0, 1]),
        (6, "(1999)", "02-Feb-1999", [1, 1, 1, 1, 1]),
        (7, "\U0001f3ac\U0001f3ac Été \t\x0b(é) \n(x_1) tail", "1994-03-07", [0]),
        (8, "Up Up\nup (1995)", "199\n", [1]),
        (9, "Up ()", "-199", [1]),
        (BIG_ID, '"Quoted" (1970)', "01-Jan-0970", [0, 0, 1]),
    ]


def ratings(rng):
    def make_rating(user_id, movie_id):
        return (
            user_id,
            movie_id,
            int(rng.integers(1, 6)),
            int(rng.integers(-200_000, 200_000)),
        )

    hot_key_rows = [
        make_rating(701, int(movie_id))
        for movie_id in rng.choice([1, 2, 2, 2, 3, 567], 21_000)
    ]
    normal_rows = [
        make_rating(int(rng.integers(780, 800)), int(rng.integers(1, 25)))
        for _ in range(300)
    ]
    edge_cases = [
        (789, 1, None, 5),
        (789, BIG_ID, 5, None),
        (789, BIG_ID, 5, None),
        (BIG_ID, 4, 9, 0),
        (-5, -1, None, None),
    ]
    return hot_key_rows + normal_rows + edge_cases


def page_records(rng):
    def make_features(first_value):
        return [
            first_value,
            '"0.1"',
            *(f'"{value:.1f}"' for value in rng.normal(size=20)),
        ]

    records = []
    for page_id in range(60):
        label = int(rng.integers(2))
        category = ('"news"', "news", '"?"', None, ' "Arts"', '""')[rng.integers(6)]
        records.append(
            (
                page_id,
                category,
                make_features(f'"{label + rng.normal():.2f}"'),
                f'"{label}"',
            )
        )
    first_values = ['"?"', '""8.7E-05""', " +1. ", '".5"', '"-0"', '1"2']
    first_values += [" ?", "", None, "NaN", "1e999", "1d", "0x1p3", "1\n"]
    records += [
        (100 + n, "news", make_features(value), "1")
        for n, value in enumerate(first_values)
    ]
    records += [
        (200 + n, "news", make_features("1"), label)
        for n, label in enumerate([None, '"?"', " 1", "1.0", "2"])
    ]
    return records + [
        (300, "short", make_features("1")[:-1], "0"),
        (301, "long", [*make_features("1"), "1"], "0"),
        (302, "none", None, "0"),
        (303, "only here", ["?"] * 22, "0"),
        (BIG_ID, *records[0][1:]),
    ]


def sparse_lines():
    valid = [
        "1 3:40 17:255",
        "  0.0   1:0  2:-1.5e2 ",
        "1",
        "-2.5 007:1",
        "0 2147483647:1",
        "1 3:40 17:255",
        "+1 5:.5",
    ]
    skipped = [None, "", "   ", "# note", "  # 1 2:3"]
    invalid = [
        "3:4 5:6",
        "1 3:",
        "1 0:7",
        "1 5:1 3:1",
        "1 5:1 5:2",
        "1 2147483648:1",
        "1 2:NaN",
        "1 2:1e999",
        "1\t2:3",
    ]
    return (
        valid
        + skipped
        + invalid
        + ["1e999 2:3", "1 2:3:4", "1 -2:3", "1 2:3\n", "1 2:3 # note"]
    )


def hourly_rentals(rng):
    def make_row(record_id, cnt, weather=1, wind=0.2):
        return (
            record_id,
            *rng.integers(0, 3, 7).tolist(),
            weather,
            *rng.random(3).round(2).tolist(),
            wind,
            cnt,
        )

    normal_rows = [
        make_row(record_id, int(rng.integers(1, 300))) for record_id in range(0, 160, 2)
    ]
    edge_cases = [
        make_row(1, 0),
        make_row(3, -4),
        make_row(5, None),
        make_row(7, 9, weather=None),
        make_row(9, 12, weather=-40),
    ]
    invalid_wind_rows = [
        make_row(11, 5, wind=math.nan),
        make_row(13, 5, wind=math.inf),
        make_row(15, 5, wind=None),
    ]
    return (
        normal_rows
        + edge_cases
        + invalid_wind_rows
        + [make_row(-17, 997), (BIG_ID, *normal_rows[0][1:])]
    )


def face_files(rng):
    shapes = [(9, 7, 3), (9, 7, 3), (1, 1, 1), (60, 51, 1), (5, 80, 4), (12, 1, 3)]
    contents = [encode_png(rng.integers(0, 256, shape)) for shape in shapes]
    contents += [contents[0], None, b"", b"<html>no picture</html>", contents[3][:900]]
    paths = [
        f"file:/faces/{'Ann' if n % 3 else 'ann'}/{n}.png"
        for n in range(len(contents) - 2)
    ]
    return list(zip(["loose.png", "s3://bucket/file:/x.png", *paths], contents))


def posts():
    texts = {
        "train/ice.hockey/0": "1 2 3 lonely",
        "train/ice.hockey/1": "Puck PUCK puck, the goal! you do  we\tskate x 4u cafés \u212aelvin ",
        "train/ice.hockey/2": "goal skate_board __ you cafÉ elvin",
        "train/ice.hockey/3": "goal skate_board __ you cafÉ elvin",
        "train/comp.graphics/4": "pixel pixel\r\nshader you " + "long" * 3000,
        "train/comp.graphics/5": None,
        "train/compXgraphics/6": "shader investment Investment",
        "train/baseball/7": "",
        "train/baseball/8": "bat bat \U0001f3ac",
        "train/Alone/9": "you",
        "test/ice.hockey/10": "puck lonely unseen unseen",
        "test/new.topic/11": "pixel shader",
        "test/baseball/12": None,
        "Train/baseball/13": "bat lonely",
    }
    return [(f"file:/posts/{path}", text) for path, text in texts.items()] + [
        ("a/b", "short path"),
        ("bare", "goal"),
    ]


def feed_lines():
    rental_line = "7,1997-01-01,1,0,1,0,0,3,1,1,0.27,0.28,0.35,0.08,7,24,31"
    lines_by_feed = {
        "ratings": [
            *(
                "1\t2\t3\t4",
                "1\t2\t3\t4",
                "-007\t9223372036854775807\t\t\textra",
                "1\t2\t3",
                "\t2\t3\t4",
            ),
            *(
                "+1\t2\t3\t4",
                "1\t2\t2147483648\t4",
                "1\t9223372036854775808\t3\t4",
                "1\t2\t 3\t4",
                "1\t2\t3.0\t4",
            ),
            *("١\t2\t3\t4", "1\t2\t3\t4 ", " "),
        ],
        "viewers": [
            '1|24|M| "cook"|00123|more',
            "2||||",
            "3|x|F|cook|1",
            "4|5|F|cook",
            "id|age|sex|job|zip",
        ],
        "movies": [
            "1|Up (1995)|1995|||0|1",
            "2||||",
            "3|X|1995|||",
            "4|X|1995|||01",
            "5|X|1995|",
            '"6"|X|1995|||1',
        ],
        "rentals": [
            *(rental_line, rental_line + ",", rental_line[:-3], "8" + "," * 16),
            *(rental_line.replace("0.27", value) for value in ("-1E-2", "inf", " 1")),
        ],
    }
    return [
        (feed, f"{feed}.txt", line)
        for feed, lines in lines_by_feed.items()
        for line in [*lines, None, ""]
    ]


def embeddings(rng):
    vectors = rng.integers(-9, 10, (40, 64)).astype(float)
    vectors[[5, 7, 9, 12]] = vectors[3]
    vectors[[20, 21]] = 0
    rows = [
        (n - 4, vector.tolist(), (0, 1, 7, None)[rng.integers(4)])
        for n, vector in enumerate(vectors)
    ]
    invalid = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([1.0] * 63 + [x] for x in (None, math.nan, -math.inf)),
    ]
    return (
        rows
        + [(100 + n, vector, 1) for n, vector in enumerate(invalid)]
        + [(BIG_ID + 1, [0.5] * 64, 99)]
    )
