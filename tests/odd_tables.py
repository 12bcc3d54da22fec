"""Small input tables of edge cases. All content, including chat turns and corrupted lines, is synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phrasemill.sources.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\u00a0\u3000",
    "\u0085",
    "\t\r\n",
    "nan",
    "NULL",
    "007",
    "the",
    "!!",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "#tag",
    "﻿mark",
    "a\x00b",
    "one\rtwo",
    "one\r\ntwo\n",
    " padded ",
    'say "hi", ok\\',
    "[1, 'x']",
    "line end",
    "The's 1's x² ²³ ½½ ①② ٢٣ it's ITS",
    "can't... won't--'cause 1,250 at 7:30: fine.",
    "U.S. wins..",
    "n't '' dogs' .",
    "flo flos floss flosss Flos FLOS",
    "s's s's as",
    "re\u0301sume\u0301 naïve Straße",
    "𝒜𝒜 𠀀𠀁 :-) 👍🏽 ❤\ufe0f “quoted”",
    "snake_case __ a_b",
    "very " * 40,
    "x" * 90 + " " + "y" * 70,
    "${spark.app.name} $1 \\1",
]
WORDS = """storm storms Storm STORM Storms flood Floods river banks bank Bank running ran runs saw studies news class
    classes council's Council the The of and a in 2024 12 , . ! :) 😀 well-known generously dying""".split()
PHRASES = [
    "New York",
    "new yorks",
    "prime minister",
    "Prime Ministers",
    "interest rate cut",
    "ice cream",
]
STOPWORDS = ["the", " of\t", "and\r", "", "In", "a", "a", "it's"]
SPEAKERS = ["user", "bot", "", None]
KINDS = ["prose", "segmented", "script"]
DATES = [
    20231130,
    20231201,
    20231231,
    20240105,
    20240229,
    20240231,
    20240312,
    20240601,
    20231301,
    0,
    -150,
    99999999,
    None,
]

FEED_LINES = [
    "",
    " ",
    ",,",
    '"","",""',
    "20240101,plain,007",
    '"20240101","quoted, with comma","0e12"',
    '1,"say ""hi""",x',
    '1,stray"quote,x"',
    '1,"open,x',
    '1,"closed"tail,x',
    "1,two",
    "1,too,many,fields",
    "1,trailing,x,",
    "+1,sign,x",
    "-1,sign,x",
    " 1,space,x",
    "1.0,float,x",
    "2147483647,largest,x",
    "2147483648,too large,x",
    "0000000000007,zeros,x",
    "١٢,other digits,x",
    "publish_date,headline_text,headline_id",
    "2,back\\,slash\\",
    "3,nan,NULL",
    "4,\u00a0,blank",
    "5,lone\rreturn,x\r",
    '6,"""",""""',
    "7,line\u2028separator,x\u0085",
    '8, "leading space",x',
]


def write_edge_case_tables(output_dir):
    rng = random.Random(7)

    def make_text(max_words):
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_TEXTS)
        return " ".join(rng.choices(WORDS + PHRASES * 2, k=rng.randint(1, max_words)))

    def make_timestamp():
        offset = timedelta(
            days=rng.choice([0, 3, 4, 75, 76]), hours=rng.choice([0, 12, 23])
        )
        return datetime(2023, 12, 28, tzinfo=UTC) + offset

    # Simulate skew: a third of the headline records share one id, and a third of the messages one text and one chat.
    ids = [None, "", " ", "007", "7", "é", "𝒜", "￮", *(f"h{i}" for i in range(300))]
    headlines = [
        (
            rng.choice(["hot", *rng.sample(ids, 2)]),
            rng.choice(DATES),
            make_text(7),
            make_timestamp(),
        )
        for _ in range(900)
    ]
    old_timestamp = datetime(2023, 1, 1, tzinfo=UTC)
    headlines += [
        (f"odd{i}", 20240105, text, old_timestamp)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    messages = [
        *EDGE_CASE_TEXTS,
        *(
            rng.choice(["Anything else today?", make_text(6), make_text(3)])
            for _ in range(400)
        ),
    ]
    utterances = [
        (
            i - 5,
            rng.choice([1, i // 4, i // 5]),
            rng.choice(SPEAKERS),
            make_timestamp(),
            message,
        )
        for i, message in enumerate(messages)
    ]
    bodies = [
        *EDGE_CASE_TEXTS,
        "𠀀/ 𠀀𠀁/ \u3000山川\r\n/ 的话/ The/ the//",
        *(make_text(300) for _ in range(20)),
    ]
    file_names = [
        "a.csv",
        "_hidden.csv",
        "ü +%20/x:y.csv",
        "12.csv",
        "left.csv.tmp",
        "UPPER.CSV",
    ]
    feed = [
        (name, i, line)
        for name in file_names
        for i, line in enumerate(rng.sample(FEED_LINES, len(FEED_LINES)), 1)
    ]
    feed += [("header-only.csv", 1, "publish_date,headline_text,headline_id")]
    feed += [("gaps.csv", 3, "9,late,x"), ("gaps.csv", 7, "?")]
    weights = [None, 0.0, -1.0, 1.0, 2.5, float("nan"), float("inf")]

    tables = {
        "headlines": headlines + headlines[:60],
        "feed_lines": rng.sample(feed, len(feed)),
        "utterances": utterances + rng.sample(utterances, 80) + utterances[:1] * 50,
        "text_files": [
            (50 - i, "f.txt", KINDS[i % 3], body) for i, body in enumerate(bodies * 2)
        ],
        "word_weights": [
            (
                rng.randint(1, 30),
                rng.choice([None, "", " a", "A", "a"]),
                rng.choice(weights),
            )
            for _ in range(150)
        ]
        + [(0, f"w{i}", float(i % 7)) for i in range(300)],
        "stopword_lists": [
            *(
                (name, entry)
                for name in ("cloud", "topic", "ngram")
                for entry in STOPWORDS
            ),
            ("extra", "RIVER"),
            ("extra", "the"),
            ("segment", "的话"),
            ("segment", "the"),
            ("12", "'\\${x}"),
            ("", "nameless"),
        ],
        "verb_forms": [
            ("ran", "run"),
            ("ran", "run"),
            ("saw", "see"),
            ("saw", "saw"),
            ("running", "ran"),
            ("news", ""),
        ],
        "word_groups": [
            (2, "red", ["storm", None, "storm"]),
            (1, "blue", ["storm", "River"]),
            (3, "pink", None),
            (4, "teal", []),
        ],
        "replace_rules": [
            (3, "", "never"),
            (2, "New York", "$1 \\N.Y."),
            (1, "\r\n", "\n"),
            (5, "storm", "stormstorm"),
            (4, ".", ""),
        ],
        "documents": [
            (i, body, rng.choice(["en", "EN", "", None]))
            for i, body in enumerate(bodies)
        ],
        "conversations": [
            (rng.choice([1, i // 3]), body) for i, body in enumerate(bodies)
        ]
        * 2,
    }
    write_tables(output_dir, tables)


def write_tables(output_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
