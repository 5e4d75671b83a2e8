"""Generate small edge-case tables with nulls, ties, duplicates, extreme values and malformed text.

All names and texts, including the corrupted ones, are synthetic.
"""

import json
import random

from tests.support import MIDNIGHT, timestamp_at, days_ago

NAMES = [
    "ann",
    "Ann",
    "ann ",
    "\xa0ANN",
    "bob",
    "b|ob",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
]
NAMES += ["\N{SLIGHTLY SMILING FACE}", "\N{FULLWIDTH TILDE}"]
NAMES += ["o'neil", 'say "hi"', "a,b", " ", *(f"u{number}" for number in range(12))]
AUTHORS = [*NAMES, "", None, *["busy"] * 12]
RUN_DAYS = [days_ago(0), days_ago(0), days_ago(1), days_ago(3), days_ago(16)]
SECONDS = [0, 1, 1800, 1801, 3600, 3601, 5400, 43_200, 84_600, 86_399]
SCORES = [None, None, -3, 0, 1, 1, 9, 10, 10, 250, 2**40]
TYPES = [
    "story",
    "story",
    "story",
    "comment",
    "comment",
    "job",
    "poll",
    "ask",
    "Story",
    None,
]
TITLES = [
    None,
    "",
    "A &amp; B",
    "Ask HN: why?",
    "\xa0 aSK hn:x",
    "Ask HN why",
    "two\nlines",
]
TITLES += ["AS\N{KELVIN SIGN} HN:", "a\N{LATIN SMALL LETTER LONG S}k hn:"]
HTML = [None, None, "", " ", "<p> </p>", "<>", "1<2"]
HTML += ["a &lt; b &gt; c", "&amp;lt;", "&nbsp;x&nbsp;"]
HTML += [
    "<p>It&#x27;s  <i>ok</i>\n&zorv; &amp &#128;",
    "<a\nhref>link</a>",
    "long words " * 4000,
]
URLS = [None, "", "http://", "ftp://site.test"]
URLS += ["HTTPS://WWW.Site.test:80/a", "http://www.www.site.test?x"]
URLS += ["https://site.test#f", " https://site.test", "https://www.", "https://É.test/"]
X_TIMES = [None, "", "bad", "2024-01-15", "2024-01-15T10:00:00", "24-01-15 10:00:00"]
X_TIMES += [
    "2023-02-29 00:00:00",
    "2024-01-15 24:00:00",
    "2024-01-15 10:00:60",
    "0000-1-1 0:0:0",
]
X_TIMES += ["2024-01-15 00:30:00", "2024-01-14 23:59:59", "\xa02024-1-12\t 0:0:1\n"] * 4
X_TIMES += ["2020-7-5 1:2:3", "2024-02-29 12:00:00", "1500-01-01 00:00:00"]
COUNTS = [
    None,
    "",
    "0",
    "-1",
    "-3.9",
    " 12.9 ",
    "12",
    "1e3",
    "1000",
    ".5",
    "1,234",
    "12d",
    "NaN",
]
COUNTS += ["inf", "1e30", "-9223372036854775808", "9223372036854775807", "5000000000"]
FLAGS = [None, "", "True", "False", " TRUE ", "true", "yes", "1"]
TWEETS = [
    None,
    "",
    "hi",
    "#Tag #tag a#no ##two #é",
    "RT @ann: @Ann x@bob @nobody",
    "@u1 @u2",
]
TWEETS += ['line\r\nbreak \\ "quoted" #a#b', *(f"#t{n} @u{n}" for n in range(3, 15))]

CSV_FILES = [
    b"",
    b"\n\r\n",
    b"user_name,date,text\n",
    b"user_name,date,text\nann,2024-01-15 10:00:00,hi",
    b'\r\ntext,user_name,date\r\n"a,""b""\r\n\r\nc",bob,2024-1-2 3:4:5\r\n'
    b"\r\n,,\r\nshort\r\n1,2,3,4\r\n",
    b"user_name,text\nb\xffa\xc3d,\xef\xbf\xbd \xed\xa0\x80\xf0\x9f\x99\x82\xf0\x9f\n"
    b'x"y,"q"r"s\\\n""\n \n',
    b'user_name,user_followers,text\nbusy,77,"never\nclosed,\n',
    b"text,other,text,Date\n1,2,3,4\n5,6\n",
]
BROKEN_BODIES = ["", "null", " null ", "{}", "[]", "7", '"text"', "<html>"]
BROKEN_BODIES += ['{"id": 1', '{"id": 1} x']
BROKEN_CHUNKS = [
    "",
    "null",
    "{}",
    '[{"id": 1}',
    '[{"id": 1}] x',
    "[1]",
    "[null]",
    '["{}"]',
    "[[]]",
]


def generate_edge_case_tables(seed=1):
    """Return edge-case records for every snapshot table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "hn_items": [_make_raw_item(rng, seq) for seq in rng.sample(range(5000), 700)],
        "hn_responses": [
            _make_response(rng, item_id) for item_id in rng.sample(range(4000), 200)
        ],
        "hn_profiles": [_make_profile(rng, name) for name in [*NAMES[::2], "", "busy"]],
        "x_rows": [_make_raw_x_row(rng, seq) for seq in rng.sample(range(5000), 400)],
        "x_files": [
            {"file_id": -index, "source_key": "same.csv", "content": content}
            for index, content in enumerate(CSV_FILES)
        ],
        "batch_manifests": [
            _make_batch(n) | {"total_chunks": rng.randrange(5)} for n in range(2, 28)
        ],
        "landed_chunks": _make_deliveries(rng),
        "stored_posts": _make_stored_posts(rng),
        "stored_users": [
            _make_stored_user(rng, platform, name)
            for platform in ("HackerNews", "X")
            for name in rng.sample([*NAMES, "", "idle"], 18)
        ],
    }


def _make_api_fields(rng, run_day):
    day_start = MIDNIGHT - (days_ago(0) - run_day).days * 86_400
    edge_case_times = [None, day_start - 1, day_start + 86_400, -1, 10**15, -(10**15)]
    return {
        "id": rng.choice([None, 7, 7, 7, *rng.sample(range(-5, 400), 16), 2**50]),
        "time": (
            rng.choice(edge_case_times)
            if rng.random() < 0.2
            else day_start + rng.choice(SECONDS)
        ),
        "type": rng.choice(TYPES),
        "title": rng.choice(TITLES),
        "text": rng.choice(HTML),
        "score": rng.choice(SCORES),
        "url": rng.choice(URLS),
    }


def _make_raw_item(rng, seq):
    run_day = rng.choice(RUN_DAYS)
    fields = _make_api_fields(rng, run_day)
    nearby_id = (fields["id"] or 0) + rng.choice([-3, -2, -1, -1, -1, 0, 1])
    return fields | {
        "seq": seq,
        "run_day": run_day,
        "fetched_at": timestamp_at(seq),
        "by_user": rng.choice(AUTHORS),
        "parent": rng.choice([None, 7, nearby_id, nearby_id, nearby_id]),
    }


def _make_api_object(rng, run_day):
    fields = _make_api_fields(rng, run_day) | {
        "by": rng.choice(AUTHORS),
        "kids": [1, {"time": 0}],
    }
    fields[rng.choice([*fields, "extra", "Type"])] = rng.choice(
        ["12", 12, 1.5, True, {"by": "x"}]
    )
    return {name: value for name, value in fields.items() if rng.random() < 0.95}


def _make_response(rng, item_id):
    run_day = days_ago(item_id < 300)
    body = json.dumps(_make_api_object(rng, run_day), indent=rng.choice([None, 1]))
    if item_id > 600:
        body = body.replace(str(MIDNIGHT - 1), str(MIDNIGHT - 90_000))
    return {
        "item_id": item_id,
        "http_status": rng.choice([*[200] * 8, 503, None]),
        "body": rng.choice([None, *BROKEN_BODIES]) if rng.random() < 0.2 else body,
    }


def _make_profile(rng, username):
    created = rng.choice([None, 0, MIDNIGHT, MIDNIGHT - 1, 10**15])
    return {"username": username, "karma": rng.choice(SCORES), "created": created}


def _make_x_fields(rng):
    return {
        "user_name": rng.choice(AUTHORS),
        "user_created": rng.choice(X_TIMES),
        "user_followers": rng.choice(COUNTS),
        "user_verified": rng.choice(FLAGS),
        "date": rng.choice(X_TIMES),
        "text": rng.choice(TWEETS),
        "is_retweet": rng.choice(FLAGS),
    }


def _make_raw_x_row(rng, seq):
    return _make_x_fields(rng) | {
        "seq": seq,
        "run_day": rng.choice([*RUN_DAYS[:-1], days_ago(5)]),
    }


def _make_batch(batch_id):
    source = "hackernews" if batch_id % 3 else "twitter"
    return {"batch_id": batch_id, "source": source, "run_day": days_ago(batch_id % 2)}


def _make_deliveries(rng):
    deliveries = []
    for delivery_id in rng.sample(range(1000), 110):
        batch = _make_batch(rng.randrange(24))
        is_hn = batch["source"] == "hackernews"
        records = [
            _make_api_object(rng, batch["run_day"]) if is_hn else _make_x_fields(rng)
            for _ in range(rng.randrange(4))
        ]
        body = (
            rng.choice(BROKEN_CHUNKS)
            if rng.random() < 0.15
            else json.dumps(records * 2)
        )
        metadata = {
            "delivery_id": delivery_id,
            "arrived_at": timestamp_at(rng.choice([3599, 3600, 3601])),
        }
        deliveries.append(
            batch | metadata | {"chunk_index": rng.randrange(-1, 4), "body": body}
        )
    return deliveries + deliveries[:15]


def _make_stored_posts(rng):
    posts = {}
    for _ in range(500):
        post_id = str(rng.randrange(320))
        run_day = rng.choice([*RUN_DAYS, days_ago(40)])
        age_days = rng.choice([0, 0, 0, 1, 2, 3, 7, 8, 15, 30])
        post_type = rng.choice(
            [*TYPES[:-1], "job", "tweet", "tweet", "tweet", "retweet"]
        )
        posts[post_id, run_day] = {
            "post_id": post_id,
            "run_day": run_day,
            "author_username": rng.choice(AUTHORS),
            "content_text": rng.choice([*TWEETS, HTML[-1]]),
            "created_at": timestamp_at(
                rng.choice(SECONDS) + rng.choice([0, 0, 0.5]) - age_days * 86_400
            ),
            "post_type": post_type,
            "score": rng.choice(SCORES),
        }
    return list(posts.values())


def _make_stored_user(rng, platform, username):
    return {
        "user_id": f"{platform}-{username}",
        "username": username,
        "platform": platform,
        "karma_score": rng.choice([*SCORES, -(2**63)]),
        "is_verified": rng.choice([None, True, False]),
        "created_at": rng.choice(
            [
                None,
                timestamp_at(-1),
                timestamp_at(0),
                timestamp_at(86_399),
                timestamp_at(86_400),
            ]
        ),
        "followers_count": rng.choice(SCORES),
    }
