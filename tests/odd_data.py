"""Small test datasets in which nearly every row is an edge case.

All data is synthetic, including the ticket messages, review texts and deliberately corrupted
files. Values are drawn from short lists, so duplicate keys and timestamp ties are common.
"""

import json
import random
from datetime import date, datetime, timedelta

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "Ёж 🦔",
    "～",
]
EDGE_CASE_ISO_TIMES = [
    None,
    "",
    "n/a",
    "2024-02-30T10:00:00Z",
    "2024-03-10T24:00:00Z",
    "2024-03-10T10:00:60Z",
    "2024-03-10 10:00:00",
    " 2024-03-10T10:00:00Z",
    "2024-03-10T10:00:00Z\n",
    "2024-03-10T10:00:00.1234567Z",
    "2024-03-10T02:30:00",
    "2024-03-10T23:59:59.999999-05:00",
    "2024-03-11T00:10:00.5+05:30",
    "1969-12-31T23:59:59.25Z",
    "2024-01-01T00:00:00Z",
]
EDGE_CASE_DAY_FIRST_TIMES = [
    None,
    "",
    "31-02-2024 10:00",
    "2024-02-11 08:15",
    "12-02-24 10:00",
    "12-02-2024 24:00",
    " 12-02-2024 10:00",
    "1-1-2000 0:0",
    "10-03-2024 02:30",
]
PAGES = [
    *("/home", "/home", "/cart", "/checkout", "/order_confirm"),
    *("/products", "/products/", "", None),
    *(
        f"/products/{product_id}"
        for product_id in (1, 2, 3, 7, "07", "0007", 1234, "x", "٣")
    ),
]
PRODUCTS = [
    "prod_001",
    "prod_002",
    "prod_007",
    "prod_0007",
    "prod_1234",
    "PROD_001",
    "",
    None,
]
USERS = ["user_001"] * 4 + ["user_002", "user_003", "user_001 ", "User_001", "", None]

NUTRITION_BODIES = [
    None,
    "",
    "<nutrition/>",
    "<nutrition><food><name>cut off</name></food>",
    "<nutrition><food><name>rubbish follows</name></food></nutrition>x",
    "<nutrition><food><name>&nope;</name></food></nutrition>",
    "<nutrition><food/><food/><Food><name>other case</name></Food></nutrition>",
    """<?xml version="1.0" encoding="UTF-8"?>
    <nutrition>
      <food>
        <name>\u00a0Oat &amp; "rye", <![CDATA[<b>]]><!-- note -->&#1071; <i>inner</i>tail</name>
        <name>second</name><mfr>two&#13;&#10;lines</mfr>
        <serving units=" g ">1.50</serving><serving units="ml">9</serving>
        <calories total="120"/><calories fat="7"/>
        <sodium>n/a</sodium><carb>-3</carb><fiber>2.</fiber><protein>4.5</protein>
        <total-fat>3</total-fat><cholesterol>5</cholesterol>
        <vitamins><c>2</c></vitamins><vitamins><a>1</a></vitamins>
      </food>
      <withdrawn><food><name>nested</name></food></withdrawn>
      <daily-values><protein>50</protein><total-fat>0</total-fat></daily-values>
      <daily-values><cholesterol>300</cholesterol></daily-values>
      <food><name>b</name><calories total="9"/></food>
      <food><name>a</name><calories total="9.0"/></food>
    </nutrition>""",
]
PET_BODIES = [
    None,
    "",
    "null",
    "[]",
    '{"pets": {"name": "not a list"}}',
    '{"pets": [{"name": "cut off"}',
    '{"pets": [{"name": "rubbish follows"}]} x',
    '{"pets": [{"name": "two"}]}, {"pets": []}',
    "{'pets': [{'name': 'single quotes'}]}",
    '{"pets": [{"birthYear": NaN}]}',
    '{"Pets": [{"name": "other case"}]}',
    '{"pets": [{"name": "lost"}], "pets": [{"name": "a", "name": "b", "Name": "c"}, 5, null, {}]}',
    json.dumps(
        {
            "pets": [
                {
                    "name": text,
                    "species": " CAT\u2003",
                    "favFoods": [text, "Fish", "fish ", "a;b"],
                }
                for text in EDGE_CASE_TEXTS
            ]
            + [
                {"species": 7, "favFoods": ["x"], "birthYear": "2019", "photo": None},
                {"species": "Кот", "favFoods": "text", "birthYear": 2019},
                {"species": "КОТ", "favFoods": [None, "РЫБА", 5], "birthYear": 10**25},
            ]
        },
        indent=2,
    ),
]
SENSOR_BODIES = [
    None,
    "",
    "\n\r\n",
    "id,temp",
    '"id,temp\nr1,20\n',
    'temp,"out/in",id,extra\r\n\r\n+21, in ,"a ""b"", c",1.5\r\ntemp,"out/in",id,extra\r\n,,,\r\n',
    "\nid,room_id/id,noted_date,temp,out/in\nr1,Зал,x,2147483648,In\nr2,a,b,-2147483648,\n"
    'r3,"open,b,1,In\nr4,a,b, 1,In\nr5,a,b,١,In\nr6,a\nr7,a,b,1,In,long\n \n'
    'r8,5" pipe,"",1234567890123456789,"In"\nr9,"a"b,c,"7",In',
]
EVENT_LINES = [
    None,
    "",
    "null",
    "[{}]",
    '"text"',
    "{}",
    ' {"event_id": "padded"} ',
    '{"event_id": "cut',
    '{"event_id": "a"} {"event_id": "b"}',
    '{"event_id": "a"}]',
    '{"event_id": "a"}, 1',
    '{"details": {"amount": NaN}}',
    '{"event_id": 5, "event_id": "last counts", "Event_Id": 1}',
    '{"event_id": "\\u0416\\n", "timestamp": null, "details": null}',
    '{"timestamp": 1700000000}',
    '{"details": []}',
    '{"details": {"amount": "9.5"}}',
    '{"details": {"amount": 7, "code": -2147483648, "page": "{"}}',
    '{"details": {"amount": 1e2, "code": 2147483648}}',
    '{"details": {"amount": 0.1, "code": 404.0}}',
    '{"details": {"amount": 12345678901234567890123, "query": true}}',
    '{"a.b": 1, "a": {"b": 2, "c": {"d": {"e": [{"f": 1}], "g": {}}}}, "line_id": "x"}',
    '{"": {"": 1}, "big": 1'
    + "0" * 45
    + ', "wide": 100000000000000000000.0, "only_null": null}',
]


def make_edge_case_datasets(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every dataset. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_iso_timestamp() -> str | None:
        if rng.random() < 0.2:
            return choice(EDGE_CASE_ISO_TIMES)
        day_offset = timedelta(days=choice([-20, -14, -3, 0, 0, 0, 0, 1, 2, 7]))
        timestamp = (
            datetime(2024, 3, 9, 22)
            + day_offset
            + timedelta(minutes=10 * rng.randrange(30))
        )
        return f"{timestamp.isoformat()}Z"

    def random_reading_timestamp() -> datetime:
        return datetime(2024, 2, 9) + timedelta(
            days=choice(range(12)), hours=choice([0, 1, 9, 23])
        )

    def random_day_first_timestamp() -> str | None:
        if rng.random() < 0.1:
            return choice(EDGE_CASE_DAY_FIRST_TIMES)
        return f"{random_reading_timestamp():%d-%m-%Y %H:%M}"

    def random_list(values: list, max_length: int) -> list | None:
        return (
            None
            if rng.random() < 0.1
            else [choice(values) for _ in range(rng.randint(0, max_length))]
        )

    def random_key(prefix: str, cardinality: int) -> str | None:
        edge_case_keys = [
            None,
            "",
            f"{prefix}1 ",
            f"{prefix}1",
            f"{prefix}1",
            f"{prefix}'1",
        ]
        return (
            choice(edge_case_keys)
            if rng.random() < 0.3
            else f"{prefix}{rng.randrange(cardinality)}"
        )

    def add_duplicates_and_ids(rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + rng.sample(rows, len(rows) // 10)
        documents = [
            (index * 7 - 50, *row) for index, row in enumerate(rows_with_duplicates)
        ]
        return rng.sample(documents, len(documents))

    def random_reading(timestamp: object) -> tuple:
        room = choice(["Hall"] * 8 + ["Lab"] * 4 + ["hall", *EDGE_CASE_TEXTS])
        temp = choice([*range(18, 26)] * 6 + [None, -127, 999, 40, 2**31 - 1])
        label = choice(
            ["In"] * 5 + ["Out"] * 3 + ["\u00a0iN\t", "OUT\n", "inside", "İn", "", None]
        )
        return random_key("r", 400), room, timestamp, temp, label

    def random_event_details() -> dict | None:
        amounts = [None, 0.0, -5.25, 10.005, 19.99, 1e15, float("nan"), float("inf")]
        record = {
            "page": choice(PAGES[:3] + [None]),
            "element": choice(EDGE_CASE_TEXTS),
            "product_id": choice(PRODUCTS),
            "amount": choice(
                [*amounts, *(rng.randrange(10**5) / 100 for _ in amounts)]
            ),
            "query": choice([*EDGE_CASE_TEXTS, "ЁЖ 🦔\u2003", "Lamp", " lamp"]),
            "code": choice([None, 404, 499, 500, 503]),
        }
        return None if rng.random() < 0.1 else record

    def random_messages() -> list | None:
        senders = ["user", "support", "support", "Support", None]
        thread = [
            {
                "sender": choice(senders),
                "message": choice(EDGE_CASE_TEXTS),
                "timestamp": random_iso_timestamp(),
            }
            for _ in range(6)
        ]
        return random_list([*thread, None], 5)

    timestamps = [random_reading_timestamp() for _ in range(150)]
    stored_readings = [
        (
            *random_reading(timestamp),
            choice([timestamp.date()] * 8 + [None, date(2024, 3, 8), date(2024, 4, 2)]),
        )
        for timestamp in timestamps
    ]
    overlapping_readings = [
        (*row[:2], f"{row[2]:%d-%m-%Y %H:%M}", *row[3:5])
        for row in stored_readings[:60]
    ]
    readings = [
        random_reading(random_day_first_timestamp()) for _ in range(500)
    ] + overlapping_readings
    event_types = [
        "purchase",
        "purchase",
        "error",
        "error",
        "search",
        "click",
        "Error",
        None,
    ]
    statuses = ["open", "open", "in_progress", "resolved", "closed", "Open", None]
    moderation_statuses = [
        "pending",
        "approved",
        "approved",
        "rejected",
        "Approved",
        None,
    ]
    return {
        "sensor_readings": readings + readings[-80:],
        "stored_readings": stored_readings + stored_readings[:20] * 2,
        "session_docs": add_duplicates_and_ids(
            [
                (
                    random_key("s", 900),
                    choice(USERS),
                    random_iso_timestamp(),
                    random_iso_timestamp(),
                    random_list(PAGES, 12),
                    choice(["mobile", "desktop", "Mobile", "", None]),
                    random_list(["login", "search", "logout", "", None], 4),
                )
                for _ in range(300)
            ]
        ),
        "event_docs": add_duplicates_and_ids(
            [
                (
                    random_key("e", 900),
                    random_iso_timestamp(),
                    choice(event_types),
                    random_event_details(),
                )
                for _ in range(400)
            ]
        ),
        "ticket_docs": add_duplicates_and_ids(
            [
                (
                    random_key("t", 80),
                    choice(USERS),
                    choice(statuses),
                    choice(["payment", "refund", "", None]),
                    random_messages(),
                    random_iso_timestamp(),
                    random_iso_timestamp(),
                )
                for _ in range(200)
            ]
        ),
        "recommendation_docs": add_duplicates_and_ids(
            [
                (
                    choice([*USERS, "user_009"]),
                    random_list(PRODUCTS, 6),
                    random_iso_timestamp(),
                )
                for _ in range(20)
            ]
        ),
        "review_docs": add_duplicates_and_ids(
            [
                (
                    random_key("v", 300),
                    choice(USERS),
                    choice(PRODUCTS),
                    choice(EDGE_CASE_TEXTS),
                    choice([None, 0, 1, 2, 4, 5, 6]),
                    choice(moderation_statuses),
                    random_list(["spam", "offensive", "", None], 3),
                    random_iso_timestamp(),
                )
                for _ in range(150)
            ]
        ),
        "nutrition_files": list(enumerate(NUTRITION_BODIES)),
        "pet_files": list(enumerate(PET_BODIES)),
        "sensor_files": list(enumerate(SENSOR_BODIES * 2)),
        "event_lines": list(enumerate(EVENT_LINES * 2)),
    }
