"""Edge-case rows for every input table. All rows, including the malformed text, are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Falls in the daylight saving time gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
LEAP_DAY = date(2020, 2, 29)
FIRST_ID = 10**12

BUSINESSES = [
    ("odd-centre", ' "Quoted", back\\slash ', None, 45.39322, -73.493, "Restaurants"),
    ("odd-centre", ' "Quoted", back\\slash ', None, 45.39322, -73.493, "Restaurants"),
    (
        "ODD-CENTRE",
        "Same point",
        "",
        45.39322,
        -73.493,
        " Thai ;;Thai;Pop-Up Restaurants;\tThai",
    ),
    ("odd-wrapped", "Longitude plus 360", None, 45.3901, 286.5012, "Restaurants"),
    (
        "odd-outside",
        "Within 20 km only on a sphere",
        None,
        45.39322,
        -73.2372,
        "Restaurants",
    ),
    ("odd-lower", "Wrong case", None, 45.391, -73.49, "restaurants"),
    ("odd-pole", "Pole", None, -90.0, 12.0, "Restaurants"),
    ("odd-seam", "Antimeridian", None, -16.81, -180.0, "Restaurants"),
    ("odd-zero", "Negative zero", None, -0.0, 0.0, "Restaurants"),
    ("odd-nan", "Not a number", None, nan, nan, "Restaurants"),
    ("odd-inf", "Infinite", None, 45.39, inf, "Restaurants"),
    ("odd-north", "Beyond the pole", None, 90.5, 0.0, "Restaurants"),
    ("odd-\uffee", None, None, None, None, "Restaurants"),
    (
        "odd-\U0001f35c",
        "Sorts last by code point",
        None,
        45.401,
        -73.481,
        "Restaurants",
    ),
    ("odd-untagged", "", None, 45.4, -73.5, ""),
]

_TEXTS = [
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "a\r\nb\n",
    "\r",
    "\n\n",
    "#note",
    "\ufeffa",
    "\t,",
    "null",
    "x" * 99,
]
REVIEWS = [
    *(
        (f"odd-text-{n}", "odd-user", "odd-centre", 5, LEAP_DAY, text, 0, 0, 0)
        for n, text in enumerate(_TEXTS)
    ),
    *(
        (f"odd-each-{n}", "odd-centre", row[0], 4, None, None, None, None, None)
        for n, row in enumerate(BUSINESSES)
    ),
    *[
        (
            "odd-copied",
            "ODD-USER",
            "ODD-CENTRE",
            6,
            date(1999, 12, 31),
            "twice",
            -1,
            0,
            2**31 - 1,
        )
    ]
    * 2,
    ("odd-plus", "odd-zero-sum", "odd-seam", 1, date(2024, 1, 1), None, 0, 0, 0),
    ("odd-minus", "odd-zero-sum", "odd-seam", -1, date(2024, 1, 1), None, 0, 0, 0),
    ("odd-no-user", None, "odd-centre", 3, None, None, 0, 0, 0),
    ("odd-no-business", "odd-nowhere", None, 3, None, None, 0, 0, 0),
    ("odd-no-stars", "odd-silent", "odd-centre", None, None, None, 0, 0, 0),
    ("#odd-nothing", None, None, None, None, None, None, None, None),
]

LINES = [
    "",
    ",,,,,",
    '"",a,b,1,2,c',
    '"business_id",name,neighborhood,latitude,longitude,categories',
    'odd-centre,"A, ""B""", padded ,-0.0,-73,Restaurants',
    "odd-untagged,,,45.40,-73.500,",
    "odd-pole,Pole,,-90,12,Restaurants",
    "odd-new,First,,1,2,x",
    "odd-new,Second\\,,999,2,x",
    "odd-new,Unsound,,1e3,2,x",
    "odd-a,n,,.5,2,x",
    "odd-b,n,,+1,2,x",
    "odd-c,n,,1,NaN,x",
    "odd-d,n,,1, 2,x",
    "odd-e,n,,١,2,x",
    'odd-f,in"side,,1,2,x',
    'odd-g,"after"wards,,1,2,x',
    'odd-h,"never closed,,1,2,x',
    "odd-i,n,,1,2,x,",
    'a,"b,c",d,',
]

FILES = [
    "",
    "\n\r\n",
    "review_id,stars",
    'review_id,"sta"rs\nodd-f1,5\n',
    ',stars,review_id,stars,other\r\n\r\n0,4,odd-f2,x,"a\r\nb"\r\n1,"",odd-f3,,\r\n2,3,,1,\r\n',
    "review_id,stars,date\nodd-f4,4.5,\nodd-f5,2147483648,\nodd-f6,-007,2023-02-29\nodd-f7,-007,2024-02-29\nodd-f8, 1,",
    'review_id,text\nodd-f9,lone\rreturn\nodd-copied,"new ""version"""\nodd-f10,"cut\nodd-f11,swallowed\n',
    "review_id,user_id,business_id,stars\nodd-copied,a,odd-centre,1\nodd-copied,b,odd-centre,2\nshort\n1,2,3,4,5\n \n",
]

PAYLOADS = [
    None,
    "",
    "null",
    '[{"user_id": "a", "reviews": []}]',
    '{"user_id": "odd-user", "reviews": []} trailing',
    '{"user_id": "odd-user", "reviews": []}, {}',
    "{'user_id': 'odd-user', 'reviews': []}",
    '{"user_id": 1.5, "reviews": [{"business_id": "odd-centre", "stars": 1}]}',
    '{"user_id": true, "reviews": [{"business_id": "odd-centre", "stars": 1}]}',
    '{"user_id": ["a"], "reviews": [{"business_id": "odd-centre", "stars": 1}]}',
    '{"user_id": "odd-user", "reviews": {"business_id": "odd-centre", "stars": 1}}',
    '{"user_id": "odd-user", "reviews": "[]"}',
    '{"User_id": "odd-user", "reviews": [{"business_id": "odd-centre", "stars": 1}]}',
    '{"user_id": "odd-newcomer", "reviews": []}',
    '{"user_id": -12, "reviews": [7, null, [], {}, {"business_id": 34, "stars": 1e1}, {"business_id": 0.5}]}',
    ' {"reviews": [{"stars": 1, "business_id": "odd-centre"}, {"business_id": "odd-centre", "stars": "2.9"}],\n'
    ' "user_id": "odd-\\u0075ser"}\n',
    '{"user_id": "odd-user", "reviews": [{"business_id": "odd-centre", "stars": -0.9}]}',
    '{"user_id": "odd-stars", "reviews": ['
    + ", ".join(
        f'{{"business_id": "odd-{index}", "stars": {stars}}}'
        for index, stars in enumerate(
            [
                "true",
                '" 4"',
                '"4."',
                '"1e1"',
                '"NaN"',
                "[4]",
                "2147483648",
                "1e99",
                '"-1.5"',
            ]
        )
    )
    + "]}",
]

REQUESTS = [
    ("odd-user", DST_GAP_TIMESTAMP, 45.39322, -73.493, 0.001),
    ("odd-user", DST_GAP_TIMESTAMP - MICROSECOND, 45.39322, 286.507, None),
    ("odd-user", DST_GAP_TIMESTAMP + HOUR - MICROSECOND, -16.8, 179.99, 30.0),
    ("odd-user", DST_GAP_TIMESTAMP + HOUR, -89.99, -170.0, 10.0),
    ("ODD-USER", DST_GAP_TIMESTAMP, 45.4, -73.5, 3.0),
    ("odd-user", DST_GAP_TIMESTAMP, 30.0, -40.0, 4_000.0),
    (None, DST_GAP_TIMESTAMP, 30.0, -40.0, 4_000.0),
    (None, DST_GAP_TIMESTAMP, 45.39322, -73.493, 0.0),
    (None, DST_GAP_TIMESTAMP, 45.39322, -73.493, nan),
    (None, DST_GAP_TIMESTAMP, nan, -73.493, 5.0),
    (None, DST_GAP_TIMESTAMP, 91.0, inf, 5.0),
]

_LARGE_CODES = (2**40, -(2**40))

EDGE_CASE_ROWS = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "business_lines": list(enumerate(LINES, FIRST_ID)),
    "review_files": [
        (file_id, DST_GAP_TIMESTAMP, content)
        for file_id, content in enumerate(FILES, FIRST_ID)
    ],
    "submissions": [
        (row_id, DST_GAP_TIMESTAMP, payload)
        for row_id, payload in enumerate(PAYLOADS, FIRST_ID)
    ]
    * 2,
    "rec_requests": [
        (row_id, *request) for row_id, request in enumerate(REQUESTS, FIRST_ID)
    ]
    * 2,
    "markets": [(FIRST_ID, "A continent", 40.0, -100.0, 2_500.0)],
    "saved_user_keys": list(zip(_LARGE_CODES, ("odd-user", "ODD-USER"))),
    "saved_business_keys": list(zip(_LARGE_CODES, ("odd-\uffee", "odd-\U0001f35c"))),
    "saved_user_factors": [
        (_LARGE_CODES[0], [-1.0] * 10),
        (_LARGE_CODES[1], [0.0] * 10),
        (FIRST_ID, [1.0] * 10),
    ],
    "saved_business_factors": [
        (code, [3.0] + [0.0] * 9) for code in (*_LARGE_CODES, FIRST_ID)
    ],
}


def write_with_edge_case_rows(source: Path, target: Path) -> Path:
    """Copy the tables in ``source`` to ``target``, appending each table's edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
    return target
