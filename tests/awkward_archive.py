"""Generate a small synthetic test archive from deliberately malformed and edge-case values."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 5, 3)
COLUMNS = ["emp_id", "emp_name", "dob", "email", "salary"]
HEADERS = [COLUMNS, COLUMNS[:4], COLUMNS[::-1], ["dob", "emp_name"], ["emp_name"], []]
VALUES = {
    "emp_id": [
        None,
        "",
        " ",
        "0",
        "0",
        "0",
        "1",
        "01",
        " 1",
        "é",
        "😀",
        "\uff5e",
        *map(str, range(2, 14)),
    ],
    "emp_name": [
        None,
        "",
        " ",
        "O'Neil",
        "Zoë",
        "A, B",
        'Q "x"',
        "C:\\a",
        "\t",
        "Ann\u2028",
        "R2",
        "A",
        "b",
    ]
    + ["Ann Lee", "ann  lee ", "Anne Lee", "An Lee", "Ann Lea", "Bo Ray", "Bo Roy"] * 3,
    "dob": [
        None,
        "",
        "1990-02-30",
        "1990-2-3",
        " 1990-02-03",
        "03/13/1990",
        "13-03-1990",
        "03-04-1990",
        "03/04-1990",
    ]
    + ["19900203", "1990-02-03 00:00:00", "+11990-02-03", "31/31/1990", "١٩٩٠-٠٢-٠٣"]
    + [
        "1990-02-03",
        "1900-01-01",
        "2030-01-01",
        "2025-05-27",
        "2024-05-26",
        "1500-03-01",
    ]
    * 4,
    "email": [
        None,
        "",
        " ",
        "A@x.test",
        "a@x.test ",
        "É@x.test",
        "é@x.test",
        *(f"p{n}@x.test" for n in range(150)),
    ],
    "salary": [
        None,
        "",
        "NaN",
        "Infinity",
        "12f",
        "0x1p3",
        "1e3",
        " -5 ",
        "+.5",
        "7.",
        "1,000",
        "$9",
        "\t3",
        "0",
        "250",
    ],
}
VENDOR_HEADERS = [
    None,
    "",
    "id,name,joined,",
    "id,ID,name",
    "id;name;joined",
    "id,name",
    "id,name,joined,left on",
]
VENDOR_HEADERS += [
    "id,name,joined",
    "joined,id,name",
    '"id","name","joined"',
    "emp_id,count,a.b",
] * 4
FIELDS = [
    "",
    '""',
    " ",
    "1",
    '"1"',
    "2",
    "3",
    "x",
    '"a,b"',
    '"say \\"hi\\""',
    "é",
    "2021",
    "2021-3-4",
    "2021-02-30",
    "04/03/2021",
]
FIELDS += [
    "2021-03-04",
    "2021-03-04",
    " 2021-03-04",
    "2021-03-04T01:02:03",
    "2021-03-04 25:00:00",
    "105881",
]
NAMES = ["alpha_{}.csv"] * 5 + ["beta_{}.csv.gz"] * 3 + ["gamma_{}.csv"] * 3
NAMES += [
    "alpha_{}.csv.gz",
    "alpha_{}.csv.GZ",
    "_alpha_{}.csv",
    "beta_{}.csv",
    "alpha_{}.csv.bz2",
    "alpha_x {} [1]+%20.gz",
]


def write(root: Path) -> str:
    rng = random.Random(5)
    tables = {**_employee_tables(rng), **_vendor_tables(rng), **_fixed_tables(rng)}
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema, row)) for row in rows], pa.schema(schema)
            ),
            root / f"{name}.parquet",
        )
    return str(root)


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        days=rng.randrange(16),
        hours=rng.choice([0, 6, 23]),
        microseconds=rng.choice([0, 0, 600_000]),
    )


def _employee_tables(rng: random.Random) -> dict:
    files, rows = [], []
    for file_index in range(40):
        landed_at, header, site = (
            _random_timestamp(rng),
            rng.choice(HEADERS[:3] * 3 + HEADERS),
            rng.choice(["north", "north", "south"]),
        )
        date_folder = rng.choice(
            [f"{landed_at - timedelta(days=days):%Y%m%d}" for days in (0, 1, 1, 5)]
            + ["20250231", "old files"]
        )
        path = f"{date_folder}/{site}/{rng.choice(['', 'a b/', '_'])}staff+{file_index}.csv"
        files.append(
            (
                path,
                site,
                landed_at,
                landed_at - timedelta(hours=rng.choice([0, 168, 169])),
                header,
                file_index % 2 == 0,
            )
        )
        for row_index in range(rng.choice([0, 3, 12, 30]) if header else 0):
            rows.append(
                (
                    path,
                    2 + 3 * row_index,
                    *(
                        rng.choice(VALUES[name]) if name in header else None
                        for name in COLUMNS
                    ),
                )
            )
    string = pa.string()
    timestamp = pa.timestamp("us")
    master_rows = [
        (key, "Ann Lee", date(1990, 2, 3), rng.choice([None, 250.0]), date(2025, 1, 1))
        for key in ["0", "2", "3", "99"]
    ]
    return {
        "emp_files": (
            dict(
                file_path=string,
                site=string,
                landed_at=timestamp,
                modified_at=timestamp,
                header_names=pa.list_(string),
                crlf=pa.bool_(),
            ),
            files,
        ),
        "emp_rows": (
            dict(
                file_path=string, line_no=pa.int64(), **dict.fromkeys(COLUMNS, string)
            ),
            rows,
        ),
        "employee_master": (
            dict(
                employee_id=string,
                employee_name=string,
                date_of_birth=pa.date32(),
                salary=pa.float64(),
                processed_date=pa.date32(),
            ),
            master_rows,
        ),
    }


def _vendor_tables(rng: random.Random) -> dict:
    files, lines, requests, body = [], [], [], []
    for file_index in range(70):
        path, landed_at = (
            f"in/{rng.choice(['a', 'b c'])}/{rng.choice(NAMES).format(file_index)}",
            _random_timestamp(rng),
        )
        is_gzip = path.endswith(".gz") != (rng.random() < 0.1)
        is_redelivery = body and rng.random() < 0.25
        header = files[-1][3] if is_redelivery else rng.choice(VENDOR_HEADERS)
        if not is_redelivery:
            body = [
                ",".join(rng.choices(FIELDS, k=rng.choice([1, 2, 3, 3, 3, 3, 4])))
                for _ in range(rng.choice([0, 1, 4, 14]))
            ]
            body = (
                body
                + body[: rng.choice([0, 0, 1])]
                + rng.choice([[], [""], ["  ", header]])
                if header
                else []
            )
        files.append(
            (
                path,
                landed_at,
                "gzip" if is_gzip else "none",
                header,
                file_index % 2 == 0,
            )
        )
        lines += [
            (path, 2 + 2 * index, line)
            for index, line in enumerate(body[::-1] if is_redelivery else body)
        ]
        for _ in range(rng.choice([0, 1, 1, 3])):
            requested_at = landed_at + timedelta(
                hours=rng.choice([-1, 0, 3, 24, 25, 90])
            )
            requested_path = rng.choice(
                [path] * 8 + [path + ".gone", "in/a", "./" + path]
            )
            requests += [
                (
                    len(requests),
                    requested_path,
                    requested_at,
                    rng.choice([None, 3, 7, 99]),
                )
            ] * rng.choice([1, 1, 2])
    string = pa.string()
    timestamp = pa.timestamp("us")
    int64 = pa.int64()
    return {
        "deliveries": (
            dict(
                file_path=string,
                landed_at=timestamp,
                codec=string,
                header_line=string,
                crlf=pa.bool_(),
            ),
            files,
        ),
        "delivery_lines": (
            dict(file_path=string, line_no=int64, line_text=string),
            lines,
        ),
        "intake_requests": (
            dict(
                request_id=int64,
                file_path=string,
                requested_at=timestamp,
                contract_id=int64,
            ),
            requests,
        ),
    }


def _fixed_tables(rng: random.Random) -> dict:
    string = pa.string()
    string_list = pa.list_(pa.string())
    int64 = pa.int64()
    headers = ["id", "name", "joined"]
    joined_spec = {"column_name": "joined", "date_format": "yyyy-MM-dd"}
    left_on_spec = {"column_name": "left on", "date_format": "dd/MM/yyyy"}
    contracts = [
        (
            3,
            "a",
            r"alpha_\d+\.csv",
            headers,
            None,
            ["id"],
            ["name", "id"],
            [left_on_spec, joined_spec],
        ),
        (7, "b", r"beta_\d+\.csv|nothing", headers, "gzip", ["name", "id"], [], None),
        (8, None, "alpha_", headers, "any", ["id"], ["joined"], [joined_spec]),
        (
            20,
            "c",
            "gamma",
            ["count", "a.b", "emp_id"],
            "none",
            ["emp_id", "count"],
            ["a.b"],
            [],
        ),
        (21, "unused", "zzz", ["k"], "none", ["k"], [], None),
    ]
    entry = {
        "file_name_pattern": ".*a_",
        "expected_headers": headers,
        "primary_key": "id",
        "unknown": 1,
    }
    drafts = [
        json.dumps([entry, entry]),
        json.dumps([{**entry, "compression": None}, {}]),
        "[]",
        "",
        "[1]",
        "[{}] x",
    ]
    drafts += [
        json.dumps(entry),
        "[{'a': 1}]",
        json.dumps([{**entry, "compression": "any", "date_columns": None}]),
    ]
    schedule = [("validate", day, "SUCCEEDED") for day in (4, 9, 13)] + [
        ("validate", 2, "FAILED")
    ]
    schedule += [("curate", day, "SUCCEEDED") for day in (0, 4, 10)] + [
        ("curate", 5, "TIMEOUT")
    ]
    runs = [
        (n, job, START + timedelta(days=day, hours=6), state)
        for n, (job, day, state) in enumerate(schedule)
    ]
    lineitem_values = [
        [1, 2, 3],
        [None, 1, 2],
        [None, 5],
        [None, float("nan"), 0.0, -0.0],
        [None, START],
    ]
    return {
        "vendor_contracts": (
            dict(
                contract_id=int64,
                feed_name=string,
                file_name_pattern=string,
                expected_headers=string_list,
                compression=string,
                primary_key=string_list,
                mandatory_fields=string_list,
                date_columns=pa.list_(
                    pa.struct({"column_name": string, "date_format": string})
                ),
            ),
            contracts,
        ),
        "config_drafts": (
            dict(config_path=string, json_text=string),
            [(f"config/{n}.json", draft) for n, draft in enumerate(drafts)],
        ),
        "job_runs": (
            dict(
                run_id=int64,
                job_name=string,
                started_at=pa.timestamp("us"),
                run_state=string,
            ),
            runs,
        ),
        "lineitem": (
            dict(
                l_orderkey=int64,
                l_linenumber=pa.int32(),
                l_partkey=int64,
                l_quantity=pa.float64(),
                l_shipdate=pa.timestamp("us"),
            ),
            [tuple(map(rng.choice, lineitem_values)) for _ in range(30)],
        ),
    }
