"""Generate small random input tables full of edge cases.

All data here, including the corrupted labels, timestamps and file lines, is synthetic.
Values are sampled from short lists, so ties, duplicates and boundary cases are frequent.
"""

from datetime import date, timedelta
from random import Random

from tests.building import at, day

LIFE_PRODUCTS = ["ÉLET", "ÉLET", "ELET", "ÉLÉT", None]
NONLIFE_PRODUCTS = [
    "GÉPJÁRMŰ",
    "LAKÁS",
    "LAKAS",
    "élet",
    "ÉLET ",
    "E\u0301LET",
    "ÉLET\n",
    "",
    None,
]
CHANNEL_CODES = [
    "U01",
    "O",
    "DUF",
    "DUFX",
    "B07",
    "I",
    "SF",
    "PRF",
    "WF",
    "PSF",
    "u01",
    " U",
    "",
    None,
]
STATUS_GROUPS = (
    ["Feldolgozott"] * 3
    + ["Függő"] * 4
    + ["Fuggo", "Feldólgozott", "feldolgozott", "", None]
)
STATUSES = ["Díjra vár"] * 6 + [
    "Dijra var",
    'a "b", c',
    "x\r\ny",
    " 🙂 ",
    "NA",
    "ő" * 300,
    "",
    None,
]

# Covers cutoff and lookback boundaries, both DST transitions and mistyped years.
OLD_TIMES = [
    "2007-03-12",
    "2017-08-31 23:59:59.999999",
    "2017-09-01",
    "2017-10-29 02:30",
    None,
]
RECENT_TIMES = [
    *[
        "01-01",
        "01-31 23:59:59",
        "02-01",
        "03-25 02:30",
        "04-10 12:00",
        "05-10 23:59:59.5",
    ],
    *["05-11", "05-18 23:59:59", "05-19", "06-08 23:59:59", "06-09", "06-15 10:30"],
    *["06-15 10:30:01", "06-20 23:00", "06-21", "2081-04-03"],
]
TIMESTAMP_STRINGS = [
    *[
        "2018-05-04 13:43:22.0",
        "2018-06-01",
        "2018-03-25 02:30:00",
        "2018-05-20 00:00:00.123456",
    ]
    * 4,
    *[
        "2018-05-20 00:00:00.1234567",
        "2018-02-30",
        "2018-05-04 24:00:00",
        "2018-05-04 10:00:60",
    ],
    *[
        "2018-5-4",
        " 2018-05-04",
        "2018-05-04\n",
        "2018-05-04T10:00:00",
        "0000-01-01",
        "n/a",
        "",
        None,
    ],
]
POLL_TIMES = [
    *["05-17 09:04", "05-18 17:59:59", "05-21 07:00", "05-24 06:59:59", "05-26 10:15"],
    *[
        "05-29 10:05",
        "05-29 10:55",
        "05-30 18:00",
        "06-08 09:03",
        "06-08 09:03:01",
        "06-15 09:03",
    ],
]
SNAPSHOT_TIMES = [
    *[
        "03-23 19:00",
        "03-25 02:00",
        "03-26 09:00",
        "04-18 17:00",
        "04-18 18:00",
        "04-19 07:00",
    ],
    *["05-17 09:00", "05-18 16:00", "05-21 07:00", "05-21 08:00", "06-01 12:30:00.5"],
    *["06-13 09:00", "06-14 09:00", "06-15 09:00", "06-15 10:00", "06-15 10:15"],
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    proposal_ids = [f"P{i}" for i in range(90)] + ["p1", "P1 ", "Ｐ", "𝒫"]
    life_ids = set(rng.sample(proposal_ids, 35))
    tables_allowing_duplicates = {
        "closing_calendar": _generate_calendar(rng),
        "proposals": _generate_proposals(rng, proposal_ids, life_ids),
        "nonlife_ledger": _generate_ledger(rng),
        "life_payments": _payments(rng),
        "life_allocations": _allocations(rng, proposal_ids),
        "proposal_polls": _generate_polls(rng, proposal_ids),
        "snapshot_history": _generate_history(rng),
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 5)
        for name, rows in tables_allowing_duplicates.items()
    }
    return {
        **tables,
        "contract_links": _generate_links(rng, proposal_ids, life_ids),
        "history_lines": _generate_lines(rng),
    }


def _random_timestamp(rng: Random):
    return at(rng.choice(OLD_TIMES + RECENT_TIMES))


def _maybe_corrupt(rng: Random, value: str):
    return rng.choice([value] * 30 + [value.swapcase(), f"{value} ", "", None])


def _generate_calendar(rng: Random):
    months = [date(2018, month, 1) for month in range(1, 9)]
    rows = [(month, month.replace(day=10), month.replace(day=18)) for month in months]
    rows[5] = (day("06-01"), day("06-08"), day("06-20"))
    late_date = day("03-01") + timedelta(days=rng.randrange(30))
    return rows + [
        (day("02-01"), late_date, day("03-02")),
        (None, day("04-20"), day("04-25")),
        (day("09-01"), None, None),
    ]


def _generate_proposals(rng: Random, proposal_ids, life_ids):
    """Generate proposals. Only old rows may use the other ledger's products, to avoid detail report conflicts."""
    rows = []
    for proposal_id in rng.choices([*proposal_ids, "", None, *["P0"] * 20], k=350):
        is_old = rng.random() < 0.25
        products = (
            LIFE_PRODUCTS + NONLIFE_PRODUCTS
            if is_old
            else LIFE_PRODUCTS if proposal_id in life_ids else NONLIFE_PRODUCTS
        )
        labels = map(rng.choice, (products, CHANNEL_CODES, STATUS_GROUPS, STATUSES))
        arrived_at = at(rng.choice(OLD_TIMES if is_old else RECENT_TIMES))
        closed_at = rng.choice([None, _random_timestamp(rng)])
        rows.append(
            (
                proposal_id,
                *labels,
                arrived_at,
                closed_at,
                rng.choice([0.0, -1.0, 0.25, 3.5, 40.0, None]),
            )
        )
    return rows


def _generate_links(rng: Random, proposal_ids, life_ids):
    def random_contract_id(proposal_id):
        number = rng.choice([0, rng.randrange(12)])
        return rng.choice(
            [f"{'L' if proposal_id in life_ids else 'N'}{number}"] * 8 + ["", None]
        )

    return [
        (proposal_id, random_contract_id(proposal_id))
        for proposal_id in rng.sample([*proposal_ids, "", "unknown"], 85)
    ]


def _generate_ledger(rng: Random):
    contract_ids = [f"{prefix}{i}" for prefix in "NL" for i in range(10)] + [
        "n1",
        "",
        None,
    ]
    sampled_ids = rng.choices(contract_ids + ["N0"] * 10, k=70)
    return [
        (
            contract_id,
            _random_timestamp(rng),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for contract_id in sampled_ids
    ] + [("N10", None, None, None)]


def _payments(rng: Random):
    return [
        (
            rng.choice([*range(40), *[0] * 10, None]),
            _maybe_corrupt(rng, "debit"),
            _maybe_corrupt(rng, rng.choice(["propprem", "reguprem", "topup"])),
            _maybe_corrupt(rng, "M1"),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for _ in range(70)
    ]


def _allocations(rng: Random, proposal_ids):
    return [
        (
            rng.choice([*range(45), *[0] * 15, None]),
            rng.choice([*proposal_ids, "", None, "unknown"]),
            _random_timestamp(rng),
            *(
                _maybe_corrupt(rng, value)
                for value in ("Premium", "normal", "HU", "HUF")
            ),
        )
        for _ in range(200)
    ]


def _generate_polls(rng: Random, proposal_ids):
    default_states = {
        proposal_id: (rng.choice(STATUS_GROUPS), rng.choice(STATUSES))
        for proposal_id in [*proposal_ids[:30], "", None]
    }
    rows = []
    for row_id in rng.sample(range(10_000), 400):
        polled_at, proposal_id = at(rng.choice(POLL_TIMES)), rng.choice(
            list(default_states)
        )
        ingested_at = polled_at + timedelta(days=rng.choice([0, 0, 0, 4, 15]))
        state = default_states[
            proposal_id if rng.random() < 0.8 else rng.choice(list(default_states))
        ]
        labels = (
            rng.choice(LIFE_PRODUCTS + NONLIFE_PRODUCTS),
            rng.choice(CHANNEL_CODES),
            *state,
        )
        raw_timestamps = (
            rng.choice(TIMESTAMP_STRINGS),
            rng.choice([None, None, rng.choice(TIMESTAMP_STRINGS)]),
        )
        rows.append(
            (
                row_id,
                polled_at,
                ingested_at,
                proposal_id,
                *labels,
                *raw_timestamps,
                rng.choice([1.0, 2.5, None]),
            )
        )
    null_proposal_row = (10_000, at("06-11 09:00"), at("06-11 09:00"), *[None] * 8)
    return [*rows, null_proposal_row]


def _generate_history(rng: Random):
    column_choices = (
        ["ELET"] * 4 + ["LAKAS", "GEPJARMU", "elet", "NA", "", None],
        ["Halozat"] * 4 + ["Direkt", "Alfa", ""],
        [*STATUSES, "x\ry", "x\ny", "\\", '"', "#"],
        ["Feldolgozott"] * 3 + ["Fuggo"] * 3 + ["Feldólgozott", "", None],
        ["I", "N", "N", "N", ""],
        [day("06-01")],
        ["Aktualis"] * 4 + ["Korabbi", ""],
        [None, day("06-01")],
        [0, 1, 1, 7, 31],
        [None, 0.1 + 0.2, 1e-7, 12.0],
    )
    return [
        (at(rng.choice(SNAPSHOT_TIMES)), *map(rng.choice, column_choices))
        for _ in range(500)
    ]


def _generate_lines(rng: Random):
    field_choices = (
        [
            "2018-03-20 09:00:00",
            '"2018-03-20 10:00:00.0"',
            "2018-03-26 09:00:00",
            "2018-03-19",
            "#",
        ],
        ['"ELET"', '"ELET"', "LAKAS", '"NA"', '" ELET"'],
        ['"Halozat"', '"Direkt"', '""'],
        ['"Dijra var"', '"a, b"', '","', '",x,"', "NA", "", "ő🙂"],
        ['"Feldolgozott"', '"Fuggo"', "NA"],
        ['"I"', "N"],
        ["2018-03-01", "2018-03-01 10:00:00", "01/03/2018", "2018-02-30"],
        ['"Korabbi"'],
        ["NA", "2018-03-01"],
        ["1", "25", '"007"', "3", "-1", "1.0", " 2", "1" * 19, "NA"],
        ["NA", "2", "-2.5", "1.5e-3", "+1E2", "NaN", "1d", "0x10", "?"],
    )
    corruptions = [lambda line: line] * 12 + [
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line + line,
        lambda line: f"{line}\n{line}",
        lambda line: f"{line}\r\n",
        lambda line: line.replace(",", ";"),
        lambda line: line.replace('"Korabbi"', '"Kor""abbi"'),
        lambda line: line.replace('"Korabbi"', '"Korabbi" '),
        lambda line: '"snapshot_at",' + line.partition(",")[2],
        lambda line: "",
    ]
    lines = (
        rng.choice(corruptions)(",".join(map(rng.choice, field_choices)))
        for _ in range(400)
    )
    file_names = ["a.csv", "_b.csv", "../c.csv", ".d", ""]
    return [
        (line_number, rng.choice(file_names), line)
        for line_number, line in enumerate(lines)
    ]
