"""Generate random source tables that satisfy only their primary key and required column constraints.

All data is synthetic and deliberately dirty: facts have orphan keys, master records differ only in case, the
calendar has gaps, amounts tie or cancel out, and extracts overlap, conflict and invalidate each other.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from salesloom.functions.dates import month_keys
from salesloom.sources.extracts import REQUIRED_COLUMNS
from tests.tables import HEADER, calendar_month, product

SKUS = ["K1", "K2", "K3", "K4", "K5", "KÉ"]
CUSTOMERS = ["C1", "C1", "C1", "C2", "C3", "C4", "C5"]
TERRITORIES = ["T1", "T2", "T3"]
BRANDS = ["Alpha", "alpha", "Émber", 'Zeta, "Z"']
MONTHS = [key for key in month_keys(202501, 202612) if key != 202504]
VERSIONS = ["Budget 2025", "Budget 2026", "FC 2026-Q1", "FC 2026-Q2"]
DRAFT_VERSIONS = [
    "BUDGET draft",
    "Stretch budget",
    "Actual",
    "fc 2026-q2",
    "budget é/" * 40,
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    stored_sales = [_random_stored_line(rng, index) for index in range(500)]
    version_names = [*VERSIONS, *VERSIONS, *DRAFT_VERSIONS]
    return {
        **_generate_master_tables(rng),
        **_generate_extracts(rng, stored_sales),
        "stored_sales": stored_sales,
        "sales_raw": [
            (3 * index - 50, *_random_raw_line(rng))
            for index in rng.sample(range(300), 300)
        ],
        "budget_sheet": [_random_plan_row(rng, version_names) for _ in range(400)],
        "forecast_sheet": [_random_plan_row(rng, version_names) for _ in range(400)],
        "market_sheet": [_random_market_row(rng) for _ in range(150)],
        "product_additions": [
            product("KE", "Late"),
            product("K1", "Known already"),
            product("see note,", "Alpha"),
        ],
        "customer_additions": [
            ("KE", "Late", "Retail", "T1", None),
            ("", "Nowhere", "Retail", "T9", None),
            ("C1", "Known already", "Retail", "T4", None),
        ],
    }


def _generate_master_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_calendar_flag(month: int) -> str:
        return rng.choice("YYYYYYNy") if month <= 202608 else rng.choice("NNNNNNNY")

    def random_product(code: str) -> tuple:
        names = (
            rng.choice(["Tab", "tab", "Gel\r\n5 µg"]),
            rng.choice(BRANDS),
            rng.choice(["Pain", "Eye"]),
        )
        form = rng.choice([None, "", ' "x", \\ '])
        dates = _maybe_null(rng, _random_date(rng)), _maybe_null(
            rng, date(2025, rng.randint(1, 9), 20)
        )
        prices = rng.choice([None, 0, 10]), rng.choice([None, 0, "2.50"])
        return (
            code,
            *names,
            form,
            *dates,
            *prices,
            rng.choice(["Active", "Active", "active", None]),
        )

    def random_customer(code: str) -> tuple:
        channel = rng.choice(["Hospital", "Tender", "Retail"])
        return (
            code,
            " Shop\n",
            channel,
            rng.choice(TERRITORIES),
            rng.choice([None, "", "#1"]),
        )

    # Each is the only customer in its channel: one has an unknown territory and the other has no sales.
    edge_case_customers = [
        ("C5", "Lost", "Export", "T9", None),
        ("C6", "Idle", "Online", "T4", None),
    ]
    return {
        "calendar_months": [
            calendar_month(month, random_calendar_flag(month)) for month in MONTHS
        ],
        "product_master": [random_product(code) for code in [*SKUS, "k1", "K6 ", "K7"]],
        "customer_master": [
            *map(random_customer, ["C1", "C2", "C3", "C4", "c2"]),
            *edge_case_customers,
        ],
        "territory_master": [
            ("T1", "One", "North", "Norland", "Rep", None),
            ("T2", "Two", "North", "Sudland", None, None),
            ("T3", "Three", "Éast", "Sudland", "Rep", "2020-01-01"),
            ("T4", "Four", "Void", "Sudland", "rep", None),
        ],
        "plan_versions": [
            ("Budget 2025", "Budget", 2025, None),
            ("Budget 2026", "Budget", 2026, 202603),
            ("FC 2026-Q1", "Forecast", 2026, 202603),
            ("FC 2026-Q2", "Forecast", 2025, 202506),
            ("FC open", "Forecast", 2026, None),
            ("FC 2030", "Forecast", 2030, 203001),
        ],
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value


def _month(rng: random.Random) -> int:
    return rng.choice([*MONTHS, 202412, 202504, 202701])


def _random_date(rng: random.Random, month: int | None = None) -> date:
    month = month or _month(rng)
    return date(month // 100, month % 100, rng.choice([1, 2, 28]))


def _random_amount(rng: random.Random) -> Decimal:
    return Decimal(
        rng.choice(["0", "0", "95", "100", "100", "-100", "0.01", "12.34", "999999.99"])
    )


def _random_measures(rng: random.Random) -> list:
    return [
        rng.choice([-3, 0, 3, 3, 40]),
        _random_amount(rng),
        rng.choice([0, 0, 5]),
        rng.choice([0, 0, "0.05"]),
    ]


def _random_dirty_code(rng: random.Random, codes: list[str]) -> str | None:
    code = rng.choice(codes)
    dirty_codes = [
        code.lower(),
        f" {code}",
        f"{code}\t",
        f"\xa0{code}\u3000",
        "",
        " ",
        None,
        "KE",
        "see note, " * 9,
    ]
    return rng.choice(dirty_codes) if rng.random() < 0.25 else code


def _random_stored_line(rng: random.Random, index: int) -> tuple:
    month = _month(rng)
    codes = rng.choice([*SKUS, *SKUS, "k1", "K6 ", "K9"]), rng.choice(
        [*CUSTOMERS, "c2", "C9"]
    )
    transaction_id = {0: "s2", 1: "S2 "}.get(index, f"S{index}")
    return (
        transaction_id,
        _random_date(rng, rng.choice([month] * 9 + [None])),
        month,
        *codes,
        *_random_measures(rng),
    )


def _random_raw_line(rng: random.Random) -> list:
    transaction_id = rng.choice(
        [f"R{rng.randrange(400)}"] * 6 + ["HOT", "HOT", "hot", "", "R-far-too-long-id"]
    )
    values = [
        transaction_id,
        _random_date(rng),
        _random_dirty_code(rng, SKUS),
        _random_dirty_code(rng, CUSTOMERS),
        *_random_measures(rng),
    ]
    return (
        [None] * 8
        if rng.random() < 0.02
        else [_maybe_null(rng, value) for value in values]
    )


def _random_plan_row(rng: random.Random, version_names: list) -> list:
    dimension_keys = [
        _month(rng),
        _random_dirty_code(rng, SKUS),
        _random_dirty_code(rng, [*TERRITORIES, "T4"]),
    ]
    return [
        rng.choice(version_names),
        *(
            _maybe_null(rng, value)
            for value in [*dimension_keys, rng.choice([0, 5]), _random_amount(rng)]
        ),
    ]


def _random_market_row(rng: random.Random) -> list:
    dimension_keys = [
        _month(rng),
        rng.choice([*BRANDS, "EMBER", "Other"]),
        _random_dirty_code(rng, TERRITORIES),
    ]
    return [
        _maybe_null(rng, value)
        for value in [*dimension_keys, rng.choice([0, 50]), _random_amount(rng)]
    ]


def _generate_extracts(
    rng: random.Random, stored_sales: list[tuple]
) -> dict[str, list[tuple]]:
    shuffled_columns = rng.sample([*REQUIRED_COLUMNS, "Note"], 9)
    layouts = [list(REQUIRED_COLUMNS)] * 5 + [
        shuffled_columns,
        [*REQUIRED_COLUMNS, "Note"],
    ]
    edge_case_headers = [None, "", HEADER.lower(), HEADER.rpartition(",")[0], HEADER]
    start_time = datetime(2026, 10, 1, tzinfo=UTC)
    file_names = [
        "erp_sales_202609.csv",
        *(f"drop [{file_no}] 100%.csv" for file_no in range(11)),
    ]

    files, lines = [], [("unlisted.csv", "U1,2026-09-01,K1,C1,1,1,0,0")]
    for index, file_name in enumerate(file_names):
        columns = layouts[index % len(layouts)]
        header = rng.choice(["", "\ufeff"]) + ",".join(
            _quote(rng, column) for column in columns
        )
        if index >= len(layouts):
            header = edge_case_headers[index - len(layouts)]
        files.append(
            (
                file_name,
                start_time
                + timedelta(days=rng.randrange(4), microseconds=rng.randrange(2)),
                header,
            )
        )
        months = rng.choice(
            [[202609, 202609, 202607], [202610], [202611, 202610], [202608, 202612]]
        )
        line_count = 0 if file_name == file_names[-1] else 25
        inject_errors = index > 0 and rng.random() < 0.4
        lines += [
            (
                file_name,
                _random_extract_line(rng, columns, months, stored_sales, inject_errors),
            )
            for _ in range(line_count)
        ]
    for file_no in range(3):
        # Well-formed files dated after the sheet, so a strict import rejects them only if they conflict with each other.
        files.append(
            (
                f"tidy {file_no}.csv",
                start_time + timedelta(days=rng.randrange(4)),
                HEADER,
            )
        )
        lines += [
            (f"tidy {file_no}.csv", f"T{n},2028-0{rng.randint(1, 6)}-01,K1,C1,1,1,0,0")
            for n in range(2)
        ]
    rng.shuffle(lines)
    return {
        "extract_files": files,
        "extract_lines": [(7 * n - 20, *line) for n, line in enumerate(lines)],
    }


def _random_extract_line(
    rng: random.Random,
    columns: list[str],
    months: list[int],
    stored_sales: list,
    inject_errors: bool,
) -> str:
    if rng.random() < 0.12:
        return rng.choice(["", "   ", "\t", HEADER, ",,,", "E1,2026-09-01"])
    month = rng.choice(months)
    day = _random_date(rng, month)
    existing_ids = [line[0] for line in stored_sales if line[2] == month][:3]
    date_strings = (
        [f"{day}"] * 6
        + [f"{day:%d-%b-%Y}"] * 3
        + ["2026-02-30", "2026-9-1", f" {day}", ""]
    )
    fields = {
        "Transaction_ID": rng.choice(
            [f"E{month}-{rng.randrange(25)}"] * 9 + existing_ids
        ),
        "Invoice_Date": rng.choice(date_strings),
        "SKU_Code": _random_dirty_code(rng, SKUS) or "",
        "Customer_Code": _random_dirty_code(rng, CUSTOMERS) or "",
        "Units": rng.choice(["3", "3.0", "-2", "0", "007"]),
        "Gross_Sales_EUR": rng.choice(["100", "-0.005", "1.005", "12.34"]),
        "Discount_EUR": "0",
        "Rebate_EUR": "0.05",
        "Note": rng.choice(["", 'said "ok", twice', "a\\"]),
    }
    if inject_errors and rng.random() < 0.1:
        invalid_fields = [
            *(("Units", text) for text in ("3.5", "1e3", " 3", "+3", "3000000000")),
            *(("Gross_Sales_EUR", text) for text in ("1,5", "99999999999")),
            *(("Transaction_ID", text) for text in ("", " ", "S7", "E202609-1")),
            ("Invoice_Date", "2062-01-01"),
        ]
        fields.update([rng.choice(invalid_fields)])
    return ",".join(_quote(rng, fields[column]) for column in columns)


def _quote(rng: random.Random, text: str) -> str:
    needs_quotes = "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.2
        else text
    )
