"""Generate a small synthetic version of every input table, filled with edge cases.

The data includes nulls, empty strings, ties, malformed numbers, dates and files, and skewed keys.
"""

import csv
import random
from datetime import date, timedelta
from pathlib import Path

from lotledger import columns as C
from lotledger.sources.tables import INPUT_SCHEMAS
from tests.builders import HEADERS, make_csv_text, make_download, euros, write_parquet

AMOUNTS = [
    "1.234,50",
    "-60,00",
    "60",
    "0,00",
    "12.5",
    " 7,005\t",
    "-0,005",
    "1e2",
    "n/d",
    "",
    None,
]
TEXT_CHOICES = {
    C.PUBLICATION_TYPE: ["Contratos menores", "Convocatoria", "", None],
    C.STATE: ["Resuelta", " ", "#1", None],
    C.AUTHORITY_PATH: [
        "A",
        "··>B",
        "A··>B··>",
        "A··>··>C··> ··>E··>F",
        "··>",
        "",
        None,
    ],
    C.CASE_NUMBER: ["E1", "E1|", "", None, None],
    C.REF_NUMBER: ["007", "|007", None, None],
    C.TITLE: ["Compra menor", "Compra menor", ' a;"b"\n\nc\\', '"', "", " ", "ñ😀"],
    C.CONTRACT_TYPE: [
        "SUMINISTRO",
        " Servicios",
        " Obras",
        "concesión de obras\xa0",
        "\xa0",
        None,
    ],
    C.PROCEDURE: ["Abierto", "Menor", None],
    C.BUDGET: AMOUNTS,
    C.BIDS: ["1", " 03 ", "+2", "2.5", "dos", "9" * 19, None],
    C.OUTCOME: ["Adjudicado", None],
    C.TAX_ID: ["B1", "B1", "b-1", " B-2.3", "ñ4", "-", "", None],
    C.AWARDEE: ["alfa  sl", " a \tb \tc ", "Beta\xa0", "", None],
    C.DATE: [
        "5 de marzo del 2023",
        "31 de DICIEMBRE del 2022",
        "1 de enero del 2021",
        "31 de diciembre del 2020",
        "31 de diciembre del 2025",
        "9 de mayo del 2204",
        "29 de febrero del 2023",
        "5 de marzo del 2023\n",
        "123 de abril del 2022 o 1 de mayo del 2024",
        None,
    ],
    **dict.fromkeys(C.AMOUNTS, [*AMOUNTS, None, None]),
}
FILENAMES = [
    "p/contracts_2023-01.csv",
    "p/contracts_2023-01-part0.csv",
    "p/contracts_2023-01-part9-day01.csv",
    "p/contracts_2023-02-part5.csv",
    "p/contracts_2023-02-part1-day30.csv",
    "p/contracts_2023-04-part2.csv",
    "p/contracts_2023-13.csv",
    "p/contracts_2022-12-part1.csv",
    "p/q/contracts_2023-01 (1).csv",
    "contracts_2025-02-part0-day00.csv",
    "contracts_2025-02-part4.csv",
    "Ñ+%41/_a:b.csv",
    "../outside.csv",
]
TAX_IDS = (
    ["B1"] * 8 + ["b-1", "B.1", "000", "-", "", None] + [f"A{n}" for n in range(14)]
)
NAMES = ["ALFA SL", "VARIOS", "", None, "UNIÓN TEMPORAL DE EMPRESAS DEL NORTE"]


def write_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        "raw_contracts": random_raw_rows(rng, FILENAMES[2:] + FILENAMES[:1]),
        "raw_reloads": [
            {**row, C.RELOAD_ID: reload_id}
            for reload_id in (1, 2, 3)
            for row in random_raw_rows(rng, rng.sample(FILENAMES, 5))
        ],
        "portal_records": portal_records(rng),
        "export_files": downloads(rng),
        "awarded_lots": lots(rng),
        "company_searches": enumerate(
            [
                "alfa",
                "a1",
                "%",
                "_",
                "ó%norte",
                "\\",
                "b.",
                "b_1",
                " ",
                "",
                None,
                " sl",
                "alfa",
            ]
        ),
        "page_selections": [
            (1, "B1", None, None, None),
            (2, "B1", [2023, 2023, None, 2204], ["Obras", None], None),
            (3, "", [2026, 2022], None, ["Convocatoria", ""]),
            (4, None, [], None, None),
            (5, "A1", None, [], None),
        ],
    }
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, INPUT_SCHEMAS[name])


def random_row_text(rng: random.Random, titled_share: float = 0.4) -> dict:
    """Generate the text fields of a titled row, or of a sparsely populated untitled row."""
    fields = {name: rng.choice(choices) for name, choices in TEXT_CHOICES.items()}
    if rng.random() < titled_share:
        return fields
    lot_cols = (C.TAX_ID, C.AWARDEE, *C.AMOUNTS)
    return {
        k: v
        for k, v in fields.items()
        if k in lot_cols or (k != C.TITLE and rng.random() < 0.1)
    }


def random_raw_rows(rng: random.Random, filenames: list[str]) -> list[dict]:
    """Generate raw rows with row number gaps. Every file ends with the same three-row contract."""
    shared_contract = [
        random_row_text(random.Random(n), titled_share=n == 0) for n in range(3)
    ]
    rows = []
    for filename in filenames:
        titled_share = rng.choice([0, 0.1, 0.6, 0.6])
        records = [
            random_row_text(rng, titled_share) for _ in range(rng.choice([1, 8, 40]))
        ]
        records += shared_contract[:1] + rng.sample(shared_contract[1:], 2)
        row_numbers = sorted(rng.sample(range(1, 2 * len(records)), len(records)))
        rows += (
            {C.FILENAME: filename, C.ROW_NUMBER: row_number, **record}
            for row_number, record in zip(row_numbers, records, strict=True)
        )
    return rng.sample(rows, len(rows))


def portal_records(rng: random.Random) -> list[dict]:
    boundary_dates = [
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2025, 11, 30),
        date(2025, 12, 1),
        None,
    ]
    dates = (
        boundary_dates
        + [date(2023, 12, 28)] * 12
        + [date(2023, 12, n) for n in range(1, 32, 2)]
    )
    rows = [
        {C.RECORD_ID: record_id, C.PUBLISHED: rng.choice(dates), **random_row_text(rng)}
        for record_id in rng.sample(range(-50, 1000), 200)
    ]
    return rows + rng.choices(rows, k=30)


def downloads(rng: random.Random) -> list[dict]:
    def random_content() -> str:
        records = [random_row_text(rng) for _ in range(rng.randint(1, 25))]
        valid_contents = [
            "\ufeff" + make_csv_text(records),
            "\ufeff"
            + make_csv_text(records, quoting=csv.QUOTE_ALL).removesuffix("\r\n"),
            "\n"
            + make_csv_text(
                records, ["Otra", *reversed(HEADERS), "Otra"], lineterminator="\n"
            ),
            make_csv_text(records) + '\r\nshort;5" disk\r\n' + "long;" * 20,
        ]
        invalid_contents = [
            "",
            "\ufeff",
            make_csv_text([]),
            make_csv_text(records, HEADERS[1:]),
            '<p a="1>\n500;</p>',
        ]
        return rng.choice(valid_contents * 2 + invalid_contents)

    rows = [
        make_download(n, rng.choice(FILENAMES), random_content(), rng.randint(0, 2))
        for n in range(50)
    ]
    return rows + rng.choices(rows, k=10)


def lots(rng: random.Random) -> list[dict]:
    def random_amount() -> object:
        return rng.choice(
            [euros(rng.choice([100, 100, -100, 0.1, 9000, 14999.99, 15000])), None]
        )

    def random_awardee(tax_id: str | None) -> str | None:
        similar_name = f"CONSTRUCCIONES Ñ{(tax_id or '')[-1:] * rng.randint(1, 2)}"
        return rng.choice(
            NAMES
            if tax_id in ("B1", "b-1", "A1", None)
            else [similar_name, "VARIOS", None]
        )

    base_dates = [
        date(2021, 12, 31),
        date(2023, 3, 1),
        date(2024, 12, 31),
        date(2025, 12, 31),
    ]
    rows = [
        {
            **{
                column: rng.choice(TEXT_CHOICES[column])
                for column in (C.PUBLICATION_TYPE, C.PROCEDURE)
            },
            C.CASE_NUMBER: rng.choice([None, "", "E0", f"E{rng.randrange(99)}"]),
            C.REF_NUMBER: rng.choice([None, "007"]),
            C.TITLE: rng.choice([None, "", "Compra de papel", "Obra del puente"]),
            C.LOT: lot_number,
            C.CONTRACT_ID: str(rng.randrange(2000)),
            C.ROOT_AUTHORITY: rng.choice(["R", "", None]),
            C.AUTHORITY: rng.choice(
                ["H", "H", "", None, "ñ" * 30 + "1", "ñ" * 30 + "2"]
            ),
            C.CONTRACT_TYPE: rng.choice(
                ["Obras", "Obras", "obras", "Servicios", "Desconocido"]
            ),
            C.DATE: rng.choice(base_dates)
            + timedelta(days=rng.choice([0, 0, 1, 29, 30, 66_000])),
            C.TAX_ID: (tax_id := rng.choice(TAX_IDS)),
            C.AWARDEE: random_awardee(tax_id),
            C.BIDS: rng.choice([1, 1, 2, 0, -1, None]),
            **{column: random_amount() for column in (C.BUDGET, *C.AMOUNTS)},
            C.TOTAL: random_amount() or euros(0),
        }
        for lot_number in range(1, 501)
    ]
    minor_contract_fields = {
        C.PUBLICATION_TYPE: "Contratos menores",
        C.AUTHORITY: "H",
        C.TAX_ID: "B1",
    }
    return [row | minor_contract_fields for row in rows[:80]] + rows[80:]
