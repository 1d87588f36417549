"""Small source tables with many nulls, duplicates, ties and boundary values.

All data is synthetic, including the malformed amounts and dates.
"""

import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq


def _string_fields(names):
    return dict.fromkeys(names.split(), pa.string())


_LINEAGE_FIELDS = {"source_file": pa.string(), "source_row": pa.int64()}
_TRACKING_FIELDS = _string_fields("folio case_id doc_type ledger_ref tracking_status")
SCHEMAS = {
    name: pa.schema(columns)
    for name, columns in {
        "writeoff_lines": _string_fields(
            "folio type_code state_code cause destination reserved_at registered_at location_id "
            "location_name upc cost product_line quantity unit_cost sku notes approval_ref"
        ),
        "tracking_rows": _TRACKING_FIELDS
        | _string_fields("carrier_name sku tracked_cost")
        | _LINEAGE_FIELDS,
        "tracking_history": {"cut": pa.date32()} | _TRACKING_FIELDS | _LINEAGE_FIELDS,
        "closure_rows": _string_fields("folio closure_status case_id closed_at"),
        "ledger_postings": _string_fields(
            "entry_id invoice_ref ledger_ref posted_at amount posting_type clearing_status "
            "clearing_entry created_by ledger_carrier party_id party_name"
        )
        | _LINEAGE_FIELDS,
        "case_lines": _string_fields(
            "case_id case_created_at case_owner case_state case_service case_group case_cost"
        ),
        "return_lines": _string_fields(
            "return_id location_id returned_at upc quantity cost reason"
        ),
        "unsupported_returns": _string_fields("return_id"),
        "cut_files": _string_fields("path kind")
        | {"cut": pa.date32(), "content": pa.binary()},
    }.items()
}
SCHEMAS["treasury_postings"] = SCHEMAS["ledger_postings"]
SCHEMAS["earlier_cut_files"] = SCHEMAS["cut_files"]

# Fullwidth 'Ａ' sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_KEYS = [None, "", " 1", "01", "Ａ", "📦", "nan"]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "-0.004",
    "0.005",
    "-0.005",
    "80.125",
    "-300",
    "1.234,50",
    " 5",
    "5\n",
    "+5",
    "1e3",
    "5.",
    ".5",
    "٥",
    "1234567890123456",
    "2500000",
    "-1500000",
    "0." + "4" * 60,
]
EDGE_CASE_DATES = [
    None,
    "",
    "sin fecha",
    "2022-02-30",
    "2022-3-1",
    "2022-03-01T10:00:00",
    "2022-03-01 24:00:00",
    "2022-03-01\n",
    "2022-03-01 10:00",
    "1899-12-31",
    "1900-01-01",
    "2000-01-01",
    "2021-12-31 23:59:59",
    "2022-01-01",
    "2022-03-31",
    "2022-03-31 00:00:01",
    "2022-09-11",
    "2022-11-04",
    "2022-11-04 00:00:01",
    "2023-03-15",
    "2024-02-29",
    "9999-12-31 23:59:59",
]
DESTINATIONS = [
    None,
    "",
    "DEPRISA",
    "cobro a Deprisa",
    "cobro a Dperisa",
    "tcc vía Corona",
    "TCC",
    "a\ncargo",
    "a\rcargo",
    "A.CARGO",
    "Ágil cargo",
    "roterdan",
    "pérdida en ruta Servientrega",
    "pérdida en ruta Serbientrega",
    "ver acta, ver ACTA",
    "otro",
]
DOC_TYPES = ["FELE", "NC", "CXC", "REXO", "NOTA CREDITO", "RECIBO DE EXONERACIÓN"]
STATUSES = [
    "OK ENVIADO A CONTABILIDAD",
    "PENDIENTE",
    "F4 DE MERMA",
    "PENDIENTE GENERAR NC ",
    "PENDIENTE GENERAR OC",
    "CD cambia motivo de F4 de recobro a merma",
]
CUTOFF_DATES = [
    date(2022, 2, 28),
    date(2022, 3, 31),
    date(2022, 4, 30),
    date(2022, 6, 30),
]


def generate_source_tables(seed):
    """Generate rows as dicts for every source table except raw files and treasury postings."""
    rng = random.Random(seed)

    def sample_value(common_values, edge_cases=(None,), edge_case_rate=0.12):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else common_values
        )

    def random_key(count, prefix=""):
        return sample_value([f"{prefix}{n}" for n in range(count)], EDGE_CASE_KEYS)

    def random_amount():
        return sample_value(
            ["100", "100", "250.5", "33.33", "500"], EDGE_CASE_AMOUNTS, 0.2
        )

    def random_timestamp(days=50):
        day = date(2022, 2, 20) + timedelta(rng.randrange(days))
        return sample_value([str(day), f"{day} 13:30:00"], EDGE_CASE_DATES, 0.15)

    def random_ledger_ref(count):
        number = rng.randrange(count)
        typos = [f"fe{number:04}", f"FE{number:04} ", f"FE{number:05}", f"F{number:05}"]
        edge_cases = [None, "-", "", "0", *typos]
        return sample_value(
            [f"FE-{number:04}", f"FE{number:04}", f"F-E{number:04}-"], edge_cases, 0.25
        )

    def random_location_id():
        return sample_value(["101", "9951", "7"], [None, "05", "0101"])

    def make_writeoff_line():
        return {
            "folio": "1" if rng.random() < 0.33 else random_key(130),
            "type_code": sample_value(["4"], [None, "04", "4 ", "1"], 0.05),
            "state_code": sample_value(["2"], [None, "1"], 0.05),
            "cause": sample_value(
                ["Recobro a transportadora"],
                [None, "Merma", "recobro a transportadora"],
            ),
            "destination": rng.choice(DESTINATIONS),
            "reserved_at": random_timestamp(),
            "registered_at": random_timestamp(250),
            "location_id": random_location_id(),
            "location_name": sample_value(["Norte"], [None, "", 'Sur; "2"\r\n']),
            "upc": random_key(4, "u"),
            "cost": random_amount(),
            "product_line": sample_value(["j11", "j02"], [None, "J11", ""]),
            "quantity": sample_value(["1"]),
            "unit_cost": random_amount(),
            "sku": random_key(3, "s"),
        }

    def make_tracking_row():
        return {
            "folio": sample_value(
                [random_key(150)],
                [f"{rng.randrange(130)}{suffix}" for suffix in (".0", " ", ".5")],
            ),
            "case_id": sample_value([random_key(300, "c")], edge_case_rate=0.3),
            "doc_type": sample_value(
                DOC_TYPES, [None, "", " FELE\xa0", "nc", "REXO\t", "OTRO"], 0.2
            ),
            "ledger_ref": random_ledger_ref(70),
            "tracking_status": sample_value(
                STATUSES, [None, " ", "PENDIENTE\n", "pendiente"], 0.2
            ),
            "carrier_name": sample_value(["TCC", "Deprisa ", "CORONA"], [None, " "]),
            "sku": random_key(3, "s"),
            "tracked_cost": random_amount(),
        }

    def make_posting():
        return {
            "entry_id": random_key(200, "e"),
            "invoice_ref": random_key(120, "e"),
            "ledger_ref": "FE-0001" if rng.random() < 0.2 else random_ledger_ref(160),
            "posted_at": random_timestamp(120),
            "amount": random_amount(),
            "posting_type": sample_value(["DR", "KG"]),
            "clearing_status": sample_value(["Abierta", "Compensada"]),
            "clearing_entry": sample_value([random_key(60, "k")], edge_case_rate=0.7),
            "created_by": sample_value(["clerk"]),
            "ledger_carrier": rng.choice(DESTINATIONS),
        }

    def make_closure_row():
        status = sample_value(
            ["Cierre x F4 cobrado a terceros"], [None, "Abierto"], 0.3
        )
        return {
            "folio": random_key(170),
            "closure_status": status,
            "case_id": random_key(300, "c"),
            "closed_at": random_timestamp(),
        }

    def make_case_line():
        return {
            "case_id": random_key(200, "c"),
            "case_created_at": sample_value(
                ["2022-01-05", "2022-01-05 00:00:00"], EDGE_CASE_DATES
            ),
            "case_owner": sample_value(["a"], [None, "b"]),
            "case_state": sample_value(["a"], [None, "b"]),
            "case_service": sample_value(["a"], [None, "b"]),
            "case_group": sample_value(["a"], [None, "b"]),
            "case_cost": random_amount(),
        }

    def make_return_line():
        return {
            "return_id": random_key(40, "r"),
            "location_id": random_location_id(),
            "returned_at": random_timestamp(),
            "upc": random_key(4, "u"),
            "cost": random_amount(),
        }

    def generate_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def generate_with_lineage(make_row, count):
        positions = rng.sample(
            [(file, row) for file in "aBＡ📦" for row in range(2, count)], count
        )
        return [
            make_row() | {"source_file": file, "source_row": row}
            for file, row in positions
        ]

    def mutate_random_field(row):
        field = rng.choice(list(_TRACKING_FIELDS))
        return row | {field: make_tracking_row()[field]}

    history, snapshot = [], generate_with_lineage(make_tracking_row, 160)
    for cutoff_date in CUTOFF_DATES:
        snapshot = [
            mutate_random_field(row) if rng.random() < 0.5 else row for row in snapshot
        ]
        history += [
            row | {"cut": cutoff_date} for row in snapshot if rng.random() < 0.85
        ]

    return {
        "writeoff_lines": generate_with_duplicates(make_writeoff_line, 500),
        "tracking_rows": generate_with_lineage(make_tracking_row, 220),
        "tracking_history": history,
        "closure_rows": generate_with_duplicates(make_closure_row, 90),
        "ledger_postings": generate_with_lineage(make_posting, 300),
        "case_lines": generate_with_duplicates(make_case_line, 400),
        "return_lines": generate_with_duplicates(make_return_line, 60),
        "unsupported_returns": generate_with_duplicates(
            lambda: {"return_id": random_key(40, "r")}, 30
        ),
    }


def write(data_dir, tables):
    """Write all source tables to `data_dir` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
