"""A small data snapshot with hand-computed expected results. All rows are synthetic."""

from tests.support.files import encode
from tests.support.frames import parse_rows

WRITEOFFS = parse_rows("""
    folio;type_code;state_code;reserved_at;cause;destination;location_id;location_name;upc;cost
    1;4;2;2022-01-01;Recobro a transportadora;DEPRISA;101;Norte;u1;1000000
    1;4;2;2022-01-01;Recobro a transportadora;DEPRISA;101;Norte;u1;1500000
    2;4;2;2022-03-31;Recobro a transportadora;tcc via corona;9951;Centro;u2;300000
    2;4;1;2022-03-31;Recobro a transportadora;tcc;9951;Centro;u2;1
    3;4;2;2022-05-10;Recobro a transportadora;otro;101;;u3;400000
    4;4;2;2022-11-04;Recobro a transportadora;a cargo;101;Norte;u4;500000
    5;4;2;2022-11-05;Recobro a transportadora;vueltap;101;Norte;u5;600000
    6;4;2;2022-05-10;Recobro a transportadora;roterdan;101;Norte;u6;700000
    7;4;2;2022-05-01;Recobro a transportadora;exxe;101;Norte;u7;800000
    8;4;2;2022-02-01;Recobro a transportadora;linio;101;Norte;u8;900000
    20;04;2;2022-02-01;Recobro a transportadora;tcc;101;Norte;u9;1
    21;4;2;2021-12-31;Recobro a transportadora;tcc;101;Norte;u9;1
    22;4;2;2022-02-01;Merma;tcc;101;Norte;u9;1,5
""")

for line in WRITEOFFS:
    line["product_line"] = "j11" if line["upc"] in ("u1", "u4") else "j02"

TRACKING = parse_rows("""
    folio;case_id;doc_type;ledger_ref;tracking_status
    1;C1;FELE;A-1;OK ENVIADO A CONTABILIDAD
    1;C0;NC;Z-9;PENDIENTE
    2;C2;REXO;;OK ENVIADO A CONTABILIDAD
    3;;NOTA CREDITO;B-2;OK ENVIADO A CONTABILIDAD
    6;C6;FELE;B-2;OK ENVIADO A CONTABILIDAD
    7;C7;CXC;B2;OK ENVIADO A CONTABILIDAD
    8;C8;NC;D-3;PENDIENTE
    9;C9;OTRO;A-1;F4 DE MERMA
""")

LEDGER = parse_rows("""
    ledger_ref;posted_at;posting_type;amount
    A-1;2022-02-15;DR;2600000
    A1;2022-03-15;DR;999
    B-2;2022-04-01;KG;1800000
    D-3;2022-02-20;KG;
    ;2022-01-05;DR;5
""")

CLOSURES = parse_rows("""
    folio;closure_status
    1;Cierre x F4 cobrado a terceros
    1;Cierre x F4 cobrado a terceros
    2;Abierto
    21;Cierre x F4 cobrado a terceros
""")

CASES = parse_rows("""
    case_id;case_created_at;case_owner;case_state;case_service;case_group;case_cost
    C1;2021-12-20;o;closed;s;g;10
    C1;2021-12-20;o;closed;s;g;20
    C2;2022-03-01;o;closed;s;;30
    C6;2022-05-01;o;closed;s;g;
""")

RETURNS = parse_rows("""
    return_id;location_id;cost
    R1;101;5
    R1;9951;
    R2;7;sin costo
    R2;;5
    R3;101;5
""")

UNSUPPORTED = [{"return_id": "R1"}, {"return_id": "R2"}, {"return_id": "R2"}]

TABLES = {
    "writeoff_lines": WRITEOFFS,
    "tracking_rows": TRACKING,
    "ledger_postings": LEDGER,
    "closure_rows": CLOSURES,
    "case_lines": CASES,
    "return_lines": RETURNS,
    "unsupported_returns": UNSUPPORTED,
}

RAW_FILES = {
    path: (kind, encode(kind, rows))
    for path, kind, rows in [
        ("bajas.csv", "writeoffs", WRITEOFFS),
        ("seguimiento.xlsx", "tracking", TRACKING),
        ("partidas/acreedores.xlsx", "ledger", LEDGER),
        ("cierres.xlsx", "closures", CLOSURES),
        ("casos.csv", "cases", CASES),
        ("devoluciones.csv", "returns", RETURNS),
        ("sin_documentos.xlsx", "unsupported", UNSUPPORTED),
    ]
}
