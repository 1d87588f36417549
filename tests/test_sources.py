"""Test file decoding and table storage. The corrupt files are synthetic test data."""

import csv
import io
import random
import tracemalloc
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimtrail.jobs import intake
from claimtrail.plans import quality
from claimtrail.session import working_files
from claimtrail.sources import delimited, external, extracts, folders, landing, store
from claimtrail.sources.reports import Run
from claimtrail.sources.store import Store, publishing
from claimtrail.sources.workbook import SheetNotFound, sheet_rows
from tests.support.files import CUTOFF_DATE, create_raw_files_df, workbook
from tests.support.frames import collect_multiset, create_df, collect_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "a;b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "one\ntwo",
    "one\r\ntwo",
    "lone\rreturn",
    "\n",
    "#hash",
    "📦 ñ",
    "007",
    "nul\0",
    "x" * 200_000,
]


def get_max_row_group_bytes(directory):
    """Return the decoded size in bytes of the largest Parquet row group under a directory."""
    files = map(pq.ParquetFile, Path(urlparse(directory).path).rglob("*.parquet"))
    return max(
        file.read_row_group(n).nbytes
        for file in files
        for n in range(file.num_row_groups)
    )


def decode_with_peak_memory(kind, content, with_records):
    """Decode a valid file and return its headers, record count, and peak memory usage in bytes."""
    batch = pa.RecordBatch.from_pylist(
        [dict(path="a", cut=CUTOFF_DATE, kind=kind, content=content)]
    )
    tracemalloc.start()
    try:
        blocks = pa.Table.from_batches(landing._decode_batches([batch], with_records))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return blocks["headers"][0].as_py(), sum(map(len, blocks["records"])), peak_bytes


@pytest.fixture
def heavy_files(spark, monkeypatch):
    """Return a DataFrame in a new session with 200 files of 100 kB, all in one partition.

    Also patch the decoder to raise MemoryError on any input or output batch over 5 MB.
    """
    original_decode = landing._decode_batches

    def check_batch_size(batch):
        if batch.nbytes > 5e6:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def decode_with_size_limit(batches, with_records):
        return map(
            check_batch_size,
            original_decode(map(check_batch_size, batches), with_records),
        )

    monkeypatch.setattr(landing, "_decode_batches", decode_with_size_limit)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    ids_df = (
        spark.newSession()
        .range(0, 200 * num_partitions, 1, num_partitions)
        .filter("id < 200")
    )
    text = F.concat(
        F.lit("nro_devolucion;local\n"), "id", F.lit(";"), F.lit("x" * 100_000)
    )
    return ids_df.select(
        F.col("id").cast("string").alias("path"),
        F.lit(CUTOFF_DATE.isoformat()).cast("date").alias("cut"),
        F.lit("returns").alias("kind"),
        text.cast("binary").alias("content"),
    )


def test_delimited_records_follow_quoting_rules():
    content = '\N{BYTE ORDER MARK}a,b\r\n\r\n"x,""1""\n2",y\rz\nshort\n""\n'.encode()
    expected = [["a", "b"], ['x,"1"\n2', "y\rz"], ["short"], [""]]
    assert list(delimited.decode_records(content)) == expected


@given(st.lists(st.lists(st.text(), min_size=2, max_size=3)), st.sampled_from(";,"))
def test_delimited_records_round_trip(records, separator):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows([["a", "b"], *records])
    assert list(delimited.decode_records(buffer.getvalue().encode()))[1:] == records


def test_decodes_all_cell_types():
    shared_strings = "<si><t> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    cells = {
        '<c t="s"><v>0</v></c>': " a ",
        '<c t="s" s="1"><v>1</v></c>': "rich",
        '<c t="inlineStr"><is><t>a &amp; b</t></is></c>': "a & b",
        "<c><v>1.50</v></c>": "1.50",
        '<c s="1"><v>44651</v></c>': "2022-03-31 00:00:00",
        '<c s="2"><v>44651.586805555555</v></c>': "2022-03-31 14:05:00",
        '<c s="3"><v>44651</v></c>': "44651",
        '<c s="1"><v>1E+20</v></c>': "1E+20",
        '<c t="str"><f>A1</f><v>result</v></c>': "result",
        '<c t="b"><v>1</v></c>': "1",
        '<c s="1"/>': None,
    }
    content = workbook({"DB": f"<row>{''.join(cells)}</row>"}, shared_strings)
    assert sheet_rows(content, "DB") == [(1, list(cells.values()))]


def test_sparse_sheet_preserves_row_and_column_positions():
    content = workbook({"DB": '<row r="7"><c r="AB7"><v>1</v></c></row>'})
    assert sheet_rows(content, None) == [(7, [None] * 27 + ["1"])]


def test_selects_sheet_by_tab_order_or_exact_name():
    content = workbook({"Resumen": [["first"]], "DB": [["second"]]})
    assert sheet_rows(content, None) == [(1, ["first"])]
    assert sheet_rows(content, "DB") == [(1, ["second"])]
    with pytest.raises(SheetNotFound):
        sheet_rows(content, "db")


def test_supports_1904_date_system():
    row = '<row><c s="1"><v>1</v></c></row>'
    content = workbook({"DB": row}, properties='<workbookPr date1904="1"/>')
    assert sheet_rows(content, None) == [(1, ["1904-01-02 00:00:00"])]


def test_invalid_files_get_error_status_without_affecting_others(spark):
    valid_workbook = workbook({"DB": [["f4", "status_final"]]})
    files = {
        "ok/header only": ("closures", valid_workbook),
        "ok/unnamed columns": ("returns", b"local;;nro_devolucion;\n"),
        "ok/blank ledger": ("ledger", workbook({"Hoja1": []})),
        "unreadable/empty": ("returns", b""),
        "unreadable/utf-16": ("returns", "nro_devolucion;local\n".encode("utf-16")),
        "unreadable/bad last byte": ("returns", b"nro_devolucion;local\n1;2\n\xff"),
        "unreadable/cut off": ("closures", valid_workbook[:-40]),
        "unreadable/bad last row": ("ledger", workbook({"Hoja1": "<row/><row>"})),
        "unreadable/bad address": (
            "ledger",
            workbook({"Hoja1": '<row><c r="ZZZZZZZZ1"/></row>'}),
        ),
        "unreadable/other kind": ("photos", valid_workbook),
        "no_sheet/": ("closures", workbook({"Hoja1": [["f4", "status_final"]]})),
        "repeated_header/": ("returns", b"local;local\n"),
        "missing_header/one endless line": (
            "returns",
            b",".join(b"%d" % n for n in range(99_999)),
        ),
        "missing_header/other case": ("returns", b"nro_devolucion;LOCAL\n"),
        "missing_header/in row two": (
            "closures",
            workbook({"DB": [[], ["f4", "status_final"]]}),
        ),
    }
    for with_records in (True, False):
        blocks_df = landing.decode_files(
            create_raw_files_df(spark, files), with_records
        )
        results = {row.path: row for row in landing.file_statuses(blocks_df).collect()}
        assert [results[path].status for path in files] == [
            path.split("/")[0] for path in files
        ]
        assert results["repeated_header/"].reason == "local"
        assert results["missing_header/other case"].reason == "local"


def test_maps_fields_by_header_and_quarantines_overlong_records(spark):
    files = {
        "a": (
            "returns",
            b'nro_devolucion;local\n1; 5\n\n2;5;extra\n3\n"NULL";"Null"\n;\n',
        ),
        "b": ("returns", b"local,costo,nro_devolucion\n6,9,4\n"),
    }
    blocks_df = landing.decode_files(create_raw_files_df(spark, files))
    landed_df = landing.land_records(blocks_df, "returns")
    assert sorted(
        collect_rows(
            landed_df, "path", "source_row", "return_id", "location_id", "cost"
        )
    ) == [
        ("a", 2, "1", " 5", None),
        ("a", 4, "3", None, None),
        ("a", 5, None, "Null", None),
        ("a", 6, None, None, None),
        ("b", 2, "4", "6", "9"),
    ]
    overlong_rows = collect_rows(
        landing.overlong_records(blocks_df), "path", "source_row", "fields"
    )
    assert overlong_rows == [("a", 3, ["2", "5", "extra"])]


def test_multi_block_file_lands_all_records_with_one_status(spark):
    record_count = 2 * landing.RECORDS_PER_BLOCK + 1
    files = {"a": ("returns", b"nro_devolucion;local\n" + b"1;5\n" * record_count)}
    blocks_df = landing.decode_files(create_raw_files_df(spark, files))
    row_numbers = collect_rows(landing.land_records(blocks_df, "returns"), "source_row")
    assert sorted(row_numbers) == list(zip(range(2, record_count + 2)))
    assert landing.file_statuses(blocks_df).count() == 1


def test_landing_limits_batch_and_row_group_size(heavy_files, tmp_path):
    run = Run(heavy_files.sparkSession, str(tmp_path), CUTOFF_DATE, CUTOFF_DATE)
    with working_files(run.spark) as temp_dir:
        landed_df = intake.land_kind(heavy_files, "returns", run).read("records")
        assert get_max_row_group_bytes(temp_dir) < 5e6
    actual = collect_rows(
        landed_df.select("path", "return_id", F.length("location_id"))
    )
    assert sorted(actual) == sorted((str(n), str(n), 100_000) for n in range(200))


def test_file_validation_limits_batch_size(heavy_files, tmp_path):
    single_line = F.replace(F.col("content").cast("string"), F.lit("\n"), F.lit(""))
    content = F.when(F.length("path") == 3, single_line.cast("binary")).otherwise(
        F.col("content")
    )
    run = Run(heavy_files.sparkSession, str(tmp_path), CUTOFF_DATE, CUTOFF_DATE)
    report = intake.check_files(heavy_files.withColumn("content", content), run)
    statuses = dict(collect_rows(report.read("files"), "path", "status"))
    assert statuses == {
        str(n): "ok" if n < 100 else "missing_header" for n in range(200)
    }
    assert report.read("rejected_files").count() == 100


@pytest.mark.parametrize("with_records", [False, True])
def test_large_text_file_is_decoded_incrementally(with_records):
    text = "\N{BYTE ORDER MARK}nro_devolucion;local\n" + f"📦\r;{'x' * 200}\n" * 60_000
    content = text.encode()
    headers, record_count, peak_bytes = decode_with_peak_memory(
        "returns", content, with_records
    )
    assert (headers, record_count) == (
        ["nro_devolucion", "local"],
        60_000 if with_records else 0,
    )
    assert peak_bytes < len(content) + 8e6


@pytest.mark.parametrize("with_records", [False, True])
def test_large_sheet_is_decoded_incrementally(with_records):
    content = workbook({"Hoja1": '<row><c r="V1"><v>10</v></c></row>' * 80_000})
    headers, record_count, peak_bytes = decode_with_peak_memory(
        "ledger", content, with_records
    )
    assert (headers, record_count) == (
        [None] * 21 + ["10"],
        79_999 if with_records else 0,
    )
    assert peak_bytes < 6e6


@given(st.text('";,\r\nañ📦\N{BYTE ORDER MARK}'), st.integers(1, 9))
def test_decoded_records_are_independent_of_chunk_size(text, chunk_size):
    expected = list(
        delimited.split_records(text, delimited.detect_separator(text) or ",")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(delimited, "_BYTES_PER_PIECE", chunk_size)
        assert list(delimited.decode_records(text.encode("utf-8-sig"))) == expected


def test_trailing_corruption_rejects_entire_large_file(spark):
    text = b"nro_devolucion;local\n" + b"1;5\n" * 300_000
    rows_xml = '<row><c r="V1"><v>10</v></c></row>' * 20_000
    files = {
        "text": ("returns", text + b"\xff"),
        "sheet": (
            "ledger",
            workbook({"Hoja1": rows_xml + '<row><c t="s"><v>7</v></c></row>'}),
        ),
    }
    for with_records in (True, False):
        blocks_df = landing.decode_files(
            create_raw_files_df(spark, files), with_records
        )
        actual = sorted(collect_rows(blocks_df, "path", "status", "records", "reason"))
        assert [row[:3] for row in actual] == [
            (path, "unreadable", []) for path in sorted(files)
        ]
        assert f"byte 0xff in position {len(text)}:" in actual[1][3]


@pytest.mark.parametrize("count", [10, 20_000])
def test_duplicate_row_numbers_keep_last_occurrence(spark, count):
    values = [
        (2, "old"),
        *[(n, "once") for n in range(3, count)],
        (1, "header"),
        (2, "new"),
    ]
    rows_xml = "".join(
        f'<row r="{n}"><c r="V{n}"><v>{value}</v></c></row>' for n, value in values
    )
    blocks_df = landing.decode_files(
        create_raw_files_df(spark, {"a": ("ledger", workbook({"Hoja1": rows_xml}))})
    )
    cells = collect_rows(landing.land_cells(blocks_df), "source_row", "header", "value")
    assert sorted(cells) == [
        (n, "header", "once" if n > 2 else "new") for n in range(2, count)
    ]


def test_first_header_determines_ledger_layout(spark):
    name_headers = ["Nombre de deudor", "Nombre del proveedor"]
    rows = [
        ["1", "2", "debtor", "vendor"],
        ["nan", "", None, None],
        [None] * 4 + ["unnamed"],
    ]
    files = {
        "customer": (
            "ledger",
            workbook({"Hoja1": [["Cliente", "Proveedor", *name_headers], *rows]}),
        ),
        "vendor": (
            "ledger",
            workbook({"Hoja1": [["Proveedor", "Cliente", *name_headers], rows[0]]}),
        ),
    }
    landed_df = landing.land_records(
        landing.decode_files(create_raw_files_df(spark, files)), "ledger"
    )
    assert len(landed_df.columns) == 3 + 22
    assert sorted(
        collect_rows(landed_df, "path", "source_row", "party_id", "party_name")
    ) == [
        ("customer", 2, "1", "debtor"),
        ("customer", 4, None, None),
        ("vendor", 2, "1", "vendor"),
    ]


def test_landed_cells_preserve_position_and_allow_null_headers(spark):
    rows = [["f4", "status_final", ""], [], [" 1", "N/A", "a", None, "b"]]
    blocks_df = landing.decode_files(
        create_raw_files_df(spark, {"a": ("closures", workbook({"DB": rows}))})
    )
    cells = collect_rows(
        landing.land_cells(blocks_df), "source_row", "column_number", "header", "value"
    )
    assert sorted(cells) == [(3, 1, "f4", " 1"), (3, 3, None, "a"), (3, 5, None, "b")]


def test_header_inventory_counts_each_accepted_file_once(spark):
    files = {
        "a": (
            "returns",
            "nro_devolucion;local;AÑO;año\n1;;2;3\n1;5;2;3;overlong\n".encode(),
        ),
        "b": ("returns", b"nro_devolucion;local;\nNA;5;unnamed\n"),
        "rejected": ("returns", b"local;other\n5;5\n"),
        "posted": ("ledger", workbook({"Hoja1": [["Referencia"], ["A-1"]]})),
        "blank": ("ledger", workbook({"Hoja1": []})),
    }
    inventory_df = quality.header_inventory(
        landing.decode_files(create_raw_files_df(spark, files))
    )
    assert sorted(collect_rows(inventory_df.drop("cut", "kind"))) == [
        ("año", 1, 2, False),
        ("local", 2, 1, True),
        ("nro_devolucion", 2, 1, True),
        ("referencia", 1, 1, False),
    ]


def test_infers_cutoff_date_and_kind_from_file_path(spark, tmp_path):
    root = tmp_path / "in put+ñ"
    contents = {
        "221104/bajas 1+2%.csv": b"x",
        "221104/bajas_vacio.csv": b"",
        "221104/notas.txt": b"y",
        "2022-10-07/partidas/a.xlsx": b"z",
        "archive/bajas.csv": b"old",
    }
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    files_df = folders.read_cut_folders(spark, str(root))
    assert sorted(collect_rows(files_df, "path", "cut", "kind", "content")) == [
        ("2022-10-07/partidas/a.xlsx", date(2022, 10, 7), "ledger", b"z"),
        ("221104/bajas 1+2%.csv", date(2022, 11, 4), "writeoffs", b"x"),
        ("221104/bajas_vacio.csv", date(2022, 11, 4), "writeoffs", None),
        ("221104/notas.txt", date(2022, 11, 4), "unknown", b"y"),
        ("archive/bajas.csv", None, "writeoffs", None),
    ]


def test_reads_only_requested_cutoff_and_reports_misnamed_folders(spark, tmp_path):
    for name in ("221104", "221007", "221104_b", "20221104", "221131", "copy [1]"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "devoluciones.csv").write_text("nro_devolucion;local\n")
    files_df = folders.read_cut_folders(spark, str(tmp_path), cut=CUTOFF_DATE)
    assert [path.split("/")[-2] for path in files_df.inputFiles()] == ["221104"]
    statuses = collect_rows(
        landing.file_statuses(landing.decode_files(files_df)), "path", "status"
    )
    assert {path.split("/")[0]: status for path, status in statuses} == {
        "221104": "ok",
        **dict.fromkeys(["221104_b", "20221104", "221131", "copy [1]"], "misplaced"),
    }


def test_detects_separator_from_first_non_empty_line():
    assert list(delimited.decode_records(b"\n\r\na;b\n1,2;3")) == [
        ["a", "b"],
        ["1,2", "3"],
    ]


@pytest.mark.parametrize("split, stretch", [("128m", 1 << 20), ("1500", 40)])
def test_split_decoding_matches_whole_file_decoding(
    spark, tmp_path, configure, split, stretch
):
    rng = random.Random(1)
    tokens = ['"', '""', ";", ",", "\n", "\n", "\r\n", "\r", "ab", "ñ📦", "NA", " "]
    header = "nro_devolucion;local;Nº int.\n"
    texts = {
        "plain": header
        + '"two\nlines";05;"a ""b"""\nshort\n1;2;3;overlong\n\nNA;5" tube;x',
        "marked": "\N{BYTE ORDER MARK}\r\n\n" + header + '1;2;"never\nclosed',
        "long field": header + '1;"' + "line;\n" * 900 + '";3\n4;5;"open\n',
        "commas": header.replace(";", ",") + "".join(rng.choices(tokens, k=3_000)),
        "noise": header + "".join(rng.choices(tokens, k=3_000)),
        "header only": header.strip(),
        "no header": "local\n1\n",
        "blank": "\n\n",
        "empty": "",
    }
    contents = {name: text.encode() for name, text in texts.items()}
    contents["late damage"] = contents["plain"] + b"\n1;2" * 999 + b"\xff"
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = {name: ("returns", content) for name, content in contents.items()}
    whole_file_df = landing.decode_files(create_raw_files_df(spark, files))

    configure(
        {
            "spark.sql.files.maxPartitionBytes": split,
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    split_df = extracts.decode_extract(
        spark, str(tmp_path), "returns", CUTOFF_DATE, stretch
    )
    split_df = split_df.withColumn(
        "path", F.url_decode(F.substring_index("path", "/", -1))
    )

    def collect_outputs(blocks_df):
        records_df = landing.land_records(blocks_df, "returns").withColumn(
            "others", F.to_json("others")
        )
        overlong_df = landing.overlong_records(blocks_df).withColumn(
            "fields", F.to_json("fields")
        )
        return (
            collect_multiset(records_df),
            collect_multiset(overlong_df),
            collect_multiset(landing.file_statuses(blocks_df), "path", "status"),
        )

    assert collect_outputs(split_df) == collect_outputs(whole_file_df)
    plain_df = landing.land_records(split_df.filter("path = 'plain'"), "returns")
    assert sorted(
        collect_rows(plain_df, "source_row", "return_id", "location_id", "others")
    ) == [
        (2, "two\nlines", "05", [("Nº int.", 'a "b"')]),
        (3, "short", None, [("Nº int.", None)]),
        (5, None, '5" tube', [("Nº int.", "x")]),
    ]


@pytest.mark.parametrize(
    "note", ["one line " * 10, "ten\nlines" * 10], ids=["plain", "broken"]
)
def test_large_extract_is_staged_in_small_row_groups(spark, tmp_path, configure, note):
    row_numbers = range(2, 20_002)
    text = "nro_devolucion;local\n" + "".join(
        f'{row_num};"{note}"\n' for row_num in row_numbers
    )
    (tmp_path / "large").write_text(text)
    configure({"spark.sql.shuffle.partitions": "2"})
    with working_files(spark) as temp_dir:
        blocks_df = extracts.decode_extract(
            spark, str(tmp_path), "returns", CUTOFF_DATE, stretch_bytes=2_000
        )
        landed_df = landing.land_records(blocks_df, "returns")
        actual = sorted(
            collect_rows(landed_df, "source_row", "return_id", "location_id")
        )
        assert actual == [(row_num, str(row_num), note) for row_num in row_numbers]
        assert get_max_row_group_bytes(temp_dir) < len(text) / 10


def test_export_round_trips_edge_case_text(spark, tmp_path):
    records = [
        (t, Decimal("-0.05"), datetime(2022, 9, 11, 0, 30, 5), t)
        for t in EDGE_CASE_TEXTS
    ]
    df = create_df(
        spark,
        records,
        "first string, cost decimal(18,2), at timestamp_ntz, last string",
    )
    delimited.write_export(df, str(tmp_path / "export"))
    assert collect_multiset(
        delimited.read_export(spark, str(tmp_path / "export"), df.schema)
    ) == collect_multiset(df)


@pytest.mark.parametrize("source_kind", ["orc", "json"])
def test_copy_table_preserves_source_schema_and_rows(spark, tmp_path, source_kind):
    source_df = create_df(
        spark, list(enumerate([None, *EDGE_CASE_TEXTS])) * 2, "number long, text string"
    )
    options = {"path": str(tmp_path / "source")}
    source_df.write.format(source_kind).save(**options)
    copied_df = external.copy_table(
        spark, source_kind, options, str(tmp_path / "copy"), "texts"
    )
    assert copied_df.dtypes == source_df.dtypes
    assert collect_multiset(copied_df) == collect_multiset(source_df)


def test_readers_see_only_committed_versions(spark, tmp_path):
    root = str(tmp_path)
    with publishing(spark, root) as first_txn:
        first_txn.write_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(KeyboardInterrupt), publishing(spark, root) as aborted_txn:
        aborted_txn.write("a", spark.range(5))
        raise KeyboardInterrupt
    assert Store(spark, root).read("a").count() == 1

    with publishing(spark, root) as second_txn:
        second_txn.write_all(
            {"a": spark.range(0)}, if_any={"b": spark.range(0), "c": spark.range(3)}
        )
    assert Store(spark, root).tables == ["a", "c"]
    assert first_txn.read("b").count() == 2
    with pytest.raises(LookupError, match="no table 'b'"):
        Store(spark, root).read("b")


def test_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path)):
        with publishing(spark, str(tmp_path)) as concurrent_txn:
            concurrent_txn.notes["writer"] = "faster"
    assert Store(spark, str(tmp_path)).notes == {"writer": "faster"}


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_KEYED_PARTS", 2)
    expected = {}
    for changes in [{"a": 1, None: 1}, {"b": 2, None: 2}, {"a": None}, {"b": 4}]:
        with publishing(spark, str(tmp_path), keep=True) as txn:
            txn.upsert(
                "t", create_df(spark, changes.items(), "key string, value int"), ["key"]
            )
        expected |= changes
        assert collect_multiset(Store(spark, str(tmp_path)).read("t")) == dict.fromkeys(
            expected.items(), 1
        )
        assert len(txn.paths("t")) <= 2


def test_appends_are_compacted_without_data_loss(spark, tmp_path):
    for i in range(50):
        with publishing(spark, str(tmp_path), keep=True) as txn:
            txn.append("t", spark.range(i, i + 1, numPartitions=1))
        assert txn.version == i + 1 and len(txn.paths("t")) <= 8
    assert sorted(collect_rows(Store(spark, str(tmp_path)).read("t"))) == [
        (n,) for n in range(50)
    ]
    (tmp_path / "_manifests" / "00000001.json").unlink()
    assert Store(spark, str(tmp_path)).version == 50


def test_pushdown_filter_prunes_clustered_table_scan(spark, tmp_path):
    keys_df = spark.range(1_000_000).select(F.hex(F.xxhash64("id")).alias("key"))
    with publishing(spark, str(tmp_path)) as txn:
        txn.append("t", keys_df, cluster_by="key")
    filtered_df = txn.read("t").filter(
        store.build_pushdown_filter(keys_df.limit(3), "key")
    )
    assert len(filtered_df.collect()) == 3
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
