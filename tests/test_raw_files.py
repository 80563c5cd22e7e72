"""Compare raw file jobs with Python's CSV reader on synthetic files with deliberately malformed records."""

import csv
import io
import random
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tests.shops import generate_edge_case_tables, write_shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_at_commit,
    run_reference_sql,
    collect_tuples,
    settings,
)
from tillstar.functions.text import MISSING_VALUE_TOKENS
from tillstar.plans.loading import (
    csv_to_star_schema,
    extract_feed_files,
    raw_folder_daily_load,
)
from tillstar.plans.loading.sql import DAILY_CATCHUP_LOAD, FACT_COLUMNS, CANDIDATE_CTES
from tillstar.plans.quality import feed_file_manifest
from tillstar.schemas import MALFORMED_RECORDS, FACT_INVOICES, STAR_SCHEMA_TABLES
from tillstar.sources import raw_files
from tillstar.sources.table import Table
from tillstar.streaming import stream_file_ingest
from tillstar.streaming.runner import Pace

HEADER = (
    b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# Numeric field index -> (decimal scale, magnitude bound).
NUMBER_RANGES = {3: (0, 2**31), 5: (2, 10**16), 6: (0, 2**63)}


def record(
    description="MUG", quantity="1", price="2.5", customer="17.0", country="Arden"
):
    return f"9,A1,{description},{quantity},1/2/2023 3:04,{price},{customer},{country}".encode(
        "cp1254"
    )


def edge_case_records():
    non_ascii_chars = bytes(range(128, 256)).decode("cp1254", errors="ignore")
    texts = [
        non_ascii_chars,
        '"A, B"',
        '"9"" TIN"',
        '""""',
        '""',
        '"NA"',
        '9" TIN',
        " padded ",
        '" padded "',
        "back\\",
    ]
    texts += ['"back\\"', "#1", "na", "x" * 5000, "lone\rreturn", *MISSING_VALUE_TOKENS]
    numbers = [
        "-0",
        "007",
        "1.00",
        "1.5",
        "1.230",
        "1.234",
        "1e3",
        "+1",
        " 1",
        "1 ",
        "1.",
        ".5",
        "-",
        "2 pcs",
        '"4"',
    ]
    numbers += [
        "NA",
        "2147483647",
        "-2147483648",
        "2147483648",
        "9" * 16,
        "9" * 17,
        str(2**63 - 1),
        str(2**63),
    ]
    return [
        *[
            record(**{field: text})
            for field in ("description", "country")
            for text in texts
        ],
        *[
            record(**{field: number})
            for field in ("quantity", "price", "customer")
            for number in numbers
        ],
        *[
            b"",
            b" ",
            b"#",
            b",,,,,,,",
            b",,,,,,,,",
            b"9,A1",
            record() + b",more",
            b"," * 30_000,
            HEADER,
        ],
    ]


def to_csv_bytes(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        row for row in rows if not any("\n" in str(field) for field in row)
    )
    return HEADER + b"\r\n" + buffer.getvalue().encode("cp1254", errors="replace")


@pytest.fixture(scope="module")
def odd_files(tmp_path_factory):
    feed_rows = [row[2:] for row in generate_edge_case_tables()["invoice_feed"]]
    files = {
        "raw/2023/large.csv": to_csv_bytes(feed_rows[300:]),
        "raw/2023/a small.csv": to_csv_bytes(feed_rows[:150]),
        "raw/z/ş%20+:[x]*.csv": to_csv_bytes(feed_rows[150:300]),
        "_hidden/.odd.csv": b"\n".join([HEADER, *edge_case_records()]),
        "../outside.csv": b"\r\n".join([HEADER, *edge_case_records(), b"", b""]),
        "day=1/blank first line.csv": b"\n" + record(),
        "empty.csv": b"",
        "header only.csv": HEADER + b"\n",
    }
    file_rows = [
        (path, date(2023, 1, day), content)
        for day, (path, content) in enumerate(files.items(), start=1)
    ]
    return write_shop(tmp_path_factory.mktemp("files"), feed_files=file_rows)


@pytest.fixture(params=["odd files in small splits", "sample files"])
def shop(request, spark, odd_files, sample_shop, monkeypatch):
    if request.param == "sample files":
        yield sample_shop
        return
    request.getfixturevalue("like_a_cluster")
    monkeypatch.setattr(raw_files, "PIECE_BYTES", 1000)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "100",
        },
    ):
        yield odd_files


def parse_record(text):
    """Parse a CSV record into its eight values, or return None if it is malformed."""
    fields = [
        field.replace("\0", "\r")
        for field in next(csv.reader([text.replace("\r", "\0")]))
    ]
    fields = [None if field in MISSING_VALUE_TOKENS else field for field in fields]
    if len(fields) != 8:
        return None
    for index, (scale, bound) in NUMBER_RANGES.items():
        if fields[index] is None:
            continue
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", fields[index]):
            return None
        number = Decimal(fields[index])
        if not -bound <= number < bound or number != round(number, scale):
            return None
        fields[index] = round(number + 0, scale) if scale else int(number)
    return fields


def read_reference_files(shop):
    """Map each file path to its size in bytes and its (raw text, parsed fields) records."""
    files = {}
    for path, content in run_reference_sql(
        shop, "SELECT file_path, content FROM feed_files"
    ):
        lines = [
            line for line in re.split("\r?\n", content.decode("cp1254"))[1:] if line
        ]
        files[path] = len(content), [(line, parse_record(line)) for line in lines]
    return dict(sorted(files.items()))


def numbered_records(shop):
    files = read_reference_files(shop).items()
    return [
        (path, record_no, *entry)
        for path, (_, records) in files
        for record_no, entry in enumerate(records, start=1)
    ]


def test_valid_and_malformed_records_preserve_path_and_record_number(
    spark, shop, output
):
    valid_df = extract_feed_files(spark, shop, output)
    malformed_df = Table(spark, output, MALFORMED_RECORDS).read().drop("reason")
    assert_same_rows(
        malformed_df.collect(),
        [row[:3] for row in numbered_records(shop) if not row[3]],
    )
    assert_same_rows(
        valid_df.collect(),
        [
            (path, record_no, *fields)
            for path, record_no, _, fields in numbered_records(shop)
            if fields
        ],
    )


def test_manifest_includes_every_file(spark, shop):
    expected = []
    for path, (size, records) in read_reference_files(shop).items():
        num_malformed = sum(fields is None for _, fields in records)
        expected.append(
            (
                path,
                size,
                len(records),
                num_malformed,
                "has_broken" if num_malformed else "clean" if records else "empty",
            )
        )
    assert_same_rows(feed_file_manifest(spark, shop).collect(), expected)


def test_csv_load_matches_ordered_feed_load(spark, shop, tmp_path):
    feed_rows = [
        (seq, date(2023, 1, 1), *fields)
        for seq, (*_, fields) in enumerate(numbered_records(shop))
        if fields
    ]
    expected_sql = f"""WITH {CANDIDATE_CTES} SELECT {FACT_COLUMNS}, country, description
        FROM first_load JOIN offered_customers USING (customer_id) JOIN offered_products USING (product_id)"""
    assert_matches_sql(
        csv_to_star_schema(spark, shop),
        write_shop(tmp_path, invoice_feed=feed_rows),
        expected_sql,
    )


def test_stream_file_ingest_is_idempotent(spark, shop, output):
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for path, *_, fields in numbered_records(shop):
        if fields:
            quantity, price, customer = fields[3] or 0, fields[5] or 0, fields[6]
            totals[path] = [
                sum(pair)
                for pair in zip(
                    totals[path], (1, customer is None, quantity, quantity * price)
                )
            ]
    expected = [(path, *sums[:3], float(sums[3])) for path, sums in totals.items()]
    for num_batches in (3, 1):
        assert_same_rows(
            stream_file_ingest(spark, shop, output, waves=num_batches).collect(),
            expected,
        )
    assert Table(spark, output, MALFORMED_RECORDS).read().count() == sum(
        not row[3] for row in numbered_records(shop)
    )


def test_ingest_recovers_from_crash_and_processes_new_files(
    spark, empty_shop, tmp_path, output
):
    landing_dir = tmp_path / "landing zone"

    def write_landing_file(name):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            b"\n".join([HEADER, record(), b"broken", record()])
        )

    def ingest():
        return stream_file_ingest(
            spark, empty_shop, output, str(landing_dir), pace=Pace(max_files=1)
        )

    write_landing_file("a/1+1.csv")
    with crash_at_commit("broken_records"):
        ingest()
    write_landing_file("b c/100%.csv")
    assert sorted(collect_tuples(ingest())) == [
        ("a/1+1.csv", 2, 0, 2, 5.0),
        ("b c/100%.csv", 2, 0, 2, 5.0),
    ]
    assert Table(spark, output, MALFORMED_RECORDS).read().count() == 2


def test_csv_quoting_round_trips_special_characters(spark, empty_shop, tmp_path):
    rng = random.Random(6)
    rows = [
        ["".join(rng.choices("\", \\'#aş", k=rng.randint(1, 5))) for _ in range(8)]
        for _ in range(3000)
    ]
    for row in rows:
        row[3] = row[5] = row[6] = None
    (tmp_path / "texts.csv").write_bytes(to_csv_bytes(rows))
    extracted_df = extract_feed_files(spark, empty_shop, raw_folder=str(tmp_path))
    assert_same_rows(
        extracted_df.collect(),
        [("texts.csv", record_no, *row) for record_no, row in enumerate(rows, start=1)],
    )


@pytest.mark.parametrize("job", [extract_feed_files, csv_to_star_schema])
def test_empty_or_missing_raw_folder_raises(spark, empty_shop, tmp_path, job):
    (tmp_path / "2023").mkdir()
    for folder in (None, str(tmp_path), str(tmp_path / "absent")):
        with pytest.raises(FileNotFoundError, match="no raw files"):
            job(spark, empty_shop, raw_folder=folder)


def test_large_file_among_small_files_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(b"\n".join([HEADER, *[record()] * 100_000]))
    for i in range(20):
        (tmp_path / f"{i}.csv").write_bytes(b"\n".join([HEADER, record()]))
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        records_df = raw_files.RawFolder(spark, str(tmp_path)).read()
    sizes = [
        size
        for _, size in records_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 100_020 and max(sizes) < 25_000


def test_record_validation_is_independent_of_length(spark, empty_shop, tmp_path):
    names = [f'"BIG" {"x" * length}' for length in (100, 100_000)]
    records = [
        record(description) for name in names for description in (name, f'"A,B" {name}')
    ]
    (tmp_path / "long.csv").write_bytes(b"\n".join([HEADER, *records]))
    valid_df = extract_feed_files(spark, empty_shop, raw_folder=str(tmp_path))
    assert sorted(collect_tuples(valid_df.select("record_no", "description"))) == [
        (1, names[0]),
        (3, names[1]),
    ]


@pytest.mark.parametrize(
    "job",
    [extract_feed_files, csv_to_star_schema, stream_file_ingest, raw_folder_daily_load],
)
def test_hidden_csv_files_raise_error_listing_paths(spark, empty_shop, tmp_path, job):
    (tmp_path / "_2023").mkdir()
    for name in ("a.csv", "_b.csv", "_2023/c.csv", ".d.csv", "_SUCCESS", ".e.csv.part"):
        (tmp_path / name).write_bytes(b"\n".join([HEADER, record()]))
    with pytest.raises(OSError, match=re.escape("['.d.csv', '_2023/c.csv', '_b.csv']")):
        job(spark, empty_shop, raw_folder=str(tmp_path))


def test_raw_folder_daily_load_matches_incremental_feed_load(
    spark, sample_shop, tmp_path
):
    is_latest = dict(
        run_reference_sql(
            sample_shop,
            "SELECT file_path, delivered_on = max(delivered_on) OVER () FROM feed_files",
        )
    )
    records = [
        (date(2023, 1, 1 + is_latest[path]), *fields)
        for path, *_, fields in numbered_records(sample_shop)
        if fields
    ]
    existing_tables = {
        spec.name: run_reference_sql(sample_shop, f"FROM {spec.name}")
        for spec in STAR_SCHEMA_TABLES
    }
    reference_shop = write_shop(
        tmp_path,
        invoice_feed=[(seq, *row) for seq, row in enumerate(records)],
        **existing_tables,
    )
    metrics_by_day = {
        day.day: metrics
        for day, *metrics in run_reference_sql(reference_shop, DAILY_CATCHUP_LOAD)
    }
    file_counts = {
        1: len(is_latest) - sum(is_latest.values()),
        2: sum(is_latest.values()),
        3: 0,
    }
    expected = [
        (run, file_counts[run], *metrics_by_day.get(run, (0, 0, 0, 0, 0.0)))
        for run in file_counts
    ]
    assert_same_rows(
        raw_folder_daily_load(spark, sample_shop).collect(), expected, ordered=True
    )


def test_crashed_daily_run_resumes_with_original_files(
    spark, empty_shop, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first [1].csv").write_bytes(
        b"\n".join([HEADER, record(), b"broken", record()])
    )
    with crash_at_commit("fact_invoices"):
        raw_folder_daily_load(spark, empty_shop, output, str(landing_dir), retries=1)
    (landing_dir / "second.csv").write_bytes(
        b"\n".join([HEADER, record(quantity="-2"), record(customer="18")])
    )
    (landing_dir / "empty.csv").write_bytes(b"")
    runs_df = raw_folder_daily_load(spark, empty_shop, output, str(landing_dir))
    assert collect_tuples(runs_df) == [(1, 1, 1, 1, 1, 1, 5.0), (2, 2, 0, 1, 0, 1, 2.5)]
    assert [
        Table(spark, output, spec).read().count()
        for spec in (FACT_INVOICES, MALFORMED_RECORDS)
    ] == [2, 1]
