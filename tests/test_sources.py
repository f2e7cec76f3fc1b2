"""Test source ingestion: declared schemas, CSV downloads, HTML snapshots and ticker lists."""

import json
import random
from datetime import date
from html.parser import HTMLParser
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.plans import prices
from marketloom.settings import Period
from marketloom.sources.inputs import Inputs
from marketloom.sources.scratch import scratch_path
from marketloom.sources.tables import SchemaMismatch
from marketloom.sources.text_records import find_text_files, read_records
from tests.comparing import rows
from tests.made_up import day


def make_member_page(*members: tuple[str, str]) -> str:
    body = "".join(
        f"<tr><td>{ticker}</td><td>{sector}</td></tr>" for ticker, sector in members
    )
    return f"<table><tr><th>Symbol</th><th>GICS Sector</th></tr>{body}</table>"


def test_reads_input_tables_from_csv_or_json(spark, tmp_path):
    (tmp_path / "treasury_yields.csv").write_text(
        "DATE,DGS10\n2021-01-04,0.93\n2021-01-05,.\n"
    )
    (tmp_path / "constituents.json").write_text('{"ticker": "ABLE"}\n')
    assert rows(prices.ingest_risk_free_rates(spark, str(tmp_path))) == [
        (day(0), pytest.approx(0.0093)),
        (day(1), None),
    ]
    assert rows(Inputs(spark, str(tmp_path))["constituents"]) == [("ABLE", None)]
    with pytest.raises(FileNotFoundError, match="no table 'filings'"):
        Inputs(spark, str(tmp_path))["filings"]


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"ticker": [1], "note": ["extra columns are fine"]}),
        tmp_path / "constituents.parquet",
    )
    expected_error = (
        "ticker is bigint but should be string; sector is missing but should be string$"
    )
    with pytest.raises(SchemaMismatch, match=expected_error):
        Inputs(spark, str(tmp_path)).checked("constituents")


def test_parses_members_from_malformed_html_and_records_unusable_pages(
    spark, deliver, store
):
    malformed_html = """<tablet>not a table</tablet><TABLE class="a>b"><thead><TR>
        <TH>GICS&nbsp;\n Sector</TH><th>symbol</th><th> <b>Symbol</b></th><th>Symbol</th></TR></thead>
        <tr><td>Chips &amp;&#32;Software</td><td/></td><td><a title='x>y' href=it's>ab.B</a></td><td>NO</td></tr>
        <tr><td>Short row</td></tr>
        <tr><th>&nbsp;</th><td></td><td>&lt;b&gt; &amp;amp; 1 < 2 &eacute;</td></tr></TABLE>"""
    notice_html = "<table><tr><td>Notice</td></tr></table>"
    no_sector_html = "<table><tr><th>Symbol</th></tr><tr><td>A</td></tr></table>"
    pages = [
        malformed_html + make_member_page(("LATER", "x")),
        None,
        "<p>Gone</p>",
        notice_html + make_member_page(("A", "x")),
        no_sector_html,
        make_member_page(("", "x")),
    ]
    data_dir = deliver(
        constituent_pages=[(i, "list", day(0), html) for i, html in enumerate(pages)]
    )

    assert rows(prices.extract_constituents(spark, data_dir, store.path)) == [
        (0, 0, "ab.B", "Chips & Software"),
        (0, 2, "<b> &amp; 1 < 2 é", None),
    ]
    reasons = [
        "no_html",
        "no_table",
        "heading_missing",
        "heading_missing",
        "no_members",
    ]
    assert rows(store.table("unusable_pages").read(), "page_id", "reason") == list(
        enumerate(reasons, 1)
    )


def test_large_member_list_is_not_truncated(spark, deliver):
    html = make_member_page(*((f"T{i}", "x" * 50) for i in range(20_000)))
    assert (
        prices.extract_constituents(
            spark, deliver(constituent_pages=[(1, "list", day(0), html)])
        ).count()
        == 20_000
    )


class _FirstTableParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.rows = []
        self._in_cell = False
        self._done = False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "tr" and not self._done:
            self.rows.append([])
        elif tag in ("td", "th") and not self._done:
            self.rows[-1].append("")
            self._in_cell = True

    def handle_endtag(self, tag):
        self._in_cell &= tag not in ("td", "th")
        self._done |= tag == "table"

    def handle_data(self, data):
        if self._in_cell:
            self.rows[-1][-1] += data


def test_members_match_reference_html_parser(spark, small_market):
    expected = []
    for page in pq.read_table(f"{small_market}/constituent_pages.parquet").to_pylist():
        table = [
            [" ".join(cell.split()) or None for cell in row]
            for row in _FirstTableParser(page["html"] or "").rows
        ]
        members = [
            dict(zip(table[0], row)) for row in table[1:] if "GICS Sector" in table[0]
        ]
        expected += [
            (page["page_id"], row_no, member["Symbol"], member.get("GICS Sector"))
            for row_no, member in enumerate(members)
            if member.get("Symbol")
        ]
    assert rows(prices.extract_constituents(spark, small_market)) == sorted(expected)


def test_universe_as_of_uses_latest_usable_page_before_cutoff(spark, deliver):
    pages = [
        (1, "main", date(2021, 6, 1), make_member_page(("LOSES_TIE", "x"))),
        (
            2,
            "main",
            date(2021, 6, 1),
            make_member_page(
                ("KEPT", ""),
                ("KEPT", "Second row"),
                ("GONE", "Fuels"),
                ("BARE", "Ores"),
            ),
        ),
        (3, "main", date(2021, 12, 1), None),
        (4, "main", date(2022, 1, 1), make_member_page(("TOO_LATE", "x"))),
        (5, "empty", date(2021, 1, 1), make_member_page()),
    ]
    data_dir = deliver(
        constituent_pages=pages, constituents=[("KEPT", "Media"), ("BARE", None)]
    )
    assert rows(prices.get_universe_as_of(spark, data_dir)) == [
        ("main", "BARE", date(2021, 6, 1), "Ores", True, None),
        ("main", "GONE", date(2021, 6, 1), "Fuels", False, None),
        ("main", "KEPT", date(2021, 6, 1), None, True, "Media"),
    ]


def test_quarantines_invalid_quotes_and_loads_valid_quotes(spark, deliver, store):
    # The invalid records are synthetic.
    data_dir = Path(deliver(constituents=[("A", None), ("B", None)]))
    (data_dir / "daily_quotes.parquet").unlink()
    invalid_csv = {
        "A,2021-01-04": "malformed",
        "A,2021-01-04,9,9,9,9,9,n/a,2021-01-09T00:00:00Z": "bad_value",
        '"A,': "malformed",
    }
    valid_csv = [
        f"A,2021-01-0{i},1,1,1,1,{i},,2021-01-08T00:00:00.000001Z" for i in (4, 5)
    ]
    header = "ticker,date,open,high,low,close,adj_close,volume,fetched_at"
    (data_dir / "daily_quotes.csv").write_text(
        "\n".join([header, valid_csv[0], *invalid_csv, valid_csv[1]])
    )
    period = Period(day(0), day(3))
    assert rows(
        prices.ingest_prices(spark, str(data_dir), store.path, period, 3), "adj_close"
    ) == [(4,), (5,)]
    assert (
        dict(rows(store.table(prices.BROKEN_RECORDS).read(), "raw_text", "reason"))
        == invalid_csv
    )

    invalid_json = {
        '{"ticker":"A","date":"2021-01-06"': "malformed",
        '{"volume":"n/a"}': "bad_value",
        '{"ticker":"A"}': "missing_key",
    }
    valid_json = '{"ticker":"A","date":"2021-01-06","adj_close":9,"fetched_at":"2021-01-08T00:00:00Z"}'
    (data_dir / "later.jsonl").write_text("\n".join([*invalid_json, valid_json]))
    coverage_df = prices.ingest_quote_feed(
        str(data_dir), Inputs(spark, str(data_dir))["constituents"], store, period, 3
    )
    assert rows(coverage_df) == [
        ("A", 3, 1, "accepted", 3, 6, 6),
        ("B", 0, 4, "no_data", 0, None, 6),
    ]
    assert (
        dict(rows(store.table(prices.BROKEN_RECORDS).read(), "raw_text", "reason"))
        == invalid_csv | invalid_json
    )


@pytest.mark.parametrize("kind", ["int", "string"])
def test_csv_maps_columns_by_name_and_rejects_file_only_on_header_conflict(
    spark, tmp_path, kind
):
    # The malformed files are synthetic.
    accepted_files = {
        "good.csv": '\ufeff"Ticker",Low,Day High\r\nA,1,2\r\nticker,low,day_high\r\n\r\n"B,""b",1,2',
        "swapped.csv": 'day_high,note,ticker,low\n2,"x,y",C,1',
        "cut.csv": "ticker,low,day_h\nD,1,2",
        "cut_early.csv": "ticker,l\nE,1,2",
        "headless.csv": "LOW,1,2\nF,1,2",
        "empty.csv": "",
    }
    rejected_files = {
        "renamed.csv": "ticker,low,top\nG,1,2",
        "twice.csv": "ticker,low,low,day_high\nH,1,1,2",
        "joined.csv": "ticker,low,day_high\nI,1,2\nticker,day_high,low\nJ,2,1",
    }
    malformed_lines = [
        "<html>Not found</html>",
        "K,1,2L,1,2",
        'M,1,"2',
        "N,1,2,",
        'O,1,2,"',
    ]
    for name, content in (
        accepted_files
        | rejected_files
        | {"page.csv": "\n".join([*malformed_lines, ",1,2"])}
    ).items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    records = read_records(
        spark,
        {"csv": str(tmp_path)},
        f"ticker string, low {kind}, day_high {kind}",
        ["ticker"],
    )
    assert records.good.columns == ["ticker", "low", "day_high"]
    assert rows(records.good.selectExpr("ticker", "int(low)", "int(day_high)")) == [
        (ticker, 1, 2) for ticker in ("A", 'B,"b', "C", "D", "E", "F", "LOW")
    ]
    assert sorted(
        (Path(file).name, *rest) for file, *rest in records.broken.collect()
    ) == sorted(
        [
            (name, line, "bad_header")
            for name, content in rejected_files.items()
            for line in content.split("\n")
        ]
        + [("page.csv", line, "malformed") for line in malformed_lines]
        + [("page.csv", ",1,2", "missing_key")]
    )


def test_json_line_must_contain_exactly_one_record(spark, tmp_path):
    # The invalid records are synthetic.
    valid_record = '{"ticker":"A","low":1}'
    suffixes = [
        valid_record,
        f",{valid_record}",
        f" {valid_record}",
        '{"ticker":"B","lo',
        "]",
        "]}",
        " x",
        ",null",
    ]
    invalid_lines = dict.fromkeys(
        [
            *(valid_record + suffix for suffix in suffixes),
            f"[{valid_record}]",
            "null",
            "7",
            "{",
        ],
        "malformed",
    )
    invalid_lines |= {
        '{"ticker":"A","low":[1]}': "bad_value",
        '{ "low" : 1.50 }': "missing_key",
        "{}": "missing_key",
    }
    valid_lines = [f" {valid_record} ", '{"low":NaN,"ticker":"]}","more":{"a":[1]}}']
    (tmp_path / "a.json").write_text(
        "\n".join([valid_lines[0], *invalid_lines, " ", valid_lines[1]])
    )
    records = read_records(
        spark, {"json": str(tmp_path)}, "ticker string, low double", ["ticker"]
    )
    assert rows(records.good, "ticker") == [("A",), ("]}",)]
    assert rows(records.broken, "raw_text", "reason") == sorted(invalid_lines.items())


def test_every_line_of_randomly_corrupted_files_is_loaded_or_quarantined_verbatim(
    spark, tmp_path, configure
):
    # The corruption is synthetic. Files are read in many input splits, and only the first has the header.
    configure("spark.sql.files.maxPartitionBytes", 4000)
    rng = random.Random(0)
    valid_rows = []
    corrupt_rows = []
    for name, header, template in (
        ("a.csv", ["v,k,z"], "v{0},{0},z"),
        ("b.json", [], '{{"k":{0},"v":"v{0}"}}'),
    ):
        lines = [template.format(i) for i in range(1000)]
        for i in rng.sample(range(1000), 300):
            truncated = lines[i][: rng.randrange(1, len(lines[i]) - 1)]
            lines[i] = rng.choice([truncated, lines[i] * 2, f"{lines[i]},{truncated}"])
            corrupt_rows.append((lines[i],))
        valid_rows += [
            (i, f"v{i}") for i, line in enumerate(lines) if line == template.format(i)
        ]
        (tmp_path / name).write_text("\n".join(header + lines))
    records = read_records(
        spark, find_text_files(spark, str(tmp_path)), "k int, v string", ["k"]
    )
    assert rows(records.good) == sorted(valid_rows)
    assert rows(records.broken, "raw_text") == sorted(corrupt_rows)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = scratch_path(spark)
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path != scratch_path(spark)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
