"""Export-line jobs agree with expected-result SQL and with a plain-Python reading of the rules."""

from __future__ import annotations

import pytest

from crashlens.plans import exports as x
from crashlens.sources.export_lines import MISSING_TOKENS
from crashlens.sources.schemas import EXPORT_COLUMNS, EXPORT_HEADER
from tests.compare import check_against_sql, rows_equal

CASES = [
    (x.load_accident_csv, x.LOAD_ACCIDENT_CSV_SQL),
    (x.csv_malformed_lines, x.CSV_MALFORMED_LINES_SQL),
    (x.drop_header_lines, x.DROP_HEADER_LINES_SQL),
    (x.csv_file_profile, x.CSV_FILE_PROFILE_SQL),
    (x.csv_null_token_audit, x.CSV_NULL_TOKEN_AUDIT_SQL),
    (x.severity_share_from_lines, x.SEVERITY_SHARE_FROM_LINES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_export_job_matches_sql(spark, request, which, fn, sql):
    check_against_sql(spark, fn, sql, request.getfixturevalue(which))


def split_line(text: str):
    """Plain-Python reading of the split rule: commas outside quotes separate fields."""
    if text.count('"') % 2 == 1:
        return None
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def brute_kind(line: str):
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("﻿") else text
    if text == EXPORT_HEADER:
        return "header", None
    if text == "":
        return "empty", None
    fields = split_line(text)
    if fields is None or len(fields) != 12:
        return "malformed", fields
    return "data", fields


def test_malformed_and_tokens_match_brute_force(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/accident_csv_lines.parquet").collect()
    want_bad, want_tokens = [], {}
    for r in lines:
        kind, fields = brute_kind(r.line)
        if kind == "malformed":
            want_bad.append((r.file_name, r.line_no, r.line, None if fields is None else len(fields)))
        if kind == "data":
            for name, f in zip(EXPORT_COLUMNS, fields):
                if f in MISSING_TOKENS:
                    want_tokens[(name, f)] = want_tokens.get((name, f), 0) + 1
    got_bad = [tuple(r) for r in x.csv_malformed_lines(spark, odd_dir).collect()]
    assert rows_equal(got_bad, want_bad)[0]
    got_tokens = {(r.column_name, r.token): r["count"] for r in x.csv_null_token_audit(spark, odd_dir).collect()}
    assert got_tokens == want_tokens


def test_edge_lines(spark):
    # Made-up export lines: BOM header, CR endings, quoted comma, doubled quote, open quote.
    header = EXPORT_HEADER
    good = 'A-1,S1,2.0,2021-03-01T07:15:00,NA,"Ring Rd, North",Alder,CA,12345,Clear,Day,"He said ""stop"""'
    rows = [
        ("f", 1, "﻿" + header + "\r"),
        ("f", 2, good + "\r"),
        ("f", 3, ""),
        ("f", 4, 'A-2,S1,"open,2'),
        ("f", 5, "A-3,S1,3"),
        ("f", 6, header),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    typed = x.parse_export(lines).collect()
    assert len(typed) == 1
    t = typed[0]
    assert t.Severity == 2 and t.End_Time is None and t.Street == "Ring Rd, North"
    assert t.Description == 'He said "stop"' and str(t.Start_Time) == "2021-03-01 07:15:00"
    profile = x.file_profile_of(lines).first()
    assert (profile.lines, profile.header_lines, profile.empty_lines, profile.data_lines,
            profile.malformed_lines) == (6, 2, 1, 1, 2)
    bad = {r.line_no: r.fields for r in x.malformed_lines_of(lines).collect()}
    assert bad == {4: None, 5: 3}
    kept = [r.line_no for r in x.without_headers(lines).collect()]
    assert kept == [2, 3, 4, 5]
