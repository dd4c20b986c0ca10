"""Discovery jobs against pyarrow reads of the same tables, and the remaining text scans on whole tables."""

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fadewatch.plans import inspection as ins
from fadewatch.plans import texts as tx

TABLES = ("content_daily_performance", "dim_content", "content_query_90d", "dim_client_accounts",
          "feature_registry")
TOKEN = re.compile(r"\bhf_[a-zA-Z0-9]{20,}\b", re.A)
ASSIGN = re.compile(r"HF_TOKEN\s*=\s*['\"]?(hf_[A-Za-z0-9_-]+)['\"]?", re.A)


def as_date(v):
    return v.date() if isinstance(v, dt.datetime) else v


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_source_inventory_matches_pyarrow(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r["source"]: r for r in ins.source_inventory(spark, root).collect()}
    assert set(got) == set(TABLES)
    for name in TABLES:
        t = pq.read_table(f"{root}/{name}.parquet")
        r = got[name]
        assert r["status"] == "REACHABLE" and r["error_text"] is None
        assert (r["column_count"], r["row_count"]) == (t.num_columns, t.num_rows)
        date_cols = [c for c in t.column_names if "date" in c.lower() or "time" in c.lower()]
        assert r["date_column"] == (date_cols[0] if date_cols else None)
        if date_cols:
            values = [as_date(v) for v in t.column(date_cols[0]).to_pylist() if v is not None]
            assert (r["date_min"], r["date_max"]) == ((min(values), max(values)) if values else (None, None))


def test_source_inventory_reports_unreachable_source(spark, tiny_dir):
    got = {r["source"]: r for r in ins.source_inventory(spark, tiny_dir, names=("dim_content", "no_such_table"))
           .collect()}
    assert got["dim_content"]["status"] == "REACHABLE"
    assert got["no_such_table"]["status"] == "UNREACHABLE" and got["no_such_table"]["error_text"]


def test_identifier_diagnostics_and_performance_fields(spark, odd_dir):
    t = pq.read_table(f"{odd_dir}/content_daily_performance.parquet")
    diag = {r["role"]: r for r in ins.identifier_diagnostics_job(spark, odd_dir).collect()}
    for role, col in (("client_id", "client_hash_id"), ("content_id", "content_hash_id"),
                      ("report_date", "report_date")):
        values = t.column(col).to_pylist()
        r = diag[role]
        assert r["column_name"] == col
        assert r["null_count"] == sum(v is None for v in values)
        assert r["distinct_count"] == len({v for v in values if v is not None})
        assert r["is_string"] == (r["data_type"] == "string")
    fields = {r["field"]: r["column_name"] for r in ins.performance_fields_job(spark, odd_dir).collect()}
    for word in ("clicks", "impressions", "ctr", "position", "pageviews"):
        matches = [c for c in t.column_names if word in c.lower()]
        assert fields[word] == (matches[-1] if matches else None)


def test_canonical_roles_keep_raw_columns(spark, odd_dir):
    out = ins.canonical_roles_job(spark, odd_dir)
    raw = pq.read_table(f"{odd_dir}/content_daily_performance.parquet")
    assert out.columns[:raw.num_columns] == raw.column_names
    rows = out.collect()
    assert len(rows) == raw.num_rows
    pairs = (("client_id", "client_hash_id"), ("content_id", "content_hash_id"), ("date", "report_date"),
             ("clicks", "gsc_clicks"), ("impressions", "gsc_impressions"), ("position", "gsc_avg_position"))
    for r in rows:
        for role, col in pairs:
            assert r[role] == r[col] or (r[role] != r[role] and r[col] != r[col])


def _texts(root):
    out = []
    for table, col, id_col, turn_col in (("documents", "text", "doc_id", None),
                                         ("conversations", "text", "conv_id", "turn")):
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            out.append((table, str(r[id_col]), r[turn_col] if turn_col else None, r[col]))
    return out


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_redacted_text_whole_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(tuple(r) for r in tx.redacted_text_job(spark, root).collect())
    want = Counter((s, rid, turn, None if text is None else TOKEN.sub("[REDACTED_HF_TOKEN]", text),
                    0 if text is None else len(TOKEN.findall(text))) for s, rid, turn, text in _texts(root))
    assert got == want


def test_secret_assignments_whole_tables(spark, odd_dir):
    got = Counter(tuple(r) for r in tx.secret_assignments_job(spark, odd_dir).collect())
    rows = _texts(odd_dir) + [("pages", str(r["page_id"]), None, r["html"])
                              for r in pq.read_table(f"{odd_dir}/pages.parquet").to_pylist()]
    want = Counter()
    for s, rid, turn, text in rows:
        hits = [m for m in ASSIGN.finditer(text or "")
                if m.group(1) not in ("hf_your_token_here", "hf_your_actual_token_here")]
        if hits:
            want[(s, rid, turn, len(hits), hits[0].start())] += 1
    assert got == want
