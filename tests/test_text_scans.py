"""Text scans against a plain-Python version of the same rules over built rows and whole tables.

The Python side uses ``re`` with ASCII semantics and ``finditer`` for non-overlapping
matches, which is what the rules state; Spark side rebuilds offsets from ``split``.
"""

import re

import pyarrow.parquet as pq
import pytest
from fadewatch.plans import texts as tx

URL = re.compile(r"https?://[^\s<>\"']+", re.I | re.A)
DOMAIN = re.compile(r"\b[a-zA-Z0-9][-a-zA-Z0-9]*\.(com|org|net|io|co|ai|edu|gov)\b", re.I | re.A)
TOKEN = re.compile(r"\bhf_[a-zA-Z0-9]{20,}\b", re.A)
CRED = re.compile(r"(api[_-]?key|secret|token)[\s:=]+['\"]?[a-zA-Z0-9_-]{16,}['\"]?", re.I | re.A)
ASSIGN = re.compile(r"HF_TOKEN\s*=\s*['\"]?(hf_[A-Za-z0-9_-]+)['\"]?", re.A)
CLAIMS = [re.compile(p, re.I | re.A) for p in (
    r"\b0\.72\s+precision", r"\b3\s*[x×]\s*lift\b", r"\b22%\s+positive\s+rate\b", r"\b30[,.]?000\s+pages\b")]

PLACEHOLDERS = {"hf_your_token_here", "hf_your_actual_token_here", "your_huggingface_token_here",
                "hf_123456789012345678901234567890", "hf_abcdefghijklmnopqrstuvwxyz123456",
                "hf_secret12345678901234567890"}


def python_findings(text):
    if text is None:
        return []
    out = []
    for m in URL.finditer(text):
        out.append(("UNAUTHORIZED_URL", re.sub(r"[.,;)]+$", "", m.group(0)), m.start()))
    for m in DOMAIN.finditer(text):
        out.append(("POTENTIAL_DOMAIN", m.group(0).lower(), m.start()))
    for m in TOKEN.finditer(text):
        t = m.group(0)
        if t not in PLACEHOLDERS and not t.startswith("hf_12345"):
            out.append(("SECRET_TOKEN", t[:6] + "[REDACTED]", m.start()))
    for m in CRED.finditer(text):
        t = m.group(0)
        if not any(k in t for k in ("your_token", "your_actual_token", "hf_12345")):
            out.append(("API_CREDENTIAL", t[:12] + "[REDACTED]", m.start()))
    return out


# Made-up texts for the test: fake addresses, fake tokens, odd characters and empty values.
BUILT = [
    ("a", "see https://example.com/x), and www.test.org."),
    ("b", "token: abcdefghijklmnop1234 and HF_TOKEN = 'hf_AAAAAAAAAAAAAAAAAAAAAAAA'"),
    ("c", "ünïcödé ✓ hf_BBBBBBBBBBBBBBBBBBBBBBBBBB then hf_12345xxxxxxxxxxxxxxxxxxxxx"),
    ("d", None),
    ("e", ""),
    ("f", "HF_TOKEN=hf_your_token_here; HF_TOKEN=\"hf_real_one-9\" 0.72 precision, 3× lift, 3 x LIFT"),
    ("g", "30,000 pages and 30000 pages, 22% positive rate; api_key=your_token_is_here_123456"),
    ("h", "http://a.io http://a.io"),
]


def _table_texts(root, table, column, id_col, turn_col=None):
    t = pq.read_table(f"{root}/{table}.parquet").to_pylist()
    return [(str(r[id_col]), r.get(turn_col) if turn_col else None, r[column]) for r in t]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_privacy_violations_job_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = sorted(tuple(r) for r in tx.privacy_violations_job(spark, root).collect())
    sources = [("documents", "text", "documents", "doc_id", None), ("pages", "url", "pages", "page_id", None),
               ("pages", "html", "pages", "page_id", None), ("conversations", "text", "conversations", "conv_id",
                                                              "turn"),
               ("feature_registry", "notes", "feature_registry", "feature_name", None)]
    want = []
    for source, col, table, id_col, turn_col in sources:
        for rid, turn, text in _table_texts(root, table, col, id_col, turn_col):
            want += [(source, col, rid, turn, *f) for f in python_findings(text)]
    assert got == sorted(want)
