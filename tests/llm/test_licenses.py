"""License signatures on built texts, and places of plain phrases against a scan of the words."""

import re

from fadewatch.llm import jobs
from fadewatch.llm.licenses import MOST_WORDS, Rule, find_licenses, license_rules


def _counted(spark, texts, rules):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    return {r.doc_id: [(m.word, m.words, m.label) for m in r.matches if m.counts] for r in find_licenses(docs, rules).collect()}


def test_every_signature_finds_its_own_words(spark):
    rules = license_rules()
    assert len(rules) > 250
    texts = []
    for rule in rules:  # spell each expression with its optional words left out and the first of its choices
        text = re.sub(r"\((?!\?)([^()|]*)(\|[^()]*)?\)(?!\?)", r"\1", re.sub(r"\([^()]*\)\?", "", rule.pattern))
        texts.append(re.sub(r"\.\{1,80\}", "someone", re.sub(r"\[(.).\]", r"\1", re.sub(r".\?", "", text))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in find_licenses(docs, rules).collect():
        assert r.doc_id in [m.rule for m in r.matches], texts[r.doc_id]
        assert all(m.words < MOST_WORDS for m in r.matches)


def test_longer_and_earlier_matches_suppress_others(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "x; the MIT License plate, and the MIT license!", "GNU Lesser General Public License, v2.1 or GPLv3",
             "SPDX-License-Identifier: Apache-2.0", None, "", "mitlicense submit license", "ÉMIT license"]
    assert _counted(spark, texts, license_rules()) == {
        0: [(0, 7, "cc-by-nc-4.0")], 1: [(2, 3, None), (7, 2, "mit")], 2: [(0, 7, "lgpl-2.1"), (8, 1, "gpl-3.0")],
        3: [(0, 6, "apache-2.0")], 4: [], 5: [], 6: [], 7: [],
    }
    same = [Rule("first", "a b( c)?", 1.0), Rule("second", "a b c", 1.0), Rule("inner", "b c", 1.0), Rule("across", "c d", 1.0)]
    assert _counted(spark, ["a b c d", "b c a b"], same) == {0: [(0, 3, "first"), (2, 2, "across")], 1: [(0, 2, "inner"), (2, 2, "first")]}


def test_phrases_are_found_at_all_places(spark, tmp_path):
    # built texts with repeated rows, nulls, and a text that is full of phrases
    texts = ["MIT License " * 3000, "Apache\nLICENSE, cc-by. GNU General Public License", "cc", None, "", "cc cc by by", "cc cc by by", "Kit mit-license" + "\0x"]
    rows = [(i if i != 2 else None, t, "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.license_scan(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = {p: [k for k in range(len(words)) if words[k : k + len(p.split())] == p.split()] for p in jobs.PHRASES}
        every = sorted(k for found_at in places.values() for k in found_at)
        labels = ",".join(sorted({jobs.PHRASES[p] for p, at in places.items() if at}))
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(every), min(every, default=None), max(every, default=None), labels)
        assert set(labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
