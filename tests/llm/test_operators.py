"""The text operators on small built tables with odd rows, and on the odd copy of the tables."""

import base64
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fadewatch.llm import jobs, language_model, merkle, web_archives
from fadewatch.llm import near_copies as near_copies_module
from fadewatch.llm.graph import components
from fadewatch.llm.leaks import contained_items
from fadewatch.llm.merkle import edited_fingerprints
from fadewatch.llm.mixture import mix_sources
from fadewatch.llm.near_copies import near_copies
from fadewatch.llm.pieces import SPACE, count_parts, token_counts
from fadewatch.llm.quality import fit_quality, score_quality
from fadewatch.llm.repeats import cut_repeats
from fadewatch.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, source string, score string, n_words string"


def words(start: int, count: int) -> str:
    """Made-up words that no other range repeats."""
    return " ".join(f"w{i * 7919 % 100003}" for i in range(start, start + count))


LONG = words(0, 3000)
# built for the tests: copies, edits, shared passages, nulls, blanks and a repeated row
ROWS = [
    (1, LONG, "b", "x", "y"),
    (2, LONG, "a", None, None),
    (3, LONG.replace(" w7919 ", " changed "), "a", "x", "y"),
    (4, words(5000, 80) + "\n\n" + words(100, 60), None, "x", "y"),
    (5, words(6000, 200), "c", "x", "y"),
    (5, words(6000, 200), "c", "x", "y"),
    (6, None, "c", "x", "y"),
    (7, "", "c", "x", "y"),
    (8, " \n\t ", None, "x", "y"),
    (9, "one", "d", "x", "y"),
    (None, words(6000, 200), "d", "x", "y"),
    (10, words(7000, 40) + " " + words(9000, 20), "d", "x", "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_are_cut_as_by_brute_force(docs, nothing):
    split = [(i, (t or "").encode().split()) for i, t, *_ in ROWS]
    first: dict = {}
    for i, w in split:
        for p in range(len(w) - 49 if i is not None else 0):
            first[tuple(w[p : p + 50])] = min(i, first.get(tuple(w[p : p + 50]), i))
    expected = Counter()
    for i, w in split:
        gone = {p + k for p in range(len(w) - 49) if i is not None and first[tuple(w[p : p + 50])] < i for k in range(50)}
        kept = [x for k, x in enumerate(w) if k not in gone]
        expected[i, len(w), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()] += 1
    done = cut_repeats(docs)
    assert done.columns == ["doc_id", "text", "source", "score", "n_words", "n_removed", "kept_sha256"]
    rows = done.collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows) == expected
    for r in rows:  # the text that is left holds exactly the words that stay
        assert hashlib.sha256(b" ".join((r.text or "").encode().split())).hexdigest() == r.kept_sha256
    assert cut_repeats(nothing).count() == 0


def test_benchmark_items_are_found_by_containment(spark, docs, nothing):
    items = [(1, words(100, 20)), (2, words(100, 18) + " other words here"), (3, words(20000, 30)), (4, None), (5, "w1 w2"),
             (6, words(100, 20).upper().replace(" ", ", ")), (None, words(100, 20)), (7, words(100, 10) + " " + words(30000, 10))]
    found = contained_items(docs, spark.createDataFrame(items, "item_id long, text string"), block_shingles=20)

    def shingles(text):
        w = re.findall(r"[0-9a-z]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    expected = {
        (d, i): len(shingles(q) & shingles(t)) / len(shingles(q))
        for d, t, *_ in ROWS for i, q in items
        if d and i and shingles(q) and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))
    }
    assert {(r.doc_id, r.item_id): pytest.approx(r.containment) for r in found.collect()} == expected
    assert len(expected) >= 8
    assert contained_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert contained_items(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_near_copies_share_a_class(docs, nothing):
    found = {(r.doc_id, r.class_id, r.is_copy) for r in near_copies(docs).collect()}
    assert found == {(1, 1, False), (2, 1, True), (3, 1, True), (4, 4, False), (5, 5, False), (None, 5, True), (6, 6, False),
                     (7, 6, True), (8, 8, False), (9, 9, False), (10, 10, False)}
    assert near_copies(nothing).count() == 0


def test_texts_that_share_an_id_or_have_none_keep_their_links(spark):
    # built rows: two texts under id 5, each with a near copy; texts without an id; a repeated row
    a, b, c = words(0, 150), words(1000, 150), words(2000, 150)
    rows = [(5, a), (5, b), (7, a + " more"), (8, b + " more"), (None, c), (None, c + " more"), (9, words(3000, 90)), (9, words(3000, 90))]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.text_key for r in found}) == 7
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in found) == [
        (0, 0, 1), (0, 0, 1), (5, 5, 1), (5, 5, 1), (7, 5, 1), (8, 5, 1), (9, 9, 0), (9, 9, 0)]
    assert sorted(r.doc_id or 0 for r in found if not r.is_copy) == [0, 5, 5, 9, 9]


@pytest.mark.parametrize("block", [near_copies_module.BLOCK, 8])
def test_near_copies_share_a_class_behind_smaller_edited_ones(spark, monkeypatch, block):
    # invented texts: copies 1 to 20 have seven changed words each, too many to be near any other copy; the rest have one
    monkeypatch.setattr(near_copies_module, "BLOCK", block)
    rows = []
    for i in range(1, 61):
        text = words(0, 200).split()
        for k in range(7 if i <= 20 else 1):
            text[(i * 3 + k * 28) % 190 + 5] = f"changed{i}x{k}"
        rows.append((i, " ".join(text)))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: min(i, 21) for i in range(1, 61)}


def test_many_near_copies_join_by_few_links():
    # invented members: 200 texts that are near each other and share two groups, each in a class of its own
    n = 200
    shingles = [np.append(np.arange(1, 100), 1000 + i) for i in range(n)]
    profile = np.full(near_copies_module.BINS, 1, np.uint8).tobytes()
    columns = {"i": np.zeros(n, np.int32), "j": np.zeros(n, np.int32), "own": np.zeros(n, np.int32), "node": np.arange(n), "class": np.arange(n),
               "length": np.full(n, 100), "profile": [profile] * n, "groups": [[7, 8]] * n, "shingles": shingles}
    smaller, larger = (pa.table({"key": np.full(n, key)} | columns) for key in (7, 8))
    links = near_copies_module._joining_links(0.8)(smaller).to_pylist()
    assert len(links) == n - 1 and {v for r in links for v in (r["a"], r["b"])} == set(range(n))
    assert near_copies_module._joining_links(0.8)(larger).num_rows == 0


def test_texts_with_many_shingles_of_their_own_are_not_compared(spark):
    # invented texts of 100 shingles: 1 and 2 have 20 of their own, 3 has 21
    rows = [(node, 100, b"", [*range(100 - own), *range(1000 * node, 1000 * node + own)]) for node, own in ((1, 20), (2, 20), (3, 21))]
    profiles = spark.createDataFrame(rows, "node long, length long, profile binary, labelled array<long>")
    assert {r.node for r in near_copies_module._with_shared_shingles(profiles, 0.8).collect()} == {1, 2}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 1 if n < 100 else 100 if n < 200 else 200 for pair in links for n in pair}


def test_fingerprints_follow_texts(docs, nothing):
    rows = edited_fingerprints(docs).collect()
    ordered = {i: t or "" for i, t, *_ in ROWS if i is not None}
    after = dict(zip(ordered, [*list(ordered)[1:], next(iter(ordered))], strict=True))
    for r in rows:
        if r.doc_id is not None:
            text, following = ordered[r.doc_id], ordered[after[r.doc_id]]
            cut = len(text) // 4
            edited = text[: len(text) - cut] + following[:cut]
            assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
            assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[1] == prints[2] != prints[3] and prints[6] == prints[7] != prints[8]
    near = {r.doc_id: (r.near_edited, r.near_next) for r in rows}
    assert near[1][1] == 1 and near[2][1] > 0.99 and 0.7 < near[5][0] < 0.8
    assert edited_fingerprints(nothing).count() == 0


def test_one_edit_changes_few_pieces_and_is_located(spark):
    # invented text of three sections with two paragraphs each
    text = "\n\n".join(words(100 * i, 90) + "\n" + words(100 * i + 50_000, 90) for i in range(3))
    told = text.split(" ")
    edits = {"start": "new " + text, "middle": " ".join([*told[:300], "new", *told[300:]]), "end": text + " new", "out": " ".join(told[:300] + told[301:])}
    table = spark.createDataFrame([(name, text, edit) for name, edit in edits.items()], "name string, text string, edit string")
    trees = table.select("name", merkle.leaves(F.col("text")).alias("a"), merkle.leaves(F.col("edit")).alias("b"))
    flat = trees.select(merkle.likeness(F.flatten(F.flatten("a")), F.flatten(F.flatten("b"))).alias("near"))
    assert all(0.9 < r.near < 1 for r in flat.collect())
    prints = trees.select("name", *(merkle.fingerprint(merkle.branches(F.col(c))).alias(c) for c in "ab"))
    found = {}
    for r in merkle.changed_pieces(prints, "name", "b", "a").collect():
        found.setdefault(r.name, set()).add((r.section, r.paragraph))
    before = " ".join(told[:300])
    middle = (before.count("\n\n"), before.rsplit("\n\n", 1)[-1].count("\n"))
    assert found == {"start": {(0, 0)}, "middle": {middle}, "end": {(2, 1)}, "out": {middle}}
    assert merkle.changed_pieces(prints, "name", "a", "a").count() == 0


def test_mixture_meets_its_targets(docs, nothing):
    rows = mix_sources(docs, slots=1000).collect()
    assert len(rows) == len(ROWS)
    sizes = {r.source: r.source_size for r in rows}
    targets, weights = {r.source: r.target for r in rows}, {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    level = max(targets[s] / weights[s] for s in sizes if targets[s] < 3 * sizes[s] - 1e-6)
    assert targets == {s: pytest.approx(min(3 * sizes[s], weights[s] * level)) for s in sizes}
    for slots, mixed in ((1000, rows), (7, mix_sources(docs, slots=7).collect())):
        counts = Counter()  # slots by source, from the golden-ratio points
        for i in range(slots):
            point, upper = (i + 0.5) * 0.6180339887498949 % 1, 0.0
            for s in sorted(targets, key=lambda s: (s is None, s)):
                upper += targets[s] / sum(targets.values())
                if point < upper:
                    break
            counts[s] += 1
        for s in sizes:
            given = min(counts[s] * sum(targets.values()) / slots, 3 * sizes[s]) if counts[s] else targets[s]
            taken = sum(r.taken for r in mixed if r.source == s)
            assert taken == pytest.approx(given, abs=1) and taken == pytest.approx(targets[s], abs=3 * sum(targets.values()) / slots)
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(3), slots=1000).collect()))
    assert mix_sources(nothing).count() == 0


def _numbers(model, data):
    """Word numbers of a text and its end, and that of any other word."""
    tokens, _ = language_model._tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return model.words(np.append(tokens, np.uint64(777)))[0]


def test_language_model_is_a_distribution_and_beats_single_words(spark, nothing):
    text = "the cat sat on the mat and the dog sat on the log"
    train = spark.createDataFrame([(1, text), (2, text.upper()), (3, "a cat and a dog"), (4, None)], "doc_id long, text string")
    folder = language_model.train(train)
    known = sorted(set(text.split()) | {"a"})
    tests = [(0, ""), *((i, w) for i, w in enumerate(known, 1)), (99, text), (100, "unseen words")]
    rows = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(tests, "doc_id long, text string"), folder).collect()}
    n = 13 * 2 + 5 + 4
    assert {r.train_tokens for r in rows.values()} == {n}
    assert (rows[100].n_tokens, rows[100].n_known, rows[99].n_known) == (3, 1, 14)
    assert rows[99].score > rows[99].base_score
    model = language_model.Model(folder)
    data = " ".join(known).encode()
    numbers = _numbers(model, data)
    for before in numbers:
        p = 10 ** model.log10(np.stack([np.full(len(numbers), before), numbers]))
        assert p.sum() == pytest.approx(1)  # all known words, the end, and one share for any other
    assert language_model.score_texts(train, language_model.train(nothing)).agg(F.sum("score")).first()[0] == 0


def test_language_model_looks_back_two_words(spark):
    # invented texts: only the word two places back tells how they go on
    texts = [(i, f"{a} then {b}") for i, (a, b) in enumerate([("red", "stop"), ("green", "go")] * 20)]
    train = spark.createDataFrame(texts, "doc_id long, text string")
    tests = spark.createDataFrame([(1, "red then stop"), (2, "red then go")], "doc_id long, text string")
    gap = {}
    for order in (None, 2, 4):
        folder = language_model.train(train, **({"order": order} if order else {}))
        score = {r.doc_id: r.score for r in language_model.score_texts(tests, folder).collect()}
        gap[order] = score[1] - score[2]
        model = language_model.Model(folder)
        numbers = _numbers(model, b"red then stop go green")
        for context in language_model._sequences(numbers[:-1], np.array([0]), model.order)[1:].T:
            p = 10 ** model.log10(np.vstack([np.repeat(context[:, None], len(numbers), 1), numbers]))
            assert p.sum() == pytest.approx(1)
    assert gap[None] > 1 and gap[4] > 1 and abs(gap[2]) < 0.01


def _probability(texts, order, context, token):
    """Interpolated modified Kneser-Ney by the textbook, from plain counts of all sequences."""
    padded = [["$"] * (order - 1) + t.split() + ["$"] for t in texts]
    highest = Counter(tuple(p[i - order + 1 : i + 1]) for p in padded for i in range(order - 1, len(p)))
    counts = {order: highest}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(longer[1:] for longer, n in counts[length + 1].items())
    words = {w for p in padded for w in p}

    def discount(length, count):
        n = Counter(counts[length].values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.0
        k = min(count, 3)
        d = k - (k + 1) * y * n[k + 1] / n[k] if n[k] else k * 0.5
        return min(max(d, 0.05 * k), 0.95 * k) if k else 0.0

    def p(length, before):
        after = [n for seq, n in counts[length].items() if seq[:-1] == before]
        lower = p(length - 1, before[1:]) if length > 1 else 1 / (len(words) + 1)
        if not after:
            return lower
        count = counts[length][(*before, token)]
        return (count - discount(length, count) + sum(discount(length, n) for n in after) * lower) / sum(after)

    return p(order, tuple(context[len(context) - order + 1 :]) if order > 1 else ())


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_plain_counts(spark, monkeypatch, order):
    texts = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog sat", "", "the cat sat on a log", "on the mat the cat sat"] * 2
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 7)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    folder = language_model.train(rows, range_bytes=20, order=order)
    assert language_model.Model(folder).bits > 2
    tests = ["the cat sat on the mat", "a dog on the dog", "new words sat on", ""]
    scores = language_model.score_texts(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), folder).collect()
    for row in scores:
        tokens = ["$"] * (order - 1) + tests[row.doc_id].split() + ["$"]
        p = [_probability(texts, order, tokens[:i], tokens[i]) for i in range(order - 1, len(tokens))]
        assert row.score == pytest.approx(sum(math.log10(v) for v in p))


def test_language_model_keeps_no_file_open(spark):
    texts = [(i, f"word{i} stands before word{i + 1}") for i in range(60)]
    folder = language_model.train(spark.createDataFrame(texts, "doc_id long, text string"), range_bytes=150)
    model = language_model.Model(folder)
    assert model.bits >= 3
    opened = len(os.listdir("/proc/self/fd"))
    numbers = _numbers(model, " ".join(t for _, t in texts).encode())
    assert np.isfinite(model.log10(language_model._sequences(numbers, np.array([0]), model.order))).all()
    assert len(os.listdir("/proc/self/fd")) == opened


def test_web_archives_round_trip(spark):
    # made-up pages with equal, empty and missing payloads
    pages = [(3, "http://a.example/ü", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example", None), (5, "x", ""), (None, "y", "<p>é</p>"),
             (7, "z", "a\r\n\r\nb" * 1000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    packages = web_archives.write_packages(frame, web_archives.new_folder(frame), package_bytes=300)
    rows = {r.page_id: r for r in web_archives.read_packages(packages).collect()}
    refers = {3: 1, 5: 2}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        raw, r = (html or "").encode(), rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", refers[page_id]) if page_id in refers else ("response", None))
        assert r.payload == (None if page_id in refers else raw)
    empty = web_archives.write_packages(frame.limit(0), web_archives.new_folder(frame))
    assert web_archives.read_packages(empty).count() == 0


def test_token_counts_equal_an_exhaustive_search(docs, nothing):
    vocabulary = tuple((p, -float(s)) for p, s in {SPACE: 2, "a": 3, "b": 3, "ab": 5, "abc": 7, SPACE + "a": 4, "ba": 6, "c": 4, "é": 9}.items())
    scores = dict(vocabulary)

    def best(part):
        if not part:
            return 0.0, 0
        ways = []
        for end in range(1, len(part) + 1):  # scores are whole, so equal sums are exact
            rest, count = best(part[:-end])
            piece = part[-end:]
            if piece in scores:
                ways.append((rest + scores[piece], end, count + 1))
            elif end == 1:
                ways.append((rest + min(scores.values()) - 10, 0, count + len(piece.encode())))
        return (top := max(ways))[0], top[2]

    parts = [SPACE + p for p in ("", "abcab", "aabbcc", "ababab", "xyé€a", "a\nb", "cab" * 5)]
    assert count_parts(parts, vocabulary).tolist() == [best(p)[1] for p in parts]
    counted = {r.doc_id: r.n_tokens for r in token_counts(docs, vocabulary).collect()}
    assert counted[6] == counted[7] == 0 and counted[9] == best(SPACE + "one")[1]
    assert token_counts(nothing, vocabulary).count() == 0


def _held_out(scored, labels):
    rows = scored.join(labels, "doc_id").where("doc_id % 4 = 0").select("score", "label").collect()
    return sum((r.score > 0.5) == (r.label == 1) for r in rows) / len(rows)


def test_classifiers_on_held_out_texts(spark, docs, nothing):
    # invented texts: bad ones shout, toxic ones hold one of three invented insults
    rows = []
    for i in range(400):
        text = words(i * 60, 60)
        rows.append((i, text.upper() + "!!" if i % 3 == 0 else text.replace(" ", [" grumblefink ", " snorkwad ", " blitherpate "][i % 3], 2) + " " + text if i % 3 == 1 else text))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for fit, score, kind in ((fit_quality, score_quality, 0), (fit_toxicity, score_toxicity, 1)):
        labels = texts.select("doc_id", ((F.col("doc_id") % 3 == kind) == (kind == 1)).cast("int").alias("label"))
        model = fit(texts, labels.where("doc_id % 4 != 0"))
        assert _held_out(score(texts, model), labels) > 0.95
        odd = score(docs, model)
        assert odd.columns == ["doc_id", "text", "source", "n_words", "score"]
        assert odd.where("score between 0 and 1").count() == len(ROWS)
        assert score(nothing, fit(nothing, labels)).count() == 0


def test_copies_of_a_toxic_text_do_not_make_its_words_toxic(spark):
    # invented texts: toxic ones hold an invented insult; one of them has many copies with an ending of their own
    rows = [(i, words(i * 60, 60).replace(" ", " grumblefink " if i % 3 == 0 else " ", 3)) for i in range(300)]
    rows += [(1000 + i, words(90_000, 60) + f" grumblefink copy{i}") for i in range(60)]
    rows += [(2000, words(90_000, 60))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", F.col("text").contains("grumblefink").cast("int").alias("label"))
    model = fit_toxicity(texts, labels.where("doc_id < 2000"))
    assert b" grumblefin" in model.toxic
    assert not any(word.encode() in model.toxic for word in words(90_000, 60).split() + words(0, 60).split())
    assert score_toxicity(texts, model).where("doc_id = 2000").first().score < 0.5


@pytest.mark.parametrize("job", [jobs.archived_pages, jobs.quality_scores, jobs.toxicity_scores, jobs.document_fingerprints, jobs.benchmark_leaks,
                                 jobs.language_scores, jobs.repeated_passages, jobs.near_duplicates, jobs.source_mixture, jobs.piece_counts])
def test_jobs_run_on_odd_tables(spark, odd_dir, job):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    found = job(spark, odd_dir)
    unknown = F.count_if(F.col("held_out").isNull()) if "held_out" in found.columns else F.lit(0)
    rows, unknown = found.agg(F.count("*"), unknown).first()
    assert unknown == 0
    assert 0 < rows < documents if job is jobs.benchmark_leaks else rows == (pages if job is jobs.archived_pages else documents)
