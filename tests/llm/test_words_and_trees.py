"""Helpers that run inside tasks, against plain Python."""

import io
import random
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from fadewatch.llm.boosting import fit_trees
from fadewatch.llm.near_copies import aligned_similarity
from fadewatch.llm.words import split_words, text_slices, window_hashes
from fadewatch.llm.zipped import RangedZip

TEXTS = ["one two\tthree", None, "", "  two  three\n", "x", "ß é\x0b\x0cÉ one two", "three one two"]


def test_words_are_split_and_hashed_alike_wherever_they_stand():
    words, hashes = [], []
    for _, data, offsets in text_slices(pa.array(TEXTS)):
        found = split_words(data, offsets)
        words += [bytes(data[a:b]) for a, b in zip(found.start, found.end, strict=True)]
        hashes += found.hashes.tolist()
    assert words == [w for t in TEXTS for w in (t or "").encode().split()]
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes, strict=True)))


def test_window_hashes_tell_runs_of_words_apart():
    values = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3], np.uint64)
    assert len(set(window_hashes(values, 3).tolist())) == 6
    assert window_hashes(values, 3)[0] == window_hashes(values, 3)[6]
    assert len(window_hashes(values, 10)) == 0


def test_alignment_equals_the_textbook_table():
    rng = random.Random(1)
    for _ in range(200):
        a = [rng.randrange(30) for _ in range(rng.randrange(1, 40))]
        b = [x for x in a if rng.random() > 0.08] + [99] * rng.randrange(3)
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        common = table[-1][-1]
        exact = common / (len(a) + len(b) - common)
        found = aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
        assert found == pytest.approx(exact if exact >= 0.8 else 0.0)


def test_trees_learn_an_interaction_and_stay_constant_without_labels():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit_trees(x[:2000], y[:2000])
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    assert np.ptp(fit_trees(x, np.ones(4000)).probability(x)) == 0
    assert len(fit_trees(np.zeros((0, 3)), np.zeros(0)).probability(x)) == 4000


@pytest.mark.parametrize("wide", [False, True])
def test_zip_members_are_read_by_range(wide, monkeypatch):
    if wide:  # write the ZIP64 form for a small archive
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as archive:
        archive.writestr("plain.bin", b"0123456789" * 10)
        archive.writestr("packed.txt", b"abc" * 100, zipfile.ZIP_DEFLATED)
        archive.comment = b"made for the test"
    data = raw.getvalue()
    assert (b"PK\6\6" in data) == wide
    found = RangedZip(lambda offset, length: data[offset : offset + length], len(data))
    assert found.read_range("plain.bin", 5, 7) == b"5678901"
    assert found.read("packed.txt") == b"abc" * 100
    with pytest.raises(ValueError, match="compressed"):
        found.read_range("packed.txt", 0, 1)
