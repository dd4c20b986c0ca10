"""Tokenizer alignment against a plain two-pointer version, and the perfect hash."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fadewatch.llm.alignment import align_tokenizers, load_files
from fadewatch.llm.perfect_hash import PerfectHash

# made-up texts: repeated rows, special token names, odd characters, and characters that a tokenizer changes
ROWS = [
    (1, "The cat's  whiskers, naïve café — 東京 12345!"),
    (2, "The cat's  whiskers, naïve café — 東京 12345!"),
    (2, "a second row with the same id <|endoftext|> </s>"),
    (3, None),
    (4, ""),
    (5, " "),
    (None, "no id\r\n\ttabs\0and more"),
    (6, "a▁b changes its characters"),
    (7, "word " * 3000 + " " * 2000 + "end"),
]


def _pieces(folder, text):
    """Ids of both tokenizers with the bytes of each token."""
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes.fromhex(piece[3:5]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    return a, b


def _groups(a, b):
    """Cut both token lists where they end at the same byte."""
    groups, i, j, ends = [], 0, 0, [0, 0]
    own = ([], [])
    while i < len(a) or j < len(b):
        side = 0 if ends[0] <= ends[1] else 1
        token = a[i] if side == 0 else b[j]
        i, j = (i + 1, j) if side == 0 else (i, j + 1)
        own[side].append(token[0])
        ends[side] += len(token[1])
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


def test_alignment_equals_a_two_pointer_walk(spark):
    folder, found = os.environ["TOKENIZER_DIR"], []
    for i, text in ROWS:
        a, b = _pieces(folder, text or "")
        spelled = (" " + (text or "")).encode()
        same = text and all(b"".join(raw for _, raw in side) == spelled for side in (a, b))
        found.append((i, a if same else [], b if same else [], _groups(a, b) if same else []))
    counts = Counter((x[-1], y[-1]) for *_, groups in found for x, y in groups)
    most: dict = {}
    for (_, second), n in counts.items():
        most[second] = max(n, most.get(second, 0))
    expected = Counter()
    for i, a, b, groups in found:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        expected[i, len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
                 hashlib.sha256(text.encode()).hexdigest() if links else ""] += 1
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, n_a string")
    assert Counter(map(tuple, align_tokenizers(docs.repartition(3), load_files()).collect())) == expected
    assert sum(1 for *_, groups in found if not groups) == 3
    assert align_tokenizers(docs.limit(0), load_files()).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_perfect_hash_numbers_keys_without_gaps(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 1 << 62, size).astype(np.uint64))
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(len(keys)))
