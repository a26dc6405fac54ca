"""Two tokenizers' common ends, groups and links against the libraries' whole-text ids."""

from __future__ import annotations

import os
import random
from itertools import accumulate

import numpy as np
from tradeatlas.llm.token_alignment import Aligner, common_places

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
# Invented texts with odd white space, special strings and characters that tokenizers may change.
TEXTS = [None, "", " ", "\n", "a  b", "a\n \nb", "  a ", "\n x\ty  ", "a b", "▁x y", "x　 y", "<|endoftext|> a<|endoftext|>",
         "<s> </s><unk>", "<0x0A>", "é́ ü", "हय, लड़.", "a \x1c b", "x" * 3000, "e\r\n f   g", "the same words again", "the same words"]


def plain(text, a, b):
    """Ids of both sides and the groups' ends, from whole texts."""
    if not text:
        return [], [], []
    ids = [a.tokenizer.encode(" " + text, add_special_tokens=False).ids, b.model.encode(text)]
    tokens = [[t.tokens[i] for i in side] for t, side in zip((a, b), ids)]
    if any(b"".join(t) != (" " + text).encode() for t in tokens):
        return [], [], []
    ends = [list(accumulate(map(len, t))) for t in tokens]
    return *ids, [(ends[0].index(e) + 1, ends[1].index(e) + 1) for e in ends[0] if e in set(ends[1])]


def test_common_places():
    rng = np.random.default_rng(2)
    for n, m in [(0, 0), (0, 5), (1, 1), (40, 3000), (3000, 40), (500, 500)]:
        a, b = (np.sort(rng.choice(4000, k, replace=False)) for k in (n, m))
        i, j = common_places(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_groups_equal_whole_texts():
    rng = random.Random(1)
    pieces = ["a", "b", " ", "  ", "\n", "\t", "é", "中", "▁", ".", "1", "'s", "\x85", "<s>"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=25)) for _ in range(500)]
    aligner = Aligner(*PATHS)
    found = aligner.align(texts)
    a, b, groups = zip(*(plain(t, *aligner.tables) for t in texts))
    assert found.ids[0].tolist() == sum(a, []) and found.ids[1].tolist() == sum(b, [])
    assert found.tokens[0].tolist() == list(map(len, a)) and found.groups.tolist() == list(map(len, groups))
