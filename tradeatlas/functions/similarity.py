"""Name similarity used to link provider spellings to boundary names.

score(c, a) = 2M / (len(c) + len(a)), lengths in code points, where M is the
total length of the matching blocks: the longest common substring (earliest
in ``c``, then earliest in ``a``), plus, recursively, the blocks of the parts
to its left and to its right.  Comparison is exact and asymmetric.  This is the
ratio of the standard library's sequence matcher with no junk heuristics.
"""

from __future__ import annotations

import math
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def score(candidate: str, name: str) -> float:
    """Similarity of a candidate spelling to a boundary name (candidate first)."""
    if not candidate and not name:
        return 1.0
    return SequenceMatcher(None, candidate, name, autojunk=False).ratio()


def _score_batch_at_least(candidates: pd.Series, names: pd.Series, floor: float) -> pd.Series:
    """Exact scores; null for pairs whose character-count bound is below ``floor``.

    Pairs are visited name by name so one matcher per name is reused (the
    matcher indexes its second sequence once).  The character-count bound
    (shared characters counted with multiplicity) is never below the score,
    so skipping pairs under ``floor`` loses none at or above it.
    """
    out = [None] * len(candidates)
    order = sorted(range(len(candidates)), key=lambda i: names.iat[i])
    matcher = SequenceMatcher(None, autojunk=False)
    current = None
    for i in order:
        c, a = candidates.iat[i], names.iat[i]
        if a != current:
            matcher.set_seq2(a)
            current = a
        if not c and not a:
            out[i] = 1.0
            continue
        matcher.set_seq1(c)
        if floor > 0 and matcher.quick_ratio() < floor:
            continue
        out[i] = matcher.ratio()
    return pd.Series(out, dtype="float64")


def score_udf_at_least(floor: float = 0.0):
    """Vectorised score over Arrow batches; null below ``floor`` (see above).

    Marked non-deterministic so that a filter on its result does not make the
    optimizer evaluate it twice.
    """
    def batch(candidates: pd.Series, names: pd.Series) -> pd.Series:
        return _score_batch_at_least(candidates, names, floor)
    return F.pandas_udf(batch, T.DoubleType()).asNondeterministic()


score_udf = score_udf_at_least(0.0)


def length_bound(len_a: int, len_b: int) -> float:
    """Upper bound of the score from the two lengths alone."""
    return 2.0 * min(len_a, len_b) / (len_a + len_b) if len_a + len_b else 1.0


def allowed_length_range(length: int, cutoff: float) -> tuple[int, int]:
    """Partner lengths whose length bound reaches ``cutoff`` (inclusive)."""
    if cutoff <= 0:
        return 0, 1 << 30
    lo = math.ceil(length * cutoff / (2.0 - cutoff) - 1e-9)
    hi = math.floor(length * (2.0 - cutoff) / cutoff + 1e-9)
    return max(lo, 0), hi
