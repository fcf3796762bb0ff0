import random

import numpy as np
import pytest

from seasonstats.llm import banded_edits
from seasonstats.llm.banded_edits import PackedTexts
from seasonstats.llm.edit_distance import edit_distance

HANGUL = "".join(map(chr, range(0xAC00, 0xAD00)))


@pytest.mark.parametrize("few", [1, banded_edits.FEW_PAIRS])
@pytest.mark.parametrize("letters", ["ab", "abcdefghij é", HANGUL], ids=len)
def test_within_edits_matches_exact_edit_distance(monkeypatch, letters, few):
    monkeypatch.setattr(banded_edits, "FEW_PAIRS", few)
    rng, texts = random.Random(0), []
    # Generate synthetic texts, each followed by a randomly edited copy.
    for length in [0, 1, 5, 55, 56, 57, 200, 600] * 50:
        chars = rng.choices(letters, k=length)
        texts.append("".join(chars))
        for _ in range(rng.randrange(12)):
            start, (num_deleted, num_inserted) = rng.randint(
                0, len(chars)
            ), rng.choices([0, 1, 1, 3, 70], k=2)
            chars[start : start + num_deleted] = rng.choices(letters, k=num_inserted)
        texts.append("".join(chars))
    distances = np.array(list(map(edit_distance, texts[::2], texts[1::2])))
    packed = PackedTexts(texts)
    left_indices = np.arange(0, len(texts), 2)
    for margin in (-20, -1, 0, 1, 60):
        assert set(
            packed.within_edits(left_indices, left_indices + 1, distances + margin)
        ) == {margin >= 0}
