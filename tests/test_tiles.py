"""A tile of the pair search hands its scores over in pieces."""

import numpy as np
import pandas as pd

from seriesmatch.operators import tile_kernel
from seriesmatch.operators.tile_kernel import ROLE_BOTH, ROLE_TARGET, Emit, score_tile, scored_pieces


def test_all_scores_leave_in_small_pieces(monkeypatch):
    made = np.random.default_rng(3)
    tile = pd.DataFrame([(role, f"{role}-{k}", made.random(6)) for role in (ROLE_TARGET, ROLE_BOTH) for k in range(12)], columns=["role", "key", "vec"])
    whole = score_tile(tile, ("avg",), Emit("all"))
    monkeypatch.setattr(tile_kernel, "PIECE_ROWS", 60)
    pieces = list(scored_pieces(tile, ("avg",), Emit("all")))
    assert len(whole) == 12 * 66 and max(map(len, pieces)) <= 60
    keys = ["x", "y1", "y2"]
    pd.testing.assert_frame_equal(pd.concat(pieces).sort_values(keys, ignore_index=True), whole.sort_values(keys, ignore_index=True), check_dtype=False)
