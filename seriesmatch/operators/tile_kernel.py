"""NumPy work done inside one tile of the pair search.

A tile holds a block of targets and two blocks of candidates (or one block
twice, on the diagonal). The kernel scores every target against every
unordered candidate pair of the tile with matrix products, in bounded chunks
of pairs, and emits only what the caller asked for: rows above a threshold,
all scores, per-target best pairs, threshold counts or the largest scores.

Cosine of a target x with a combined pair v is ``dot(x, v) / (|x| |v|)``;
it is NaN (reported as NULL) when either vector is all zeros. For the
average of non-negative series the identity

    cos(x, (a + b) / 2) = (x.a + x.b) / (|x| sqrt(a.a + b.b + 2 a.b))

replaces the per-pair vector work by three small matrix products; with
signed values it could cancel, so those tiles are scored directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

ROLE_TARGET, ROLE_A, ROLE_B, ROLE_BOTH = 0, 1, 2, 3
# Rows that a tile hands over at a time when it returns every score.
PIECE_ROWS = 500_000

ELEMENTWISE: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "avg": lambda a, b: (a + b) / 2.0,
    "min": np.minimum,
    "max": np.maximum,
    "first": lambda a, b: a,
}


@dataclass
class Emit:
    """What a tile returns.

    mode:
      * ``threshold`` -- rows ``x, y1, y2, s_<agg>...`` where any score beats its tau
      * ``all``       -- every triple with its scores
      * ``top``       -- per target, the ``k`` best pairs of the first combiner (ties kept)
      * ``counts``    -- ``agg, tau, matches`` for every combiner and tau in ``taus``
      * ``largest``   -- ``agg, score``: the ``k`` largest scores of each combiner
      * ``target_counts`` -- ``x, matches``: per target, triples above the first tau
      * ``histogram`` -- ``x, bin, pairs``: per target, scores in bins a thousandth wide

    ``extra["dtype"] = "float32"`` scores in single precision (about 1e-6
    absolute error on a cosine) for the approximate searches;
    ``extra["singles"]`` scores each candidate alone instead of pairs, and then
    ``extra["others_only"]`` leaves out a target's own series.
    ``extra["decimals"]`` ranks ``top`` by scores rounded so far, so that
    differences in the last digits do not decide.
    """

    mode: str
    taus: tuple[float, ...] = ()
    k: int = 0
    extra: dict = field(default_factory=dict)


def _stack(vectors, dtype=np.float64) -> np.ndarray:
    if len(vectors) == 0:
        return np.zeros((0, 0), dtype=dtype)
    return np.stack([np.asarray(v, dtype=dtype) for v in vectors])


def _unit_rows(m: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        n = np.sqrt(np.einsum("ij,ij->i", m, m))
        return m / np.where(n > 0, n, np.nan)[:, None]


def _pair_index(na: int, nb: int, diagonal: bool) -> tuple[np.ndarray, np.ndarray]:
    if diagonal:
        return np.triu_indices(na, k=1)
    ii, jj = np.meshgrid(np.arange(na), np.arange(nb), indexing="ij")
    return ii.ravel(), jj.ravel()


def _chunk_scores(xu, A, B, ii, jj, combines, funcs, gram) -> dict[str, np.ndarray]:
    """Scores (targets x pairs) of each combiner for one chunk of pairs."""
    out = {}
    for name in combines:
        if name == "avg" and gram is not None:
            xa, xb, g, na2, nb2 = gram
            with np.errstate(divide="ignore", invalid="ignore"):
                den = np.sqrt(na2[ii] + nb2[jj] + 2.0 * g[ii, jj])
                den = np.where(den > 0, den, np.nan)
                out[name] = (xa[:, ii] + xb[:, jj]) / den[None, :]
            continue
        v = funcs[name](A[ii], B[jj])
        with np.errstate(divide="ignore", invalid="ignore"):
            vn = np.sqrt(np.einsum("ij,ij->i", v, v))
            vn = np.where(vn > 0, vn, np.nan)
            out[name] = (xu @ v.T) / vn[None, :]
    return out


def score_tile(pdf: pd.DataFrame, combines: tuple[str, ...], emit: Emit,
               funcs: dict | None = None, max_chunk_cells: int = 4_000_000) -> pd.DataFrame:
    """Score one tile; ``pdf`` has columns ``role, key, vec``."""
    pieces = list(scored_pieces(pdf, combines, emit, funcs, max_chunk_cells))
    filled = [piece for piece in pieces if len(piece)]
    return pd.concat(filled, ignore_index=True) if filled else pieces[-1]


def scored_pieces(pdf: pd.DataFrame, combines: tuple[str, ...], emit: Emit,
                  funcs: dict | None = None, max_chunk_cells: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """``score_tile`` in pieces: scored triples leave chunk by chunk, so a tile never holds all of them."""
    funcs = {**ELEMENTWISE, **(funcs or {})}
    role = pdf["role"].to_numpy()
    tgt = pdf[role == ROLE_TARGET]
    diagonal = bool((role == ROLE_BOTH).any())
    a_rows = pdf[(role == ROLE_A) | (role == ROLE_BOTH)].sort_values("key", kind="stable")
    b_rows = a_rows if diagonal else pdf[role == ROLE_B].sort_values("key", kind="stable")

    dtype = np.dtype(emit.extra.get("dtype", "float64"))
    xkeys = tgt["key"].to_numpy(dtype=object)
    akeys = a_rows["key"].to_numpy(dtype=object)
    bkeys = b_rows["key"].to_numpy(dtype=object)
    X, A = _stack(tgt["vec"].to_numpy(), dtype), _stack(a_rows["vec"].to_numpy(), dtype)
    B = A if diagonal else _stack(b_rows["vec"].to_numpy(), dtype)
    if emit.extra.get("singles"):
        ii_all = jj_all = np.arange(len(akeys))
    else:
        ii_all, jj_all = _pair_index(len(akeys), len(bkeys), diagonal)
    if len(xkeys) == 0 or len(ii_all) == 0:
        yield _empty(emit, combines)
        return
    if A.shape[1] != X.shape[1] or B.shape[1] != X.shape[1]:
        raise ValueError("vectors of different lengths")

    changed_only = bool(emit.extra.get("changed_only"))
    if changed_only:
        flags = pdf["_changed"].to_numpy(dtype=bool) if "_changed" in pdf else np.zeros(len(pdf), dtype=bool)
        xchg = flags[role == ROLE_TARGET]
        achg = a_rows["_changed"].to_numpy(dtype=bool)
        bchg = b_rows["_changed"].to_numpy(dtype=bool)
        if not (xchg.any() or achg.any() or bchg.any()):
            yield _empty(emit, combines)
            return

    xu = _unit_rows(X)
    gram = None
    if "avg" in combines and A.min() >= 0 and B.min() >= 0:
        gram = (xu @ A.T, xu @ B.T, A @ B.T, np.einsum("ij,ij->i", A, A), np.einsum("ij,ij->i", B, B))

    if emit.mode == "all":
        max_chunk_cells = min(max_chunk_cells, PIECE_ROWS)
    chunk = max(1, max_chunk_cells // max(X.shape[1], len(xkeys)))
    sink = _Sink(emit, combines, xkeys)
    for start in range(0, len(ii_all), chunk):
        ii, jj = ii_all[start:start + chunk], jj_all[start:start + chunk]
        scores = _chunk_scores(xu, A, B, ii, jj, combines, funcs, gram)
        ka, kb = akeys[ii], bkeys[jj]
        swap = ka > kb
        y1 = np.where(swap, kb, ka)
        y2 = np.where(swap, ka, kb)
        mask = (xchg[:, None] | (achg[ii] | bchg[jj])[None, :]) if changed_only else None
        sink.add(y1, y2, scores, mask)
        if emit.mode in ("threshold", "all"):
            yield from sink.taken()
    yield sink.result()


def best_shifts_in_tile(pdf: pd.DataFrame, reach: int) -> pd.DataFrame:
    """Per target, the candidate and shift with the highest cosine over the positions that all shifts cover."""
    targets, others = pdf[pdf["role"] == ROLE_TARGET], pdf[pdf["role"] == ROLE_BOTH].sort_values("key")
    best = np.full(len(targets), -np.inf)
    score, shifts, found = np.full(len(targets), np.nan), np.zeros(len(targets), np.int32), np.zeros(len(targets), np.int64)
    if len(targets) and len(others):
        x, y = _stack(targets["vec"].to_numpy()), _stack(others["vec"].to_numpy())
        last = x.shape[1] - reach
        x = _unit_rows(x[:, reach:last])
        # From the shift nearest 0 outwards, so that a tie never replaces an earlier find.
        for shift in sorted(range(-reach, reach + 1), key=lambda one: (abs(one), one)):
            raw = x @ _unit_rows(y[:, reach - shift:last - shift]).T
            ranked = np.where(np.isnan(raw), -np.inf, np.round(raw, 9))
            at = ranked.argmax(axis=1)
            top = ranked[np.arange(len(x)), at]
            better = top > best
            best[better], shifts[better], found[better] = top[better], shift, at[better]
            score[better] = raw[np.arange(len(x)), at][better]
    some = np.isfinite(best)
    return pd.DataFrame({"x": targets["key"].to_numpy(dtype=object)[some], "y": others["key"].to_numpy(dtype=object)[found[some]],
                         "shift": shifts[some], "cos_sim": score[some]})


def _empty(emit: Emit, combines) -> pd.DataFrame:
    return _Sink(emit, combines, np.array([], dtype=object)).result()


class _Sink:
    """Accumulates a tile's output in the shape its ``Emit`` mode asks for."""

    def __init__(self, emit: Emit, combines, xkeys):
        self.emit, self.combines, self.xkeys = emit, tuple(combines), xkeys
        self.parts: list[pd.DataFrame] = []
        self.counts = {(c, t): 0 for c in self.combines for t in emit.taus}
        self.largest = {c: np.array([]) for c in self.combines}
        self.tcounts = None
        self.bins = np.zeros(0, dtype=np.int64)

    def add(self, y1, y2, scores: dict[str, np.ndarray], mask: np.ndarray | None = None):
        mode = self.emit.mode
        if mode in ("threshold", "all"):
            if mode == "threshold":
                hit = np.zeros(scores[self.combines[0]].shape, dtype=bool)
                for c, tau in zip(self.combines, self.emit.taus):
                    with np.errstate(invalid="ignore"):
                        hit |= scores[c] > tau
                if mask is not None:
                    hit &= mask
                xi, pj = np.nonzero(hit)
            else:
                nx, npair = scores[self.combines[0]].shape
                xi, pj = np.repeat(np.arange(nx), npair), np.tile(np.arange(npair), nx)
            if len(xi):
                cols = {"x": self.xkeys[xi], "y1": y1[pj], "y2": y2[pj]}
                for c in self.combines:
                    cols[f"s_{c}"] = scores[c][xi, pj].astype(np.float64)
                self.parts.append(pd.DataFrame(cols))
        elif mode == "target_counts":
            with np.errstate(invalid="ignore"):
                n = np.count_nonzero(scores[self.combines[0]] > self.emit.taus[0], axis=1)
            self.tcounts = n if self.tcounts is None else self.tcounts + n
        elif mode == "histogram":
            s = scores[self.combines[0]]
            xi, pj = np.nonzero(~np.isnan(s))
            cells = np.clip(np.floor(s[xi, pj] * 1000), -1000, 999).astype(np.int64) + 1000
            n = np.bincount(xi * 2000 + cells, minlength=2000 * len(self.xkeys))
            self.bins = n if not len(self.bins) else self.bins + n
        elif mode == "counts":
            for c in self.combines:
                s = scores[c]
                for tau in self.emit.taus:
                    with np.errstate(invalid="ignore"):
                        self.counts[(c, tau)] += int(np.count_nonzero(s > tau))
        elif mode == "largest":
            k = self.emit.k
            for c in self.combines:
                s = scores[c].ravel()
                s = s[~np.isnan(s)]
                merged = np.concatenate([self.largest[c], s])
                if len(merged) > k:
                    merged = np.partition(merged, len(merged) - k)[len(merged) - k:]
                self.largest[c] = merged
        elif mode == "top":
            k = self.emit.k
            raw = scores[self.combines[0]]
            s = np.where(np.isnan(raw), -np.inf, raw)
            if "decimals" in self.emit.extra:
                s = np.round(s, self.emit.extra["decimals"])
            if self.emit.extra.get("others_only"):
                s[self.xkeys[:, None] == y1[None, :]] = -np.inf
            if s.shape[1] > k:
                kth = np.partition(s, s.shape[1] - k, axis=1)[:, s.shape[1] - k]
                keep = (s >= kth[:, None]) & np.isfinite(s)
            else:
                keep = np.isfinite(s)
            xi, pj = np.nonzero(keep)
            if len(xi):
                self.parts.append(pd.DataFrame(
                    {"x": self.xkeys[xi], "y1": y1[pj], "y2": y2[pj],
                     f"s_{self.combines[0]}": raw[xi, pj].astype(np.float64)}
                ))
        else:
            raise ValueError(f"unknown emit mode {mode!r}")

    def taken(self) -> list[pd.DataFrame]:
        """The rows gathered so far, which the sink then forgets."""
        parts, self.parts = self.parts, []
        return parts

    def result(self) -> pd.DataFrame:
        mode = self.emit.mode
        if mode in ("threshold", "all", "top"):
            score_cols = [f"s_{c}" for c in (self.combines if mode != "top" else self.combines[:1])]
            if not self.parts:
                return pd.DataFrame({c: pd.Series(dtype=object) for c in ("x", "y1", "y2")}
                                    | {c: pd.Series(dtype=np.float64) for c in score_cols})
            out = pd.concat(self.parts, ignore_index=True)
            if mode == "top":
                out = _trim_top(out, score_cols[0], self.emit.k, self.emit.extra.get("decimals"))
            return out
        if mode == "target_counts":
            n = self.tcounts if self.tcounts is not None else np.zeros(len(self.xkeys), dtype=np.int64)
            return pd.DataFrame({"x": pd.Series(self.xkeys, dtype=object), "matches": n.astype(np.int64)})
        if mode == "histogram":
            filled = np.flatnonzero(self.bins)
            return pd.DataFrame({"x": pd.Series(self.xkeys[filled // 2000], dtype=object),
                                 "bin": (filled % 2000 - 1000).astype(np.int32), "pairs": self.bins[filled]})
        if mode == "counts":
            return pd.DataFrame(
                {"agg": [c for c, _ in self.counts], "tau": [t for _, t in self.counts],
                 "matches": np.array(list(self.counts.values()), dtype=np.int64)}
            )
        if mode == "largest":
            aggs, vals = [], []
            for c, v in self.largest.items():
                aggs += [c] * len(v)
                vals += list(v)
            return pd.DataFrame({"agg": pd.Series(aggs, dtype=object), "score": pd.Series(vals, dtype=np.float64)})
        raise ValueError(mode)


def _trim_top(df: pd.DataFrame, score: str, k: int, decimals: int | None = None) -> pd.DataFrame:
    """Per target, the k best rows by (rounded) score, highest first, then y1, y2."""
    order = df.assign(_by=df[score] if decimals is None else df[score].round(decimals)).sort_values(
        ["x", "_by", "y1", "y2"], ascending=[True, False, True, True], kind="stable").drop(columns="_by")
    rank = order.groupby("x", sort=False).cumcount()
    return order[rank < k].reset_index(drop=True)
