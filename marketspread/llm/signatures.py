"""SuperMinHash signatures of many sets at once."""

from __future__ import annotations

import numpy as np

from marketspread.llm.shingles import mix

# A prime, so that every affine map with a non-zero slope permutes the slots.
SLOTS = 127


def super_minhash(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One signature of `SLOTS` numbers per set; equal slots estimate the Jaccard similarity.

    Each element visits the slots in the order of its own permutation and
    offers `visit + random fraction`, so its ranks in two slots are never
    equal: slots are negatively correlated, which lowers the variance of the
    estimate.  The permutation is `slot = slope * visit + start (mod SLOTS)`;
    the affine maps take any two slots to any two visits equally often, which
    is all that the variance depends on.  A set is finished, and leaves the
    loop, once no later visit can lower any of its slots: sets far larger than
    `SLOTS` stop after a few visits.  `values` are distinct 64-bit hashes, set
    by set; an empty set keeps the greatest number in every slot.
    """
    sets = len(offsets) - 1
    out = np.full((sets, SLOTS), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = out.reshape(-1)
    row = np.repeat(np.arange(sets), np.diff(offsets))
    seeds = mix(values)
    slope = (seeds >> np.uint64(32)) % np.uint64(SLOTS - 1) + np.uint64(1)
    slot = (seeds & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
    for visit in range(SLOTS):
        fraction = mix(values + np.uint64(visit * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(8)
        np.minimum.at(flat, row * SLOTS + slot.astype(np.int64), fraction | np.uint64(visit << 56))
        open_sets = out.max(axis=1) >= np.uint64((visit + 1) << 56)
        keep = open_sets[row]
        if not keep.any():
            break
        values, row, slope, slot = values[keep], row[keep], slope[keep], slot[keep]
        slot = (slot + slope) % np.uint64(SLOTS)
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of `rows` slots; sets that share a key agree on the whole band."""
    bands = SLOTS // rows
    parts = signatures[:, : bands * rows].reshape(-1, bands, rows)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2])
    for k in range(rows):
        keys = mix(keys ^ parts[:, :, k]) + np.uint64(k)
    return keys
