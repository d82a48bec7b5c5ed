"""Sorted runs of suffixes: front coding for the shuffle, and a k-way merge using longest common prefixes (LCPs).

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (suffix, left context, owner, tag, position in the document). Owner and tag together identify the document.
SuffixEntry = tuple[bytes, bytes, int, int, int]
# (LCP length with the previous suffix, entry).
LcpEntry = tuple[int, SuffixEntry]

_NUM_INT_FIELDS = 6
_EXHAUSTED = (-1, None)


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP length of each string with its predecessor, or zero for the first string."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    padded = (
        np.array(strings, f"S{lengths.max() + 1}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    return np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )


class RunCodec:
    """Front coding: each suffix is stored without the prefix that it shares with its predecessor."""

    def __init__(self) -> None:
        self._compress = zstandard.ZstdCompressor().compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def encode(self, entries: Sequence[SuffixEntry]) -> tuple[bytes, bytes]:
        """Encode a sorted run as compressed integer metadata and a compressed text payload."""
        suffixes, contexts, *locations = zip(*entries, strict=True)
        lcps = common_prefix_lengths(suffixes).tolist()
        fragments = [
            context + suffix[lcp:]
            for context, suffix, lcp in zip(contexts, suffixes, lcps, strict=True)
        ]
        metadata = np.array(
            [lcps, [*map(len, contexts)], [*map(len, fragments)], *locations], "<i8"
        )
        # Group bytes by significance (byte shuffle) so that the many zero bytes compress well.
        return self._compress(
            metadata.view(np.uint8).reshape(-1, 8).T.tobytes()
        ), self._compress(b"".join(fragments))

    def decode(self, metadata: bytes, payload: bytes) -> Iterator[LcpEntry]:
        """Yield the entries of an encoded run, each with its LCP length."""
        byte_planes = np.frombuffer(self._decompress(metadata), np.uint8).reshape(8, -1)
        columns = (
            np.ascontiguousarray(byte_planes.T)
            .view("<i8")
            .astype(np.int64)
            .reshape(_NUM_INT_FIELDS, -1)
        )
        payload = self._decompress(payload)
        suffix = b""
        offset = 0
        for lcp, context_length, size, owner, tag, position in zip(
            *map(memoryview, columns), strict=True
        ):
            suffix = suffix[:lcp] + payload[offset + context_length : offset + size]
            yield lcp, (
                suffix,
                payload[offset : offset + context_length],
                owner,
                tag,
                position,
            )
            offset += size


class LoserTree:
    """An LCP-aware tournament tree that merges sorted runs, yielding entries in order with their LCP lengths.

    Each node stores the loser of its comparison and that loser's LCP with the winner. Along the path of the last
    entry yielded, all LCPs are relative to that entry. The head with the longer LCP therefore wins without a byte
    comparison, and on a tie the comparison starts after the common prefix.
    """

    def __init__(self, runs: Sequence[Iterator[LcpEntry]]) -> None:
        self._runs = runs
        self._known, self._heads = map(
            list, zip(*(next(run, _EXHAUSTED) for run in runs), strict=True)
        )
        self._losers = [0] * len(runs)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            winners[node], self._losers[node] = self._play(
                winners[2 * node], winners[2 * node + 1]
            )
        self._winner = winners[1]

    def _play(self, left: int, right: int) -> tuple[int, int]:
        """Compare the heads of two runs and return the run indices as ``(winner, loser)``. The smaller head wins."""
        lcps = self._known
        lcp = lcps[left]
        if lcp != lcps[right] or lcp < 0:
            return (left, right) if lcp > lcps[right] else (right, left)
        left_suffix = self._heads[left][0]
        right_suffix = self._heads[right][0]
        max_lcp = min(len(left_suffix), len(right_suffix))
        while lcp < max_lcp and left_suffix[lcp] == right_suffix[lcp]:
            lcp += 1
        if lcp < len(left_suffix) and (
            lcp == len(right_suffix) or right_suffix[lcp] < left_suffix[lcp]
        ):
            left, right = right, left
        lcps[right] = lcp
        return left, right

    def __iter__(self) -> Iterator[LcpEntry]:
        runs = self._runs
        lcps = self._known
        heads = self._heads
        losers = self._losers
        winner = self._winner
        while lcps[winner] >= 0:
            yield lcps[winner], heads[winner]
            lcps[winner], heads[winner] = next(runs[winner], _EXHAUSTED)
            node = len(runs) + winner
            while node := node // 2:
                if lcps[losers[node]] >= lcps[winner]:
                    winner, losers[node] = self._play(winner, losers[node])
