"""Word-level longest common subsequence (LCS) alignment."""

from collections.abc import Hashable, Sequence


def common_subsequence(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the (``pattern`` index, ``text`` index) pairs of a longest common subsequence.

    Each dynamic programming row is stored as an integer bit vector, as in Hyyrö, "Bit-Parallel
    LCS-length Computation Revisited" (2004): a bit is 0 where the LCS length increases.
    """
    match_masks = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    match_positions = [
        position for position, word in enumerate(text) if word in match_masks
    ]
    dp_rows = [2 ** len(pattern) - 1]
    for position in match_positions:
        matched = dp_rows[-1] & match_masks[text[position]]
        dp_rows.append((dp_rows[-1] + matched | dp_rows[-1] - matched) & dp_rows[0])

    pairs = []
    column = len(pattern) - 1
    row = len(match_positions)
    while column >= 0 and row:
        if dp_rows[row] >> column & 1:
            column -= 1
            continue
        row -= 1
        if dp_rows[row] >> column & 1:
            pairs.append((column, match_positions[row]))
            column -= 1
    return pairs[::-1]
