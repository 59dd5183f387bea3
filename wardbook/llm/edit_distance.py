"""Banded bit-parallel edit distance, computing each DP matrix column in a few bit operations.

See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances" (2003).
"""

from __future__ import annotations

from os.path import commonprefix


def banded_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `limit`."""
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:][::-1]
    right = right[prefix_length:][::-1]
    suffix_length = len(commonprefix([left, right]))
    shorter, longer = sorted((left[suffix_length:], right[suffix_length:]), key=len)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return None

    # Bit b of a column is the cell `b - limit` rows below the main diagonal. `vertical_pos` and
    # `vertical_neg` mark the cells whose delta from the cell above is +1 and -1, respectively.
    bottom_bit = 1 << (2 * limit)
    final_diagonal_bit = 1 << (limit + distance)
    band_mask = 2 * bottom_bit - 1
    vertical_neg = (1 << limit) - 1
    vertical_pos = band_mask - vertical_neg
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        bits, last_column = match_masks.get(character, (0, column))
        return bits >> (column - last_column)

    for column in range(-limit, len(shorter)):
        if column + limit < len(longer):
            next_char = longer[column + limit]
            match_masks[next_char] = (
                get_match_mask(next_char, column) | bottom_bit,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(shorter[column], column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & final_diagonal_bit
        if distance > limit:
            return None
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = (diagonal_zero >> 1) & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~((diagonal_zero >> 1) | horizontal_pos)
        ) & band_mask
    return distance
