"""Order-independent digests for checking that two groups have the same rows without a join."""

from collections.abc import Sequence

from natalis.functions.metrics import exact_sum


def _row_hashes(columns: Sequence[str]) -> list[str]:
    """Return two independent 64-bit row hashes.

    ``xxhash64`` skips nulls, so a bitmask of the null columns is hashed as well.
    """
    null_mask = " + ".join(
        f"IF({column} IS NULL, {1 << i}, 0)" for i, column in enumerate(columns)
    )
    return [f"xxhash64({seed}, {null_mask}, {', '.join(columns)})" for seed in (1, 2)]


def multiset_digest(columns: Sequence[str]) -> str:
    """Return an aggregate that is equal for groups with the same rows, counting duplicates."""
    return f"struct(count(*), {', '.join(map(exact_sum, _row_hashes(columns)))})"


def set_digest(columns: Sequence[str]) -> str:
    """Return a cheaper, XOR-based ``multiset_digest``. Hashes of duplicate rows cancel in pairs."""
    return f"struct(count(*), {', '.join(f'bit_xor({row_hash})' for row_hash in _row_hashes(columns))})"
