"""Row-based HyperLogLog (Flajolet et al., 2007), whose estimate depends only on the set of input values.

A value's hash determines one of 2^14 registers and a rank. A sketch holds the maximum rank per register, so it is
unaffected by duplicates or merge order. The standard error is about 1%, and small sets need few rows.
"""

REGISTER_BITS = 14
NUM_REGISTERS = 2**REGISTER_BITS


def hll_register(value: str) -> str:
    """Return SQL for a value's register index. Null input yields null."""
    return f"nvl2({value}, smallint(shiftrightunsigned(xxhash64({value}), {64 - REGISTER_BITS})), NULL)"


def rank(value: str) -> str:
    """Return SQL for one plus the trailing zero count in the non-register bits of a value's hash. Null input yields null."""
    low_bits = f"(xxhash64({value}) & {2 ** (64 - REGISTER_BITS) - 1} | {2 ** (64 - REGISTER_BITS)})"
    return f"nvl2({value}, tinyint(bit_count({low_bits} ^ ({low_bits} - 1))), NULL)"


def hll_estimate(max_rank: str) -> str:
    """Return a SQL aggregate that estimates the distinct count from one row per non-empty register."""
    empty = f"({NUM_REGISTERS} - count({max_rank}))"
    scale = 0.7213 / (1 + 1.079 / NUM_REGISTERS) * NUM_REGISTERS**2
    raw_estimate = f"{scale}D / ({empty} + sum(pow(2, -{max_rank})))"
    # Linear counting is more accurate while over 5% of the registers are empty.
    return f"bigint(round(if({empty} * 20 > {NUM_REGISTERS}, {NUM_REGISTERS} * ln({NUM_REGISTERS} / {empty}), {raw_estimate})))"
