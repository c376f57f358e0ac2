"""Hash function that maps a visitor to a bit in a single-hash Bloom filter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BITS = 1 << 30
DEFAULT_MULTIPLIER = 61
MAX_ID_LENGTH = len(str(-(2**63)))
MAX_BITS = 1 << 50


def bloom_bit_index(
    user_id: Column, num_bits: int = DEFAULT_BITS, multiplier: int = DEFAULT_MULTIPLIER
) -> Column:
    """Return the Bloom filter bit index of an integer id.

    Computes ``h = (multiplier * h + character) mod num_bits`` over the id's decimal string. The recurrence is
    unrolled into a polynomial with constant coefficients, which compiles to plain arithmetic. Padding with NUL
    characters does not affect the sum.
    """
    if not 0 < num_bits <= MAX_BITS:
        raise ValueError(f"bits must lie between 1 and {MAX_BITS}")
    padded_id = F.lpad(user_id.cast("string"), MAX_ID_LENGTH, "\0")
    terms = (
        F.ascii(F.substring(padded_id, pos, 1)).cast("long")
        * pow(multiplier, MAX_ID_LENGTH - pos, num_bits)
        for pos in range(1, MAX_ID_LENGTH + 1)
    )
    return F.pmod(sum(terms), F.lit(num_bits))
