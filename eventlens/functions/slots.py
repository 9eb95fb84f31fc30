"""Hash ids to bit positions in a visitor bitmap."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size and hash multiplier of the visitor bitmap. Counts are comparable only while both stay the same.
BITMAP_BITS = 1 << 29
SLOT_SEED = 61

_MAX_ID_LENGTH = len(str(-(2**63)))
_MAX_BITS = 1 << 48


def bitmap_slot(
    id_column: Column, bits: int = BITMAP_BITS, seed: int = SLOT_SEED
) -> Column:
    """Compute a polynomial hash of the id's decimal string, with base ``seed`` and modulus ``bits``.

    Each position has a precomputed weight, so the hash is a flat sum that Spark compiles and that
    cannot overflow. Positions beyond the length of the id contribute zero.
    """
    if not 0 < bits <= _MAX_BITS:
        raise ValueError(f"bits must be between 1 and {_MAX_BITS}, not {bits}")
    reversed_id = F.reverse(id_column.cast("string"))
    terms = (
        F.ascii(F.substring(reversed_id, position + 1, 1)).cast("bigint")
        * pow(seed, position, bits)
        for position in range(_MAX_ID_LENGTH)
    )
    return sum(terms) % bits
