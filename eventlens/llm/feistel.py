"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(digits: Column, radices: Column, key: str) -> Column:
    """Bijectively map an array with ``0 <= digits[i] < radices[i]`` to another array in the same domain.

    Uses an alternating Feistel network whose halves are the even and odd indices. Each round adds a SHA-256 hash
    of the key and one half to the other half, modulo each digit's radix, so results always stay within the domain.
    """

    def apply_rounds(bases: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def is_fixed(index: Column) -> Column:
                return (index + round_number) % 2 == 0

            def shift_digits(seed: Column) -> Column:
                def shift_digit(digit: Column, index: Column) -> Column:
                    offset = F.conv(
                        F.substring(F.sha2(F.concat_ws("|", seed, index), 256), 1, 15),
                        16,
                        10,
                    )
                    return F.when(is_fixed(index), digit).otherwise(
                        (digit + offset.cast("long")) % bases[index]
                    )

                return F.transform(state, shift_digit)

            fixed_half = F.filter(state, lambda _, index: is_fixed(index))
            message = F.concat_ws(
                "|",
                F.lit(key),
                round_number,
                bases.cast("string"),
                fixed_half.cast("string"),
            )
            return bind_once(F.sha2(message, 256), shift_digits)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)), digits.cast("array<long>"), apply_round
        )

    return bind_once(radices, apply_rounds)
