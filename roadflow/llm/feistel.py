"""Keyed permutations of mixed-radix numbers, implemented as column expressions.

Uses an alternating Feistel network: each round shifts every other digit, modulo its radix, by a
SHA-256 hash of the key and the unchanged digits. Subtracting the same shifts inverts a round, so
the network is a bijection on the numbers with those radices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS = 10


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class Cipher:
    """A permutation keyed by the string column `key`, or its inverse."""

    key: Column
    inverse: bool = False

    def tweaked(self, tweak: Column) -> "Cipher":
        """Derive a cipher with an independent permutation for each value of `tweak`."""
        return Cipher(F.concat_ws("|", self.key, tweak), self.inverse)

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map an array of digits to another, with each digit in the range `[0, radix)`."""
        rounds = list(range(_STEPS))[:: -1 if self.inverse else 1]

        def apply_round(state: Column, round_index: Column) -> Column:
            def is_active(index: Column) -> Column:
                return (index + round_index) % 2 == 0

            def shift_digits(seed: Column) -> Column:
                def shift_digit(digit: Column, index: Column) -> Column:
                    digest = F.sha2(F.concat_ws("|", seed, index.cast("string")), 256)
                    offset = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
                    shifted = F.pmod(
                        digit - offset if self.inverse else digit + offset,
                        radices[index],
                    )
                    return F.when(is_active(index), shifted).otherwise(digit)

                return F.transform(state, shift_digit)

            fixed_digits = F.filter(state, lambda _, index: ~is_active(index))
            message = F.concat(F.array(round_index, F.size(state)), fixed_digits).cast(
                "array<string>"
            )
            return bind(F.sha2(F.concat_ws("|", self.key, message), 256), shift_digits)

        return F.aggregate(F.lit(rounds), digits.cast("array<long>"), apply_round)

    def scramble(self, text: Column, alphabets: Sequence[str]) -> Column:
        """Apply the cipher to `text`, preserving its format: each character in an alphabet maps to
        one in the same alphabet, and all other characters are unchanged."""
        symbols = F.lit("".join(alphabets))
        # Start and size of each character's alphabet, indexed by its 1-based position in `symbols`.
        alphabet_starts, alphabet_sizes = [0], [1]
        for alphabet in alphabets:
            alphabet_starts += [len(alphabet_starts)] * len(alphabet)
            alphabet_sizes += [len(alphabet)] * len(alphabet)
        starts, sizes = (
            F.expr(f"array{tuple(values)}")
            for values in (alphabet_starts, alphabet_sizes)
        )

        def substitute(characters: Column, positions: Column) -> Column:
            def digit_to_char(digit: Column, index: Column) -> Column:
                symbol = F.substring(
                    symbols, (starts[positions[index]] + digit).cast("int"), 1
                )
                return F.when(positions[index] > 0, symbol).otherwise(characters[index])

            digits = F.transform(
                positions, lambda position: position - starts[position]
            )
            radices = F.transform(positions, lambda position: sizes[position])
            permuted = bind(radices, lambda bound: self.permute(digits, bound))
            return F.array_join(F.transform(permuted, digit_to_char), "")

        def scramble_characters(characters: Column) -> Column:
            positions = F.transform(
                characters, lambda character: F.position(character, symbols)
            )
            return bind(positions, lambda bound: substitute(characters, bound))

        return bind(F.regexp_extract_all(text, F.lit("(?s)."), 0), scramble_characters)
