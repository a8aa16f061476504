"""Text quality metrics built from native column expressions. All counts are exact."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used in a lambda or a pushed-down filter."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lines_of(text: Column) -> Column:
    """Split text into lines, keeping those that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_symbols(text: Column) -> Column:
    """Count the characters that are typical of markup and spam."""
    return F.regexp_count(text, F.lit(SYMBOL_PATTERN))


def count_characters(words: Column) -> Column:
    """Count the code points in an array of words."""
    return F.length(F.concat_ws("", words))


def count_lettered(words: Column) -> Column:
    """Count the words that contain at least one Unicode letter."""
    return F.size(F.filter(words, lambda word: word.rlike(r"\p{L}")))


def count_repeats(items: Column) -> Column:
    """Count the duplicate items in an array, excluding first occurrences."""
    return let(items, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def count_repeated_words(words: Column, width: int = 3) -> Column:
    """Count the words covered by n-grams of ``width`` words that occur more than once, including first occurrences.

    The n-grams are first sorted as packed integers (hash in the high bits, position in the low bits), which leaves
    only a few candidates to sort as strings.
    """

    def count_covered_words(words: Column) -> Column:
        def get_ngram(pos: Column) -> list[Column]:
            return [F.get(words, pos + offset) for offset in range(width)]

        def unpack_ngram(packed: Column) -> Column:
            pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
            return F.struct(
                F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("at")
            )

        starts = F.sequence(F.lit(0), F.size(words) - width)
        packed_ngrams = F.transform(
            starts,
            lambda pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos),
        )
        candidates = _filter_duplicates(
            packed_ngrams, lambda packed: F.shiftright(packed, 32)
        )
        repeated = _filter_duplicates(
            F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
        )
        positions = F.flatten(
            F.transform(
                repeated, lambda ngram: F.sequence(ngram["at"], ngram["at"] + width - 1)
            )
        )
        return F.when(
            F.size(words) > width, F.size(F.array_distinct(positions))
        ).otherwise(0)

    return let(words, count_covered_words)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
