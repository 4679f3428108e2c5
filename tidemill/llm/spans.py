"""Column expressions that locate and replace text spans, using zero-based code point offsets with exclusive ends."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_CHARS = 1024


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it inside a loop."""
    return F.transform(F.array(value), func)[0]


def regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `text` and `end`.

    The pattern must not match the empty string.
    """

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        match_structs = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("text"), end.alias("end")),
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return with_value(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative numbers, doubling the stride on each pass.

    Appending to an array element by element would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.zeroifnull(F.get(acc, index - stride))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return with_value(numbers, scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace `spans`, which must be sorted by `start`. Overlapping or adjacent spans share a single replacement."""
    # Seeking to a code point scans from the start of the string, so split long texts into blocks.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)

    def extract_substring(blocks: Column, start: Column, end: Column) -> Column:
        first_block = (start / _BLOCK_CHARS).cast("int")
        last_block = (end / _BLOCK_CHARS).cast("int")
        block_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return block_text.substr(start % _BLOCK_CHARS + 1, end - start)

    def apply_replacements(spans: Column, max_ends: Column, blocks: Column) -> Column:
        def gap_and_replacement(span: Column, index: Column) -> Column:
            gap_start = F.zeroifnull(F.get(max_ends, index - 1))
            starts_new_run = (index == 0) | (span["start"] > gap_start)
            return F.when(
                starts_new_run,
                F.concat(
                    extract_substring(blocks, gap_start, span["start"]),
                    F.lit(replacement),
                ),
            )

        suffix = F.substr(text, F.array_max(max_ends) + 1)
        return F.concat(
            F.array_join(F.transform(spans, gap_and_replacement), ""), suffix
        )

    def replace_if_any(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], F.greatest)
        replaced = with_value(
            max_ends,
            lambda ends: with_value(
                blocks, lambda text_blocks: apply_replacements(spans, ends, text_blocks)
            ),
        )
        return F.when(F.size(spans) > 0, replaced).otherwise(text)

    return with_value(spans, replace_if_any)
