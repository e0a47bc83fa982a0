"""Detect email addresses, IP addresses, card numbers and phone numbers, using only DataFrame functions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ratewright.llm.columns import let


class IdentifierType(NamedTuple):
    """Detection rules for one type of identifier.

    `hint` is a cheap prefilter pattern that every match contains and that rules out most texts. Only matches that
    pass `valid` are kept, and matches with the same `canonical` form refer to the same entity.
    """

    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = transform(reverse(regexp_extract_all(match, lit("[0-9]"), 0)), luhn_value)
    return length(_extract_digits(match)).between(14, 19) & (
        aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and avoid
# stack overflows on very long runs of letters or digits.
IDENTIFIER_TYPES = {
    "email": IdentifierType(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": IdentifierType(
        r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, lower
    ),
    "card": IdentifierType(
        "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits
    ),
    "phone": IdentifierType(
        r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits
    ),
}
PREFILTER_PATTERN = "[0-9@]"


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per identifier found in `texts` (row, text), with columns row, kind, start, end, entity.

    Matches are leftmost and non-overlapping within each kind. Invalid matches are dropped without rescanning
    their span. `entity` is a hash of the canonical form.
    """
    kind, match = col("kind"), col("match")
    match_arrays = [
        when(col("text").rlike(spec.hint), extract_matches(col("text"), spec.pattern))
        for spec in IDENTIFIER_TYPES.values()
    ]
    matches = (
        texts.filter(col("text").rlike(PREFILTER_PATTERN))
        .select(
            "row",
            explode(
                map_from_arrays(lit(list(IDENTIFIER_TYPES)), array(*match_arrays))
            ).alias("kind", "matches"),
        )
        .select("row", "kind", inline("matches"))
    )
    is_valid = coalesce(
        *[
            when(kind == name, spec.valid(match))
            for name, spec in IDENTIFIER_TYPES.items()
        ]
    )
    canonical = coalesce(
        *[
            when(kind == name, spec.canonical(match))
            for name, spec in IDENTIFIER_TYPES.items()
        ]
    )
    entity = xxhash64(kind, canonical).alias("entity")
    return (
        with_offsets(matches)
        .filter(is_valid)
        .select("row", "kind", "start", "end", entity)
    )


def extract_matches(text: Column, pattern: str) -> Column:
    """Return the matches of `pattern` as an array of (number, match, gap) structs.

    `gap` is the length of the unmatched text immediately before the match.
    """

    def build_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(pattern), 0),
            lambda match, index: struct(
                index.alias("number"),
                match.alias("match"),
                length(gaps[index]).alias("gap"),
            ),
        )

    return let(split(text, pattern, -1), build_structs)


def filter_matches(matches: Column, predicate: Callable[[Column], Column]) -> Column:
    """Filter `extract_matches` output by `predicate`, adding the length of dropped matches and gaps to the next gap."""

    def adjust_gaps(all_matches: Column, retained: Column) -> Column:
        def extend_gap(entry: Column, index: Column) -> Column:
            first_skipped = coalesce(get(retained, index - 1)["number"] + 1, lit(0))
            skipped = F.slice(
                all_matches, first_skipped + 1, entry["number"] - first_skipped
            )
            gap = aggregate(
                skipped,
                entry["gap"],
                lambda acc, m: acc + m["gap"] + length(m["match"]),
            )
            return entry.withField("gap", gap)

        return transform(retained, extend_gap)

    return let(
        matches,
        lambda all_matches: let(
            F.filter(all_matches, lambda m: predicate(m["match"])),
            lambda retained: adjust_gaps(all_matches, retained),
        ),
    )


def with_offsets(matches: DataFrame) -> DataFrame:
    """Deduplicate exploded `extract_matches` output per row and kind, and add `start` and `end` in code points."""
    window = Window.partitionBy("row", "kind").orderBy("number")
    return (
        matches.withColumn(
            "repeat", lag("number").over(window).eqNullSafe(col("number"))
        )
        .filter(~col("repeat"))
        .withColumn("end", F.sum(col("gap") + length("match")).over(window))
        .withColumn("start", col("end") - length("match"))
    )
