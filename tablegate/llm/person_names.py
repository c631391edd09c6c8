"""Detect person names from word shape and context, using only built-in Spark functions.

A match is high-confidence if it follows a title or starts with a listed given name. Two or three capitalised words
also match, unless one is a gazetteer stop word or appears in lowercase in the same text. All-caps and inverted names
("Smith, John") are prone to false positives, so they require a known given name. Caseless scripts have no word shape
to match on: Arabic names require a title or a given name, and Han names require a common surname.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm.people import HAN_HONORIFICS, Gazetteer, get_names_for_script
from tablegate.llm.surrogates import (
    CAPITALISED,
    ENTITY_KEY,
    WORD_END,
    WORD_START,
    map_literal,
    word_array_literal,
)
from tablegate.operators.frames import aggregate, define, skew_join

INITIAL = r"(?<!\.)\p{Lu}(?=\. \p{Lu})"
ARABIC_LETTER, HAN_LETTER = "[ء-ي]", "[一-鿿]"
ARABIC_WORD = f"{ARABIC_LETTER}{{2,20}}+"
# In a document that contains person names, any word matching this pattern is a candidate mention.
NAME_WORD = rf"\p{{Lu}}\p{{L}}{{1,41}}+|{INITIAL}|{ARABIC_WORD}"


def find_person_names(text: Column, gazetteer: Gazetteer) -> Column:
    """Return the names in a text, including candidates that :func:`extract_name_words` must confirm by given name."""
    high_confidence = F.regexp_extract_all(
        text, F.lit(_high_confidence_name_pattern(gazetteer)), 0
    )
    stop_words = word_array_literal(
        [
            *gazetteer.everyday_words.lower().split(),
            *map(str.lower, gazetteer.title_genders()),
        ]
    )
    given_names = word_array_literal(map(str.lower, gazetteer.name_genders()))

    def to_lowercase_words(candidate: Column) -> Column:
        return F.transform(_split_name(candidate), lambda word: F.lower(word))

    def is_plausible(candidate: Column) -> Column:
        def check_words(words: Column) -> Column:
            has_name_shape = F.size(words).between(2, 3) & (
                F.size(F.array_distinct(words)) == F.size(words)
            )
            starts_at_second_word = (
                (F.size(words) == 3)
                & F.array_contains(given_names, F.get(words, 1))
                & (candidate != F.upper(candidate))
            )
            return (
                has_name_shape
                & ~starts_at_second_word
                & ~F.arrays_overlap(words, stop_words)
            )

        return _bind_once(to_lowercase_words(candidate), check_words)

    def drop_common_word_matches(matches: Column) -> Column:
        lowercase_words = F.regexp_extract_all(
            text, F.lit(r" (\p{Ll}++)(?![.,;:!?]?\S)")
        )
        common_words = F.array_intersect(
            F.flatten(F.transform(matches, to_lowercase_words)), lowercase_words
        )
        filtered = _bind_once(
            common_words,
            lambda words: F.filter(
                matches, lambda name: ~F.arrays_overlap(to_lowercase_words(name), words)
            ),
        )
        return F.when(F.size(matches) > 0, filtered).otherwise(matches)

    candidates = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_name_shape_pattern(gazetteer)), 0)
    )
    return F.array_union(
        high_confidence,
        _bind_once(F.filter(candidates, is_plausible), drop_common_word_matches),
    )


def extract_name_words(
    people: DataFrame, gazetteer: Gazetteer, given_names: DataFrame | None
) -> DataFrame:
    """Return the distinct words of the ``person`` names in each ``scope``, with each word's surrogate ``pool``."""
    title_genders = map_literal(gazetteer.title_genders())
    name_genders = map_literal(
        {name.lower(): gender for name, gender in gazetteer.name_genders().items()}
    )
    person, word = F.col("person"), F.col("word")
    is_inverted = person.contains(", ")
    first_name = F.get(
        F.filter(
            "words",
            lambda token: (F.length(token) > 1) & F.isnull(title_genders[token]),
        ),
        0,
    )
    given = F.when(is_inverted, F.substring_index(person, " ", -1))
    given = given.when(
        person.rlike(f"^{HAN_LETTER}"), F.substr(person, F.lit(2))
    ).otherwise(first_name)
    people = people.withColumn("words", _split_name(person)).withColumn(
        "given", F.lower(given)
    )
    if given_names is None:
        people = define(people, known="string(NULL)")
    else:
        people = skew_join(people, _genders_by_name(given_names), ["given"], "left")
    people = people.withColumn(
        "known", F.coalesce("known", name_genders[F.col("given")])
    )
    people = people.where(
        F.isnotnull("known") | ~(is_inverted | person.rlike(r"^[\p{Lu} ]+$"))
    )

    gender_hints = F.transform(
        "words",
        lambda token: F.coalesce(title_genders[token], name_genders[F.lower(token)]),
    )
    gender = F.get(
        F.filter(
            F.array_append(gender_hints, F.col("known")), lambda hint: hint != "any"
        ),
        0,
    )
    surname = F.when(is_inverted, F.substring_index(person, ",", 1)).otherwise(
        F.substring_index(person, " ", -1)
    )
    words = people.select(
        "scope",
        gender.alias("gender"),
        surname.alias("surname"),
        F.explode("words").alias("word"),
    )
    role = F.when(
        F.array_contains(_split_name(F.col("surname")), word), "surname"
    ).otherwise("given")
    script = F.coalesce(
        *(F.when(word.rlike(rf"^\p{{Is{name}}}"), name) for name in gazetteer.scripts())
    )
    pool = F.when(
        F.length(word) > 1,
        F.concat_ws(" ", role, script, F.coalesce("gender", F.lit("any"))),
    )
    name_words = words.where(
        F.isnull(title_genders[word]) & ~word.isin(gazetteer.particles.split())
    )
    name_words = name_words.withColumns(
        {"kind": F.lit("name"), "value": F.lower(word), "pool": pool}
    )
    return aggregate(
        name_words, ENTITY_KEY, pool="min((gender IS NULL AS unknown, pool)).pool"
    )


def han_name_pattern(gazetteer: Gazetteer) -> str:
    """Build a regex for a Han surname plus a known given name, or plus 1-2 characters if standalone or before an honorific."""
    surname, given = (
        _alternation_pattern(get_names_for_script(name_lists, "Han"))
        for name_lists in (gazetteer.surnames, gazetteer.given_names)
    )
    before_honorific = (
        f"{HAN_LETTER}{{1,2}}?(?={_alternation_pattern(HAN_HONORIFICS.split())})"
    )
    standalone = f"(?<!{HAN_LETTER}){surname}{HAN_LETTER}{{1,2}}(?!{HAN_LETTER})"
    return f"(?={HAN_LETTER})(?:{standalone}|{surname}(?:{before_honorific}|{given}))"


def _high_confidence_name_pattern(gazetteer: Gazetteer) -> str:
    """Build a regex for high-confidence names, ending at the last name word or the next person's title or given name."""
    title = _alternation_pattern(gazetteer.title_genders())
    known_name = _alternation_pattern(gazetteer.name_genders())
    part = _name_part_pattern(gazetteer)
    given = f"(?:{known_name}(?:-{CAPITALISED})?|{CAPITALISED}-{known_name})"
    prefix = rf"(?:(?:{title}\.? ){{1,2}}(?:{given} ){{0,3}}|(?:{given} ){{1,3}})"
    rest = f"{part}(?: (?!{prefix}{part}){part}){{0,2}}|(?:{_alternation_pattern(gazetteer.particles.split())} )?{ARABIC_WORD}"
    multiword_name = f"{WORD_START}{prefix}(?:{rest}){WORD_END}"
    return rf"(?=[\p{{Lu}}{ARABIC_LETTER}{HAN_LETTER}])(?:{han_name_pattern(gazetteer)}|{multiword_name})"


def _name_shape_pattern(gazetteer: Gazetteer) -> str:
    """Build a regex for whole capitalised or all-caps phrases and inverted names, skipping leading sentence starters."""
    part = _name_part_pattern(gazetteer) + WORD_END
    all_caps = rf"\p{{Lu}}{{2,42}}+{WORD_END}"
    inverted = rf"(?<! in ){CAPITALISED}, {CAPITALISED}{WORD_END}(?! \p{{Lu}})"
    shapes = f"{part}(?: {part})++|{all_caps}(?: {all_caps})++|{inverted}"
    return rf"(?=\p{{Lu}}){WORD_START}(?!(?iu:{_alternation_pattern(gazetteer.openers.split())}){WORD_END})(?:{shapes})"


def _name_part_pattern(gazetteer: Gazetteer) -> str:
    particle = _alternation_pattern(gazetteer.particles.split())
    return rf"(?:\p{{Lu}}\. ){{0,2}}(?:{particle} ){{0,2}}(?:[OdD]['’])?{CAPITALISED}(?:-{CAPITALISED})?"


def _genders_by_name(given_names: DataFrame) -> DataFrame:
    """Deduplicate by name. The gender is "any" unless all rows for the name agree on "female" or "male"."""
    normalized = given_names.selectExpr(
        "lower(name) AS given",
        "if(gender IN ('female', 'male'), gender, 'any') AS gender",
    )
    return aggregate(
        normalized, ["given"], known="if(min(gender) = max(gender), min(gender), 'any')"
    )


def _split_name(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(f"{NAME_WORD}|{HAN_LETTER}++"), 0)


def _alternation_pattern(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True))) or '(?!)'})"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
