"""Keyed surrogates of the same type, script and format as the personal data they replace, in built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from hashlib import sha256
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.people import Gazetteer
from tablegate.operators.frames import aggregate, define, skew_join
from tablegate.runtime import materialize

ENTITY_KEY = ["scope", "kind", "value"]
# After this many collisions a format is taken to be crowded, and its remaining values are permuted.
MAX_RANDOM_ATTEMPTS = 6
# A permutation is made of cycles of about this many values, each of which one task sorts.
CYCLE_VALUES = 1000
LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
WORD_START = f"(?<!{LETTER_OR_DIGIT})"
WORD_END = f"(?!{LETTER_OR_DIGIT})"
CAPITALISED = r"\p{Lu}\p{Ll}\p{L}{0,40}+"
# The first and last character that stand in for a letter of each script. Any other letter becomes one from a to z.
ALPHABETS = {
    "Arabic": "اغ",
    "Cyrillic": "ая",
    "Devanagari": "कह",
    "Greek": "αρ",
    "Han": "一俿",
    "Hangul": "가곿",
    "Hebrew": "את",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Thai": "กฮ",
}
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = r"\p{XDigit}{1,4}"
KEY_PREFIX = "(?i:akia|gh[pousr]_|sk[-_](?:live_|test_)?|xox[abprs]-)"
SECRET_ASSIGNMENT_LOOKBEHIND = r"""(?<=[=:]["' ]{0,2})(?<=(?i:token|secret|password|passwd|[_ -]key|apikey)["']? ?[=:] ?["']?)"""
SECRET_SPECIAL_CHARS = "+/!@#$%^&*-"
KEY_HEADER = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
BASE64 = "A-Za-z0-9+/="
# Words for a street that follow its name, that precede it, and that are joined to it.
STREET_SUFFIXES = "Avenue|Ave|Boulevard|Blvd|Close|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Terrace|Way"
STREET_PREFIXES = "[Aa]venida|[Aa]venue|[Bb]oulevard|[Cc]alle|[Pp]laza|[Rr]ue"
STREET_COMPOUND_SUFFIXES = "allee|gasse|platz|strasse|straße|weg"
STREET_PARTICLE = "de|del|des|du|la"


@dataclass(frozen=True)
class IdentifierKind:
    """A type of identifier. ``value`` and ``surrogate`` are SQL, over ``body`` and over ``value`` and ``seed``."""

    name: str
    pattern: str
    """A Java regular expression. Its repeats are bounded or possessive, so that a scan takes linear time.

    Every match must have a letter or digit to replace, or no draw could ever differ from it.
    """
    value: str
    """What all the spellings of one identifier have in common."""
    surrogate: str
    prefix: str = ""
    """The pattern of a start that identifies nobody and stays, such as a country code. The rest is the ``body``."""


def _seeded_random_int(bound: str | int, *place: str) -> str:
    return f"int(pmod(xxhash64({', '.join(['seed', *place])}), {bound}))"


def _randomize_characters(text: str) -> str:
    """Each digit becomes a digit and each letter one of its script; hexadecimal text stays hexadecimal."""

    def one_of(first: str, last: str) -> str:
        alphabet = "".join(map(chr, range(ord(first), ord(last) + 1)))
        return (
            f"substring('{alphabet}', 1 + {_seeded_random_int(len(alphabet), 'i')}, 1)"
        )

    scripts = " ".join(
        rf"WHEN c RLIKE r'\p{{Is{name}}}' THEN {one_of(*ends)}"
        for name, ends in ALPHABETS.items()
    )
    hexadecimal = f"CASE WHEN c = ':' THEN c WHEN c <= '9' THEN {one_of(*'09')} ELSE {one_of(*'af')} END"
    general = (
        rf"CASE WHEN c RLIKE r'\p{{N}}' THEN {one_of(*'09')} WHEN c NOT RLIKE r'\p{{L}}' THEN c "
        f"{scripts} ELSE {one_of(*'az')} END"
    )
    each = f"regexp_extract_all({text}, '(?s).', 0)"
    return (
        f"concat_ws('', if({text} RLIKE '^[0-9a-f:]{{8,}}$', "
        f"transform({each}, (c, i) -> {hexadecimal}), transform({each}, (c, i) -> {general})))"
    )


def _bind_once(name: str, value: str, expression: str) -> str:
    return f"transform(array({value}), {name} -> {expression})[0]"


def _luhn_sum(digits: str) -> str:
    weighted = (
        f"transform(reverse(split({digits}, '')), (d, j) -> int(d) * (1 + j % 2))"
    )
    return f"aggregate({weighted}, 0, (total, x) -> total + x % 10 + int(x > 9))"


def _card_number_surrogate() -> str:
    """The first digit names the network and stays. The last is set so that the checksum is as right as it was."""
    stem = f"concat(left(value, 1), {_randomize_characters('substring(value, 3)')})"
    return _bind_once(
        "stem",
        stem,
        f"concat(stem, pmod({_luhn_sum('value')} - {_luhn_sum('concat(stem, 0)')}, 10))",
    )


def _bank_account_surrogate() -> str:
    """The country stays, and the check digits are computed anew."""
    numbers = "transform(split(concat(account, left(value, 2), '00'), ''), d -> int(conv(d, 36, 10)))"
    remainder = (
        f"aggregate({numbers}, 0, (rest, x) -> (rest * if(x > 9, 100, 10) + x) % 97)"
    )
    whole = f"concat(left(value, 2), lpad(98 - {remainder}, 2, '0'), account)"
    return _bind_once("account", _randomize_characters("substring(value, 5)"), whole)


def _ipv4_address_surrogate() -> str:
    """Each number keeps its count of digits and stays below 256."""
    number = f"array(0, 10, 100)[length(o) - 1] + {_seeded_random_int('array(10, 90, 156)[length(o) - 1]', 'i')}"
    return f"concat_ws('.', transform(split(value, '[.]'), (o, i) -> string({number})))"


def _email_address_surrogate() -> str:
    """Only the top-level domain stays."""
    return f"concat({_randomize_characters("regexp_replace(value, '[^.]*$', '')")}, substring_index(value, '.', -1))"


def _street_address_surrogate() -> str:
    """The word for the street and any particles stay."""
    generic = f"(?iu)(?:^(?:{STREET_SUFFIXES}|{STREET_PREFIXES}|{STREET_PARTICLE})|{STREET_COMPOUND_SUFFIXES})$"
    word = _bind_once(
        "kept",
        f"regexp_extract(real, r'{generic}', 0)",
        "left(new, length(real) - length(kept)) || kept",
    )
    return f"concat_ws(' ', zip_with(split(value, ' '), split({_randomize_characters('value')}, ' '), (real, new) -> {word}))"


def _street_pattern() -> str:
    number = r"\d{1,5}[A-Za-z]?"
    romance = f"(?:{STREET_PREFIXES})(?: (?:{STREET_PARTICLE})){{0,2}}(?: {CAPITALISED}){{1,3}}"
    joined = rf"\p{{Lu}}\p{{Ll}}{{5,40}}+(?<={STREET_COMPOUND_SUFFIXES})"
    return f"{number},? (?:(?:{CAPITALISED} ){{1,3}}(?:{STREET_SUFFIXES})|{romance})|(?:{romance},?|{joined}) {number}"


_NORMALIZED_BODY_SQL = "lower(regexp_replace(body, '[^0-9A-Za-z]', ''))"

# Where patterns overlap, the earlier kind wins. A secret is told by what precedes it, so it must come last.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}][\p{L}\p{N}-]{0,62}+\.){1,8}\p{L}{2,24}",
        "lower(body)",
        _email_address_surrogate(),
    ),
    IdentifierKind(
        "ipv4",
        rf"(?<!\d\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.\d)",
        "body",
        _ipv4_address_surrogate(),
    ),
    IdentifierKind(
        "ipv6",
        rf"(?:{HEXTET}:){{2}}(?:(?:{HEXTET}:){{5}}{HEXTET}|(?:{HEXTET}:){{0,4}}(?::{HEXTET}){{1,5}})",
        "lower(body)",
        _randomize_characters("value"),
    ),
    IdentifierKind(
        "card",
        r"\d{4}(?:\d{11,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _NORMALIZED_BODY_SQL,
        _card_number_surrogate(),
    ),
    IdentifierKind(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4} ?\d{4}(?: ?[A-Z\d]{4}){0,5} ?(?=[A-Z]{0,3}\d)[A-Z\d]{1,4}",
        _NORMALIZED_BODY_SQL,
        _bank_account_surrogate(),
    ),
    IdentifierKind(
        "ssn", r"\d{3}-\d\d-\d{4}", _NORMALIZED_BODY_SQL, _randomize_characters("value")
    ),
    IdentifierKind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ ()-]{0,2}\d){7,14}(?!\.\d)"
        r"|(?:0\d{1,4}[ /-]|\(0\d{1,4}\) ?)\d{3,4}[ -]?\d{3,4}|0\d(?:[ .]\d\d){4}",
        _NORMALIZED_BODY_SQL,
        _randomize_characters("value"),
        prefix=r"\+(?:\d{1,3}(?!\d)|\d)|\(?0",
    ),
    IdentifierKind(
        "street", _street_pattern(), "lower(body)", _street_address_surrogate()
    ),
    IdentifierKind(
        "private_key",
        rf"{KEY_HEADER}\s++[A-Za-z][{BASE64}]{{15,}}+(?:[{BASE64}\s]++(?=-----END|\z)|(?:\s++[{BASE64}]{{16,}}+)*+)",
        r"lower(regexp_replace(body, r'\s', ''))",
        _randomize_characters("value"),
        prefix=KEY_HEADER,
    ),
    IdentifierKind(
        "secret",
        rf"{KEY_PREFIX}(?=[\w-]{{0,40}}[A-Z\d])[\w-]{{16,}}+"
        rf"|{SECRET_ASSIGNMENT_LOOKBEHIND}(?=[_{SECRET_SPECIAL_CHARS}]*+[A-Za-z\d])\w[\w{SECRET_SPECIAL_CHARS}]{{7,}}+",
        "lower(body)",
        _randomize_characters("value"),
        prefix=rf"{KEY_PREFIX}(?=.{{16}})",
    ),
)


def case_by_kind(part: Callable[[IdentifierKind], str], otherwise: str) -> str:
    """The SQL that takes the given part of each row's ``kind``."""
    return f"CASE kind {' '.join(f"WHEN '{kind.name}' THEN {part(kind)}" for kind in IDENTIFIER_KINDS)} ELSE {otherwise} END"


def word_array_literal(words: Iterable[str]) -> Column:
    """Words without blanks as one constant of the plan."""
    return F.split(F.lit(" ".join(words)), " ")


def map_literal(values: Mapping[str, str | Column]) -> Column:
    """A small dictionary as a constant of the plan."""
    return F.create_map(
        *(F.lit(part) for key in sorted(values) for part in (key, values[key]))
    )


def assign_surrogates(
    entities: DataFrame, secret: str, gazetteer: Gazetteer
) -> DataFrame:
    """Add a ``surrogate`` to each distinct ``scope``, ``kind`` and ``value``; names also bring their ``pool``.

    Within a scope and kind, no surrogate equals another or its own value. Each attempt is drawn from a keyed hash
    of the value alone, so a value gets the same surrogate in every scope and run unless it collides. Where two
    values draw the same surrogate, the smaller keeps it and the other draws again, as does one that draws a real value.

    No surrogate leaves its format. Names are invented once a pool runs short. In a format too crowded to draw from,
    values go by a keyed permutation of its real values, which no draw can have taken.
    """
    key = sha256(secret.encode()).hexdigest()
    pools = map_literal(
        {name: word_array_literal(words) for name, words in gazetteer.pools().items()}
    )
    in_format = case_by_kind(
        lambda kind: kind.surrogate, _randomize_characters("value")
    )
    table = define(entities, surrogate="string(NULL)")
    for attempt in count():
        if attempt == MAX_RANDOM_ATTEMPTS:
            # Values are of one format if the same seed gives them the same surrogate.
            formats = F.when(F.isnull(pools[F.col("pool")]), F.expr(in_format))
            table = _assign_remaining_by_permutation(
                materialize(define(table, seed="''").withColumn("format", formats)), key
            )
        seed = f"sha2('{key}' || sha2(concat_ws(':', '{key}', kind, '{attempt}', value), 256), 256)"
        proposal = f"if(names IS NULL, {in_format}, {_name_surrogate(attempt)})"
        proposed = define(table, seed=seed).withColumn("names", pools[F.col("pool")])
        proposed = materialize(
            define(proposed, claim=f"coalesce(surrogate, {proposal})").drop(
                "seed", "names"
            )
        )
        # Real values and settled surrogates are claimed under the empty name, which beats every other.
        claims = proposed.selectExpr(
            "scope",
            "kind",
            "stack(2, value, '', claim, if(surrogate IS NULL, '+' || value, '')) AS (claim, claimant)",
        )
        winners = aggregate(claims, ["scope", "kind", "claim"], winner="min(claimant)")
        decided = skew_join(proposed, winners, ["scope", "kind", "claim"])
        won = "coalesce(surrogate, if(winner = '+' || value, claim, NULL)) AS surrogate"
        table = materialize(decided.selectExpr(*ENTITY_KEY, "pool", won))
        if table.where("surrogate IS NULL").isEmpty():
            break
    return table.drop("pool")


def _name_surrogate(attempt: int) -> str:
    """At first one of ``names``. Later, the beginnings of ever more of them before an ending, which shows gender."""
    *heads, last = (
        f"names[{_seeded_random_int('size(names)', str(part))}]"
        for part in range(1 + attempt // 3)
    )
    if not heads:
        return last
    beginnings = (
        _bind_once("name", head, "left(name, least(3, int(ceil(length(name) / 2))))")
        for head in heads
    )
    return " || ".join(
        [
            *beginnings,
            _bind_once("name", last, "right(name, int(ceil(length(name) / 2)))"),
        ]
    )


def _assign_remaining_by_permutation(table: DataFrame, key: str) -> DataFrame:
    """Give each value without a surrogate the next value of its ``format``, in a cycle ordered by a keyed hash."""
    group = ["scope", "kind", "format"]
    sizes = aggregate(
        table, group, n="count(*)", n_open="count_if(surrogate IS NULL)"
    ).where("n > 1 AND n_open > 0")
    crowded = define(
        skew_join(table, sizes, group), place=f"sha2('{key}' || value, 256)"
    )
    crowded = define(crowded, cycle=f"pmod(xxhash64(place), ceil(n / {CYCLE_VALUES}))")
    cycle = Window.partitionBy(*group, "cycle").orderBy("place")
    following = F.coalesce(F.lead("value").over(cycle), F.first("value").over(cycle))
    successors = crowded.withColumn("successor", following).where(
        "surrogate IS NULL AND successor <> value"
    )
    joined = skew_join(
        table, successors.select(*ENTITY_KEY, "successor"), ENTITY_KEY, "left"
    )
    return joined.selectExpr(
        *ENTITY_KEY, "pool", "coalesce(surrogate, successor) AS surrogate"
    )
