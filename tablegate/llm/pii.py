"""Replace PII with realistic surrogates, using only built-in Spark functions.

Each identifier (see :data:`~tablegate.llm.surrogates.IDENTIFIER_KINDS`) maps to one surrogate across the corpus,
regardless of formatting. Each word and initial of a person's name (see :mod:`~tablegate.llm.person_names`) maps to one
surrogate of the same gender and script within a document, including later standalone mentions.

Each text is scanned once, then materialized and partitioned by whether it has candidate mentions. Only texts with
candidates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm.documents import to_keyed_rows, row_key, unpack_with_text
from tablegate.llm.people import Gazetteer
from tablegate.llm.person_names import (
    NAME_WORD,
    find_person_names,
    han_name_pattern,
    extract_name_words,
)
from tablegate.llm.surrogates import (
    ENTITY_KEY,
    IDENTIFIER_KINDS,
    LETTER_OR_DIGIT,
    WORD_END,
    WORD_START,
    assign_surrogates,
    case_by_kind,
)
from tablegate.operators.frames import aggregate, define, skew_join, no_broadcast
from tablegate.runtime import materialize, materialize_result


def _whole_word_pattern(*patterns: str) -> str:
    return f"{WORD_START}(?:{'|'.join(patterns)}){WORD_END}"


IDENTIFIER_PATTERN = _whole_word_pattern(*(kind.pattern for kind in IDENTIFIER_KINDS))


def build_surrogate_report(
    docs: DataFrame,
    secret: str,
    gazetteer: Gazetteer = Gazetteer(),
    given_names: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, replacement count ``n_replaced`` and replaced ``kinds``.

    ``given_names`` is a lookup table of any size with ``name`` and ``gender`` ("female", "male" or any other value).
    It is joined to the candidate names to confirm ambiguous matches and determine their gender.

    Output is deterministic for a given input and ``secret``. An empty secret raises ``ValueError``. Texts are scanned
    in full, regardless of length. Only mentions are modified, so null and empty texts pass through unchanged.
    Duplicate rows are preserved and get the same surrogates. Other columns may have any name, and empty input returns
    no rows. A hash of the secret appears in the query plan, so protect Spark's event logs like the secret itself.
    """
    return _with_replacements(docs, secret, gazetteer, given_names).selectExpr(
        "bigint(row.doc_id) AS doc_id", "text", "n_replaced", "kinds"
    )


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    gazetteer: Gazetteer = Gazetteer(),
    given_names: DataFrame | None = None,
) -> DataFrame:
    """Return all rows and columns, with ``text`` pseudonymized as in :func:`build_surrogate_report`."""
    return unpack_with_text(
        _with_replacements(docs, secret, gazetteer, given_names), F.col("text")
    )


def _with_replacements(
    docs: DataFrame, secret: str, gazetteer: Gazetteer, given_names: DataFrame | None
) -> DataFrame:
    if not secret:
        raise ValueError(
            "Surrogates need a secret. Without one, anybody could test a guess at what they stand for."
        )
    mention_pattern = f"{_whole_word_pattern(*(kind.pattern for kind in IDENTIFIER_KINDS), NAME_WORD)}|{han_name_pattern(gazetteer)}"
    scanned = materialize(
        _detect_mentions(
            docs, find_person_names(F.col("row.text"), gazetteer), mention_pattern
        ),
        ["has_mentions"],
    )

    def replace_mentions() -> DataFrame:
        matched_docs = scanned.where("has_mentions")
        replacements = _build_replacements(
            matched_docs.drop("row").dropDuplicates(["row_key"]),
            secret,
            gazetteer,
            given_names,
        )
        joined = skew_join(matched_docs, no_broadcast(replacements), ["row_key"])
        return joined.select(
            "row",
            _apply_replacements(mention_pattern).alias("text"),
            "n_replaced",
            "kinds",
        )

    unmatched_docs = scanned.where("NOT has_mentions").selectExpr(
        "row", "row.text", "0", "array()"
    )
    return materialize_result(docs.sparkSession, replace_mentions).union(unmatched_docs)


def _apply_replacements(mention_pattern: str) -> Column:
    """Split the text on its mentions and interleave the segments with the replacements."""
    segments = F.when(
        F.col("names_people"), F.split("row.text", mention_pattern)
    ).otherwise(F.split("row.text", IDENTIFIER_PATTERN))
    return F.concat_ws(
        "",
        F.zip_with(
            segments,
            "replacements",
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
    )


def _build_replacements(
    matched_docs: DataFrame,
    secret: str,
    gazetteer: Gazetteer,
    given_names: DataFrame | None,
) -> DataFrame:
    """Return the replacement strings for each document with PII, in mention order."""
    mentions = materialize(_classify_mentions(matched_docs))
    identifiers = define(
        mentions.where("kind <> 'name'").select(*ENTITY_KEY).distinct(),
        pool="string(NULL)",
    )
    people = matched_docs.selectExpr(
        "xxhash64(row_key) AS scope", "explode(people) AS person"
    )
    entities = identifiers.unionByName(
        extract_name_words(people, gazetteer, given_names)
    )
    surrogates = assign_surrogates(entities, secret, gazetteer)
    formatted = define(
        skew_join(mentions, surrogates, ENTITY_KEY, "left"),
        replacement=_apply_mention_format(),
    )
    return aggregate(
        formatted,
        ["row_key", "names_people"],
        replacements="sort_array(collect_list((place, replacement))).replacement",
        n_replaced="count(surrogate)",
        kinds="sort_array(collect_set(kind) FILTER (WHERE surrogate IS NOT NULL))",
    )


def _detect_mentions(
    docs: DataFrame, people: Column, mention_pattern: str
) -> DataFrame:
    """Annotate each row with its detected ``people``, candidate ``mentions`` and a ``has_mentions`` flag."""

    def extract_matches(pattern: str) -> Column:
        return F.regexp_extract_all("row.text", F.lit(pattern), 0)

    # Wrap each regex search in a generator so Spark evaluates it once instead of at every reference.
    with_people = to_keyed_rows(docs, row_key()).withColumn(
        "people", F.explode(F.array(people))
    )
    mentions = F.when(F.size("people") > 0, extract_matches(mention_pattern)).otherwise(
        extract_matches(IDENTIFIER_PATTERN)
    )
    with_mentions = with_people.withColumn("mentions", F.explode(F.array(mentions)))
    return define(with_mentions, has_mentions="coalesce(size(mentions) > 0, false)")


def _classify_mentions(matched_docs: DataFrame) -> DataFrame:
    """Return one row per mention, with the key of the entity it refers to."""
    kind_cases = [
        F.when(F.col("mention").rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in IDENTIFIER_KINDS
    ]
    is_name = F.col("names_people") & F.col("mention").rlike(r"^[\p{Lu}\p{Lo}]\p{L}*$")
    explode_sql = "posexplode(mentions) AS (place, mention)"
    mentions = matched_docs.selectExpr(
        "row_key", "size(people) > 0 AS names_people", explode_sql
    )
    mentions = mentions.withColumn(
        "kind",
        F.coalesce(
            *kind_cases, F.when(is_name, "name"), F.lit(IDENTIFIER_KINDS[-1].name)
        ),
    )
    mentions = define(
        mentions,
        prefix=case_by_kind(
            lambda kind: f"regexp_extract(mention, r'^(?:{kind.prefix})', 0)", "''"
        ),
    )
    mentions = define(mentions, body="substring(mention, length(prefix) + 1)")
    scope = "if(kind = 'name', xxhash64(row_key), 0)"
    return define(
        mentions,
        value=case_by_kind(lambda kind: kind.value, "lower(body)"),
        scope=scope,
    )


def _apply_mention_format() -> str:
    """Build SQL that replaces a mention's letters and digits with the surrogate's, preserving punctuation and case."""
    old_chars, new_chars = (
        f"regexp_extract_all({column}, r'{LETTER_OR_DIGIT}', 0)"
        for column in ("body", "surrogate")
    )
    cased_chars = f"zip_with({old_chars}, {new_chars}, (old, new) -> if(old <> lower(old), upper(new), new))"
    separators = f"split(body, r'{LETTER_OR_DIGIT}')"
    identifier = f"concat_ws('', prefix, zip_with({separators}, {cased_chars}, (gap, new) -> concat_ws('', gap, new)))"
    name = "if(mention = upper(mention), upper(surrogate), initcap(surrogate))"
    return f"CASE WHEN surrogate IS NULL THEN mention WHEN kind = 'name' THEN {name} ELSE {identifier} END"
