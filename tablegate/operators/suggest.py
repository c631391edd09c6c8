"""Predict which catalog column a misnamed column corresponds to, based on its values.

The model is a naive Bayes classifier over coarse value features. Training and scoring use aggregations and one
join, and all columns are weighted equally regardless of row count.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from tablegate.bundle import COLUMN_KEY, SYSTEM_ID, Bundle
from tablegate.catalog import Catalog
from tablegate.functions.names import matches_any
from tablegate.functions.sql import typed_literal, literal, is_in
from tablegate.functions.values import DATE_TEXT, as_type
from tablegate.operators.frames import aggregate, define, skew_join

# Additive smoothing: the relative frequency assumed for a feature never observed for a candidate.
SMOOTHING = 0.01
FEATURES_PER_VALUE = 4

_PATTERNS = (
    DATE_TEXT,
    r"\A\p{Lu}",
    r"\p{Lu}\p{Lu}",
    r"\p{Ll}",
    "[0-9]",
    "-",
    "@",
    r"\A[\[(]",
)


def candidate_columns_sql(catalog: Catalog) -> str:
    """Return a SQL expression for a table's candidate columns: those that hold data rather than keys."""
    return catalog.per_table(catalog.data_columns, "array<string>")


def extract_column_features(bundle: Bundle) -> DataFrame:
    """Compute the ``share`` of each column's values with each feature (``trait``), and whether it is ``labelled``.

    Covers candidate columns (labelled) and columns missing from the catalog, in tables with multiple candidates.
    """
    catalog = bundle.catalog
    eligible_tables = [
        table.table_name
        for table in catalog.tables
        if len(catalog.data_columns(table)) > 1
    ]
    is_unknown = f"""NOT array_contains({catalog.column_names()}, column_name) AND column_name != '{SYSTEM_ID}'
        AND NOT {matches_any("column_name", catalog.ignore)}"""
    values = define(
        bundle.values.where(is_in("table_name", eligible_tables)),
        labelled=f"array_contains({candidate_columns_sql(catalog)}, column_name)",
        number=as_type("text", "double"),
    ).where(f"labelled OR ({is_unknown})")
    pattern_mask = " + ".join(
        f"if(text RLIKE {literal(pattern)}, {2**bit}, 0)"
        for bit, pattern in enumerate(_PATTERNS)
    )
    features_expr = f"""if(number IS NULL,
        array(
            concat('kind ', coalesce(kind, '')),
            concat('looks ', {pattern_mask}),
            concat('length ', floor(2 * log2(1 + length(text)))),
            concat('words ', floor(2 * log2(1 + regexp_count(text, ' '))))),
        array(
            concat('number ', coalesce(kind, '')),
            concat('decimals ', least(length(text) - length(substring_index(text, '.', 1)), 20)),
            concat('order ', sign(number) * floor(log2(1 + least(abs(number), 1e18)))),
            concat('size ', sign(number) * floor(3 * log2(1 + least(abs(number), 1e18))))))"""
    group_keys = [*COLUMN_KEY, "labelled"]
    counts = aggregate(
        define(values, trait=f"explode({features_expr})"),
        [*group_keys, "trait"],
        n="count(*)",
    )
    total = f"sum(n) OVER (PARTITION BY {', '.join(COLUMN_KEY)})"
    return counts.selectExpr(
        *group_keys, "trait", f"{FEATURES_PER_VALUE} * n / {total} AS share"
    )


def train(features: DataFrame, catalog: Catalog) -> DataFrame:
    """Train the model on labelled columns and return ``table_name, trait, candidate, weight``.

    The mean feature distribution of each data type is added as an extra example for every candidate of that
    type, so candidates with few or no examples can still be distinguished by type.
    """
    by_type = defaultdict(list)
    for table in catalog.tables:
        for column in table.columns:
            if column.column_name in catalog.data_columns(table):
                by_type[column.data_type].append(
                    {"table_name": table.table_name, "candidate": column.column_name}
                )
    candidate_map = typed_literal(
        by_type, "map<string, array<struct<table_name: string, candidate: string>>>"
    )

    examples = define(
        features.where("labelled"),
        candidate="column_name",
        data_type=f"{catalog.column_facts('data_type')}.data_type",
    )
    priors = _mean_shares(examples, ["data_type"]).selectExpr(
        f"inline({candidate_map}[data_type])", "trait", "share"
    )
    shares = _mean_shares(
        examples.select(priors.columns).union(priors), ["table_name", "candidate"]
    )
    return shares.selectExpr(
        "table_name", "trait", "candidate", f"ln(1 + share / {SMOOTHING}) AS weight"
    )


def suggest(features: DataFrame, model: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each column's most likely candidate as ``suggestion``, with a ``confidence`` between 0 and 1."""
    group_keys = [*COLUMN_KEY, "labelled"]
    weighted = skew_join(features, model, ["table_name", "trait"], "left")
    scores = aggregate(
        weighted,
        [*group_keys, "candidate"],
        score="double(sum(CAST(share * weight AS decimal(18, 12))))",
    )
    scored = aggregate(
        scores,
        group_keys,
        scores="map_from_entries(collect_list(CASE WHEN candidate IS NOT NULL THEN struct(candidate, score) END))",
    )
    odds = f"transform({candidate_columns_sql(catalog)}, name -> struct(exp(coalesce(scores[name], 0)) AS odds, name))"
    return define(scored, options=odds).selectExpr(
        *group_keys,
        "array_max(options).name AS suggestion",
        "array_max(options.odds) / aggregate(options.odds, 0D, (total, odds) -> total + odds) AS confidence",
    )


def _mean_shares(examples: DataFrame, group_keys: list[str]) -> DataFrame:
    # Decimal sums are independent of row order, which keeps training deterministic.
    sums = aggregate(
        examples, [*group_keys, "trait"], total="sum(CAST(share AS decimal(18, 12)))"
    )
    group_total = f"double(sum(total) OVER (PARTITION BY {', '.join(group_keys)}))"
    return sums.selectExpr(
        *group_keys,
        "trait",
        f"{FEATURES_PER_VALUE} * double(total) / {group_total} AS share",
    )
