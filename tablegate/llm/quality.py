"""Document-level and host-level quality filters, using only built-in Spark functions.

If most of a host's pages fail, all of its pages are rejected, including those that pass. Each host's failure rate is
first shrunk towards the mean across hosts using a beta prior fitted to the corpus, so that a small host is not rejected
because of a few bad pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm.documents import to_keyed_rows, row_key
from tablegate.operators.frames import aggregate, define, skew_join, no_broadcast
from tablegate.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. The first two define the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of words covered by trigrams that occur more than once in the text."""
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5
    prior_weight: tuple[float, float] = (2.0, 1000.0)
    """Bounds on the prior's weight, in documents. The minimum applies when hosts vary widely, the maximum when they are alike."""

    def base_failures(self) -> dict[str, str]:
        """Return the SQL failure condition for each base rule."""
        return {
            "too_short": f"n_words < {self.min_words}",
            "repeated_words": f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
        }

    def failures(self) -> dict[str, str]:
        """Return the SQL failure condition for each rule."""
        min_length, max_length = self.mean_word_length
        return self.base_failures() | {
            "symbols": f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words",
            "repeated_lines": f"100 * n_dup_lines > {self.max_dup_line_percent} * n_lines",
            "word_length": f"word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words",
        }


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return each row's quality metrics, failed rules, smoothed host failure rate and ``kept`` flag.

    A document is kept if it passes every rule and its host is not rejected. ``source_col`` is the column containing a
    host name or URL. Rows where it is null or blank have no host, so only the document rules apply. A null text has
    no words and fails. Duplicate rows are preserved, and each counts towards its host's rate.
    """
    results = _apply_quality_rules(docs, rules, source_col)
    return results.select(
        "row_key.doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "failed_rules",
        "host",
        "host_rate",
        "host_rejected",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` keeps, with all their original columns."""
    rejected_keys = materialize(
        _apply_quality_rules(docs, rules, source_col)
        .where("NOT kept")
        .select("row_key")
        .distinct()
    )
    return (
        to_keyed_rows(docs, row_key(source_col))
        .join(no_broadcast(rejected_keys), "row_key", "left_anti")
        .select("row.*")
    )


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into counts, a posterior mean failure rate and a rejection flag."""
    host_counts = aggregate(
        doc_results.where("host IS NOT NULL"),
        ["host"],
        n_docs="count(*)",
        n_failed="count_if(failed)",
    )
    mean, weight = _fit_beta_prior(host_counts, *rules.prior_weight)
    smoothed = host_counts.withColumn(
        "host_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    )
    return smoothed.withColumn(
        "host_rejected", F.col("host_rate") > rules.max_host_failure_rate
    )


def _fit_beta_prior(
    host_counts: DataFrame, min_weight: float, max_weight: float
) -> tuple[float, float]:
    """Estimate the prior's mean and weight (alpha + beta) by the method of moments.

    Hosts are weighted equally so that the largest does not dominate the prior. The variance of the observed rates
    is ``mean * (1 - mean) * (noise + (1 - noise) / (weight + 1))``, where noise is the mean of 1 / n_docs.
    """
    rate = "n_failed / n_docs"
    mean, variance, noise = host_counts.selectExpr(
        f"avg({rate})", f"var_pop({rate})", "avg(1 / n_docs)"
    ).first()
    if not variance or noise == 1:
        return mean or 0.0, max_weight
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, (
        min(max_weight, max(min_weight, 1 / correlation - 1))
        if correlation > 0
        else max_weight
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, source_col: str
) -> DataFrame:
    keyed_docs = docs.select(
        row_key(source_col),
        _normalize_host(F.col(source_col)).alias("host"),
        F.expr("coalesce(text, '') AS text"),
    )
    failed_rules_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in rules.failures().items()
    )
    doc_results = define(
        materialize(_compute_metrics(keyed_docs)),
        base_failed=" OR ".join(rules.base_failures().values()),
        failed=" OR ".join(rules.failures().values()),
        failed_rules=f"array_compact(array({failed_rules_sql}))",
    )
    joined = skew_join(
        doc_results, materialize(evaluate_hosts(doc_results, rules)), ["host"], "left"
    )
    return define(
        joined.fillna({"host_rejected": False}), kept="NOT (failed OR host_rejected)"
    )


def _normalize_host(source: Column) -> Column:
    """Lowercase a host name or URL and strip its scheme, user info, ``www.``, port and path."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.nullif(F.regexp_extract(F.lower(source), pattern, 1), F.lit(""))


def _compute_metrics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its quality metrics. Sorting its trigrams finds duplicates in O(n log n) without a shuffle."""
    tokenized = define(
        docs,
        words=f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
        n_symbols=f"regexp_count(text, r'[{SYMBOLS}]')",
    )
    shifted = ", ".join(
        f"slice(words, {start}, greatest(size(words) - 2, 0))" for start in (1, 2, 3)
    )
    trigram_type = "struct<a: string, b: string, c: string, place: int>"
    trigrams = f"arrays_zip({shifted}, sequence(1, greatest(size(words) - 2, 1)))"
    with_trigrams = define(
        tokenized, windows=f"sort_array(cast({trigrams} AS array<{trigram_type}>))"
    )
    is_duplicate = " OR ".join(
        " AND ".join(
            f"w.{field} = get(windows, i + {offset}).{field}" for field in "cba"
        )
        for offset in (-1, 1)
    )
    duplicate_positions = f"transform(filter(windows, (w, i) -> {is_duplicate}), w -> array(w.place, w.place + 1, w.place + 2))"
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "n_symbols",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct(flatten({duplicate_positions})))",
    }
    return with_trigrams.selectExpr(
        "row_key",
        "host",
        *(f"bigint({sql}) AS {name}" for name, sql in metrics.items()),
    )
