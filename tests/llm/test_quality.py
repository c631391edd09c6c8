"""Tests for document quality metrics and host-level filtering."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablegate.llm import quality
from tests.helpers import collect_multiset, create_df, collect_sorted
from tests.llm.corpus import documents, generate_text


def compute_expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<|",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x85",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(300)]
    texts += [
        None,
        "",
        "a",
        "a a",
        "a a a",
        "a a a a",
        " \n \n",
        "ab " * 100_000,
        generate_text(1, 100_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    evaluated_df = quality.evaluate_documents(documents(spark, rows))
    assert collect_multiset(
        evaluated_df, "doc_id", *quality.METRIC_COLUMNS, "base_failed"
    ) == Counter((i, *compute_expected_metrics(t)) for i, t in rows)
    assert evaluated_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_drops_good_pages_from_spam_hosts_but_not_from_small_hosts(spark):
    good_text = generate_text(1, 60)
    spam_text = "buy now"
    pages = [(good_text, f"site{i}.example") for i in range(30) for _ in range(10)]
    pages += [(spam_text, f"https://WWW.Spam.example:80/{i}") for i in range(38)] + [
        (good_text, "spam.example")
    ] * 2
    pages += [
        (spam_text, "small.example"),
        (spam_text, "small.example"),
        (good_text, "small.example"),
    ]
    pages += [(spam_text, None)] * 30 + [
        (good_text, None),
        (good_text, " "),
        (good_text.replace(" ", " ## "), "site1.example"),
    ]
    docs = documents(spark, [(doc_id, *page) for doc_id, page in enumerate(pages)])
    evaluated_df = quality.evaluate_documents(docs)
    assert collect_sorted(
        evaluated_df.where("host_rejected").select("host").distinct()
    ) == [("spam.example",)]
    assert collect_sorted(
        evaluated_df.where("NOT base_failed AND NOT kept"), "host", "failed_rules"
    ) == [
        ("site1.example", ("symbols",)),
        ("spam.example", ()),
        ("spam.example", ()),
    ]
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_multiset(filtered_df) == collect_multiset(
        docs.where(docs.text == good_text).where("NOT source <=> 'spam.example'")
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(2)
    failure_rates = {f"h{i}": rng.betavariate(2, 8) for i in range(1500)}
    outcomes = [
        (host, rng.random() < rate)
        for host, rate in failure_rates.items()
        for _ in range(rng.randint(1, 30))
    ]
    hosts = quality.evaluate_hosts(
        create_df(spark, "host string, failed boolean", outcomes)
    ).collect()
    posterior_means = [(row.n_failed + 2) / (row.n_docs + 10) for row in hosts]
    assert [row.host_rate for row in hosts] == pytest.approx(posterior_means, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_by_quality(documents(spark, [])).isEmpty()
