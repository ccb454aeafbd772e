"""Rules by hand, and character models against a plain version."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from runlens.llm import url_filter

SCHEMA = "page_id long, url string, score int, rule string"
RULES = [("block", "net/"), ("allow", "good.net/en/"), ("allow", "org/")]


def judged(spark, urls, rules=RULES):
    frame = spark.createDataFrame([(i, u, 1, "x") for i, u in enumerate(urls)], SCHEMA).repartition(3)
    return [r for _, r in sorted((r.page_id, r) for r in url_filter.judge_urls(frame, rules).collect())]


def test_rules_hosts_and_paths(spark):
    cases = {
        "http://A.Net/X?q=/en/": ("a.net", "/X", "net/", "block"),
        "https://www.good.net/en/1#a": ("www.good.net", "/en/1", "good.net/en/", "allow"),
        "https://verygood.net/en/1": ("verygood.net", "/en/1", "net/", "block"),
        "x://good.net": ("good.net", "", None, None),
        "x://h.org/\n/b://c": ("h.org", "/\n/b://c", "org/", "allow"),
        "no-scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    for (host, path, rule, verdict), row in zip(cases.values(), judged(spark, cases)):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert verdict is None or row.verdict == verdict


def plain_ratio(examples: dict[str, Counter], address: str) -> float:
    """The mean over places of the log ratio of the character's likelihoods after its context."""
    runs = {v: Counter() for v in examples}
    for verdict, addresses in examples.items():
        for text, n in addresses.items():
            text = url_filter.START + text
            for end in range(2, len(text) + 1):
                for length in range(1, min(url_filter.LONGEST, end) + 1):
                    runs[verdict][text[end - length : end]] += n
    seen = set(runs["allow"]) | set(runs["block"])
    alphabet = sum(len(r) == 1 for r in seen) + 1

    def chance(verdict, run):
        after = sum(n for r, n in runs[verdict].items() if len(r) == len(run) and r[:-1] == run[:-1])
        shorter = chance(verdict, run[1:]) if len(run) > 1 else 1 / alphabet
        return (runs[verdict][run] + url_filter.SMOOTHING * shorter) / (after + url_filter.SMOOTHING)

    text, ratios = url_filter.START + address, []
    for end in range(2, len(text) + 1):
        run = text[max(0, end - url_filter.LONGEST) : end]
        if run[-1] in seen:
            ratios.append(math.log(chance("allow", run) / chance("block", run)))
    return sum(ratios) / len(ratios)


def test_models_match_a_plain_version_and_tell_classes_apart(spark):
    rng = random.Random(9)
    urls = [f"http://{rng.choice(['news', 'blog'])}{rng.randrange(9)}.org/a" for _ in range(30)]
    urls += [f"http://{rng.choice(['spam', 'pills'])}{rng.randrange(9)}.net/b" for _ in range(30)]
    urls += ["http://news77.com/a", "http://pills77.com/b"]
    rows = judged(spark, urls)
    examples = {"allow": Counter(), "block": Counter()}
    for row in rows:
        if row.rule:
            examples[row.verdict][row.host + row.path] += 1
    for row in (rows[0], rows[40], rows[-2], rows[-1]):
        assert row.score == pytest.approx(plain_ratio(examples, row.host + row.path))
    assert [r.verdict for r in rows[-2:]] == ["allow", "block"]


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
