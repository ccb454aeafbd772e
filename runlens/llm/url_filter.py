"""Judge page addresses by rules, and by character models of accepted and rejected addresses.

Addresses that a rule decides are the examples. Each class has a Markov model of characters whose
order varies with the evidence: a character is predicted from the longest context that was ever
followed by it, and shorter contexts smooth the prediction. Longer contexts that were never followed
by it make it less likely, the more so the more often they were seen. An address's score is the mean log
ratio of its characters' likelihoods under the two models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.text import settled

#: Characters of the longest run that is counted: up to three of context, and the predicted one.
LONGEST = 4
#: Weight of the shorter context's prediction, in characters seen.
SMOOTHING = 2.0
#: Stands before an address, as the context of its first character.
START = "\x02"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add an address's ``host``, A-Z lower-cased, and ``path``; both empty without a ``://``."""
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.substring(F.col("url"), at + 3, F.char_length("url"))).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    return pages.withColumns(
        {"host": F.translate(host, _UPPER, _UPPER.lower()), "path": F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)}
    )


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The (rule, verdict) that decides a row of (host, path), or NULL.

    A rule is a host and the beginning of a path, such as ``example.net/en/``. It holds for the host
    and all its subdomains. The longest matching rule decides.
    """
    decision = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        decision = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(decision)
    return decision


def _runs(addresses: DataFrame, *columns: str) -> DataFrame:
    """Every run of up to LONGEST characters that ends at each place of an address."""
    text = F.concat(F.lit(START), F.col("address"))
    return (
        addresses.select(*columns, text.alias("text"), F.explode(F.sequence(F.lit(2), F.char_length(text))).alias("place"))
        .select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.col("place")))).alias("length"))
        .select(*columns, "place", "length", F.substring(F.col("text"), F.col("place") - F.col("length") + 1, F.col("length")).alias("run"))
    )


def character_models(examples: DataFrame) -> DataFrame:
    """Both models in one table: ``run, ratio, back_off``, from ``examples`` (address, verdict, n).

    ``ratio`` is the log of how much likelier the run's last character is, after the characters
    before it, among allowed addresses than among blocked ones. ``back_off`` is what to add for a
    character that was never seen after the run: the log ratio of the shorter context's weights.
    """
    weight = {v: F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")}
    seen = settled(_runs(examples, "verdict", "n").groupBy("run", "length").agg(*weight.values()))
    before = F.expr("substring(run, 1, length - 1)")
    contexts = seen.groupBy(before.alias("context")).agg(F.sum("allow").alias("allow_after"), F.sum("block").alias("block_after"))
    alphabet = seen.where("length = 1").agg(F.count(F.lit(1)).cast("double") + 1).scalar()
    known = seen.withColumn("context", before).join(contexts, "context")
    models = known.where("length = 1").select("run", *[_smoothed(v, 1 / alphabet) for v in weight])
    table = models
    for length in range(2, LONGEST + 1):
        shorter = models.select(F.col("run").alias("shorter"), *[F.col(f"p_{v}").alias(f"q_{v}") for v in weight])
        longer = known.where(F.col("length") == length).withColumn("shorter", F.expr("substring(run, 2)"))
        models = longer.join(shorter, "shorter").select("run", *[_smoothed(v, F.col(f"q_{v}")) for v in weight])
        table = table.union(models)
    back_off = F.log((F.col("block_after") + SMOOTHING) / (F.col("allow_after") + SMOOTHING)).alias("back_off")
    ratios = table.select("run", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))
    return ratios.join(contexts.select(F.col("context").alias("run"), back_off), "run", "full")


def _smoothed(verdict: str, shorter: Column) -> Column:
    return ((F.col(verdict) + SMOOTHING * shorter) / (F.col(f"{verdict}_after") + SMOOTHING)).alias(f"p_{verdict}")


def _longest_runs(addresses: DataFrame) -> DataFrame:
    """The longest run that ends at each place of an address: ``address, run``."""
    text, place = F.concat(F.lit(START), F.col("address")), F.col("place")
    start = F.greatest(place - LONGEST + 1, F.lit(1))
    return addresses.select("address", text.alias("text"), F.explode(F.sequence(F.lit(2), F.char_length(text))).alias("place")).select(
        "address", F.substring(F.col("text"), start, place - start + 1).alias("run")
    )


def address_scores(addresses: DataFrame, models: DataFrame) -> DataFrame:
    """The mean log ratio per character of distinct ``addresses`` (address): ``address, score``.

    Each distinct run is looked up once, with all its endings and their contexts, so an address sends
    one row per character to the join. Characters that no example holds are left out of the mean.
    """
    runs = _longest_runs(addresses)
    size, length, is_context = F.char_length("longest"), F.col("length"), F.col("is_context")
    parts = (
        runs.select(F.col("run").alias("longest"))
        .distinct()
        .select("longest", F.explode(F.sequence(F.lit(1), size)).alias("length"))
        .select("longest", "length", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_context"))
        .where("length > 1 OR NOT is_context")
        .select("longest", "length", "is_context", F.substring(F.col("longest"), size - length + 1, length - is_context.cast("int")).alias("run"))
    )
    seen_length = F.when(~is_context & F.col("ratio").isNotNull(), length)
    found = parts.join(models, "run").groupBy(F.col("longest").alias("run")).agg(
        F.max_by("ratio", seen_length).alias("ratio"),
        F.max(seen_length).alias("seen"),
        *[F.max(F.when(is_context & (length == n), F.col("back_off"))).alias(f"back_off_{n}") for n in range(2, LONGEST + 1)],
    )
    value = F.col("ratio")
    for n in range(2, LONGEST + 1):
        value += F.when(F.col("seen") < n, F.coalesce(f"back_off_{n}", F.lit(0.0))).otherwise(0.0)
    ratios = settled(found.where("seen IS NOT NULL").select("run", value.alias("ratio")))
    return runs.join(ratios, "run").groupBy("address").agg(F.avg("ratio").alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url).

    ``rules`` are (verdict, rule) pairs with verdicts ``allow`` and ``block``. Returns ``page_id, host,
    path, rule, verdict, score``. Where no rule fits, ``rule`` is NULL and the models decide: an
    address is blocked if its score is below the level at which as many standard deviations
    separate it from the mean of allowed examples as from that of blocked ones. Without examples of
    both kinds, and for addresses that hold no character seen in them, such as NULL, it is allowed.
    Every row counts as an example once; other columns are ignored; an empty table gives an empty
    result.
    """
    decided = with_host_and_path(pages.select("page_id", "url")).withColumn("decision", matching_rule(rules))
    decided = decided.select("page_id", "host", "path", "decision.*", F.concat("host", "path").alias("address"))
    addresses = settled(decided.groupBy("address", "verdict").agg(F.count(F.lit(1)).alias("n")))
    models = character_models(addresses.where("verdict IS NOT NULL"))
    scored = settled(addresses.join(address_scores(addresses.select("address"), models), "address"))
    mean, spread = {}, {}
    for verdict in ("allow", "block"):
        score = F.when(F.col("verdict") == verdict, F.col("score"))
        n = F.sum(F.when(score.isNotNull(), F.col("n")))
        mean[verdict] = F.sum(score * F.col("n")) / n
        spread[verdict] = F.sqrt(F.greatest(F.sum(score * score * F.col("n")) / n - mean[verdict] ** 2, F.lit(1e-12)))
    level = scored.agg(
        (mean["allow"] * spread["block"] + mean["block"] * spread["allow"]) / (spread["allow"] + spread["block"])
    ).scalar()
    judged = scored.select("address", "score", (F.col("score") < level).alias("is_rejected"))
    by_model = F.when(F.col("is_rejected"), "block").otherwise("allow")
    return decided.join(judged, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score"
    )
