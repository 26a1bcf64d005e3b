"""Find credentials in texts, with DataFrame functions only.

Three known forms are matched by pattern. Other random strings are found by two character Markov
models, one of random strings and one of ordinary identifiers: a long token is reported where the
first explains it much better than the second. Both models are counted from labelled tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.sources.tables import read_table

#: Kind, pattern, group that holds the value, and the value's least length, in the order of reports.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
#: What a text must hold to be worth the full search for a form.
HINTS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": r"AKIA[A-Z0-9]{12}", "hex": r"[0-9a-f]{32}"}
RANDOM = "random"
#: Tokens that the models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Identifiers and plain numbers.
IDENTIFIER = r"[A-Za-z0-9_]{8,}"
#: Mean log-likelihood ratio for each pair of characters from which a token counts as random.
LEAST_RATIO = 1.0
#: Documents that labelled tokens are taken from, at most about.
TRAINING_ROWS = 20_000
#: Characters that follow each other with the same chance before anything is counted.
ALPHABET = 66
KINDS = (*(form[0] for form in FORMS), RANDOM)
MATCHES = "struct<start:int,rank:int,end:int,match:string>"
SPANS = "struct<start:int,rank:int,end:int>"
#: Items of an array that are worked on at once, so that a long text's result is not copied for each of its matches.
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    """Where each block of an array begins, counted from 1."""
    return F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))


def _fold(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walk along ``items`` and gather values of type ``kind``.

    ``step`` takes the number ``at``, 0 at first, and an item; it gives the next number and an array to append.
    """
    def one(state: Column, item: Column) -> Column:
        at, new = step(state["at"], item)
        return F.struct(at.alias("at"), F.when(F.size(new) > 0, F.concat(state["out"], new)).otherwise(state["out"]).alias("out"))

    def start(at: Column, out: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(f"array<{out}>").alias("out"))

    def block(every: Column) -> Callable[[Column, Column], Column]:
        return lambda state, first: _with(
            F.aggregate(F.slice(every, first, F.lit(BLOCK)), start(state["at"], kind), one),
            lambda part: F.struct(part["at"].alias("at"), F.concat(state["out"], F.array(part["out"])).alias("out")))

    return _with(items, lambda every: F.flatten(F.aggregate(
        _blocks(every), start(F.lit(0), f"array<{kind}>"), block(every), lambda state: state["out"])))


def _spans(text: Column, pattern: str, rank: int, group: int, least: int) -> Column:
    """Leftmost matches that do not overlap, without those whose value is too short."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["match"].alias("match"))
        return end, F.when(F.length(part["value"]) >= least, F.array(found)).otherwise(
            F.array().cast(f"array<{MATCHES}>"))

    return _fold(parts, MATCHES, step)


def _hinted(text: Column, hint: str, spans: Column) -> Column:
    return F.when(text.rlike(hint), spans).otherwise(
        F.array().cast(f"array<{MATCHES}>"))


def known_forms(text: Column) -> Column:
    """Spans of all known forms, each form by itself."""
    return F.concat(*(_hinted(text, HINTS[kind], _spans(text, pattern, rank, group, least))
                      for rank, (kind, pattern, group, least) in enumerate(FORMS)))


def _plain(spans: Column) -> Column:
    """Spans in order, without the texts that they match."""
    return F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"))))


def _replaced(text: Column, spans: Column, mask: str) -> Column:
    """The text with ``mask`` for each of the sorted spans; spans that overlap share one."""
    def step(at: Column, span: Column) -> tuple[Column, Column]:
        gap = F.struct(at.alias("start"), F.lit(0).alias("rank"), span["start"].alias("end"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(gap)).otherwise(
            F.array().cast(f"array<{SPANS}>"))

    def block(gaps: Column) -> Column:
        """The gaps' texts, each before a mask. They are cut from the part of the text that holds them all."""
        first = F.element_at(gaps, 1)["start"]
        return _with(F.substring(text, first + 1, F.element_at(gaps, -1)["end"] - first), lambda part: F.concat(
            F.array_join(F.transform(gaps, lambda g: F.substring(
                part, g["start"] - first + 1, g["end"] - g["start"])), mask), F.lit(mask)))

    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    return _with(_fold(spans, SPANS, step), lambda gaps: F.concat(
        F.array_join(F.transform(_blocks(gaps), lambda k: _with(F.slice(gaps, k, F.lit(BLOCK)), block)), ""),
        F.substring(text, last + 1, F.length(text))))


def labelled_tokens(docs: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Tokens (token, random) of about ``most`` documents: values of known forms, and identifiers and numbers beside them."""
    share = int(1e9 * min(1.0, most / max(1, docs.count())))
    texts = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < share)
             .select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .withColumn("known", known_forms(F.col("text"))))
    value = F.regexp_extract("span.match", r"([A-Za-z0-9+/_-]{8,})=*$", 1)
    secret = texts.select(F.explode("known").alias("span")).select(
        value.alias("token"), F.lit(True).alias("random"))
    rest = F.when(F.size("known") > 0, _replaced(F.col("text"), _plain(F.col("known")), " ")).otherwise(F.col("text"))
    plain = texts.select(F.explode(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))).alias("token"),
                         F.lit(False).alias("random"))
    # A known secret may also stand somewhere without its form.
    plain = plain.join(secret.select("token").distinct(), "token", "left_anti")
    return secret.unionByName(plain).where(F.col("token") != "")


def train_ratio(tokens: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, random over ordinary.

    A pair's place is 128 times the first character's code plus the second's.
    """
    pairs = tokens.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("token") - 1, F.lit(1))),
        lambda k: F.substring("token", k, F.lit(2)))).alias("pair")).where(F.length("pair") == 2)
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.where(F.col("pair").rlike("^[ -~]{2}$"))
              .groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}
    firsts: dict[tuple[bool, str], int] = {}
    for (kind, pair), n in counts.items():
        firsts[kind, pair[0]] = firsts.get((kind, pair[0]), 0) + n

    def chance(kind: bool, a: str, b: str) -> float:
        return math.log((counts.get((kind, a + b), 0) + 1) / (firsts.get((kind, a), 0) + ALPHABET))

    return [chance(True, chr(a), chr(b)) - chance(False, chr(a), chr(b)) for a in range(128) for b in range(128)]


def random_tokens(text: Column, ratio: list[float]) -> Column:
    """Spans of long tokens that look random by the ratio of both models."""
    table = F.from_json(F.lit("[" + ",".join(f"{x:.4f}" for x in ratio) + "]"), "array<double>")

    def mean_ratio(token: Column) -> Column:
        codes = F.transform(F.split(token, ""), F.ascii)
        pairs = F.zip_with(F.slice(codes, 1, F.length(token) - 1), F.slice(codes, 2, F.length(token) - 1),
                           lambda a, b: F.element_at(table, a * 128 + b + 1))
        return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x) / (F.length(token) - 1)

    return F.filter(_hinted(text, TOKEN, _spans(text, TOKEN, len(FORMS), 0, 20)),
                    lambda s: mean_ratio(s["match"]) >= LEAST_RATIO)


def find_secrets(docs: DataFrame, ratio: list[float]) -> DataFrame:
    """Add ``base`` (spans of known forms) and ``found`` (these and random tokens beside them).

    Spans are structs of start, rank of the kind, and end, in code points, sorted. A null text counts
    as empty; all rows and columns stay, but columns that have these two names are replaced.
    """
    docs = docs.drop("base", "found")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        """``at`` is the end of the known forms so far; a random token only stays clear of them and of the next one."""
        known = span["rank"] < len(FORMS)
        free = (span["start"] >= at) & (span["end"] <= span["next"])
        own = F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"))
        return F.when(known, F.greatest(at, span["end"])).otherwise(at), F.when(known | free, F.array(own)).otherwise(
            F.array().cast(f"array<{SPANS}>"))

    def followed(spans: Column) -> Column:
        return F.transform(spans, lambda s, k: F.struct(
            s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
            F.coalesce(F.get(spans, k + 1)["start"], F.lit(2 ** 31 - 1)).alias("next")))

    based = docs.withColumn("base", _plain(known_forms(text)))
    new = random_tokens(text, ratio)
    return based.withColumn("found", _with(_plain(new), lambda more: F.when(F.size(more) == 0, F.col("base")).otherwise(
        _fold(_with(F.array_sort(F.concat("base", more)), followed), SPANS, step))))


def mask_secrets(docs: DataFrame, ratio: list[float], mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text``; texts without one, null ones included, stay as they are."""
    found = find_secrets(docs, ratio)
    return found.withColumn("text", F.when(F.size("found") > 0, _replaced(F.col("text"), F.col("found"), mask))
                            .otherwise(F.col("text"))).drop("base", "found")


def written(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of all documents: how many of each known form, a digest of them, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = find_secrets(docs.select("doc_id", "text"), train_ratio(labelled_tokens(docs)))

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")

    return found.select("doc_id", *(count(k).alias(f"n_{form[0]}") for k, form in enumerate(FORMS)),
                        F.sha2(written("base"), 256).alias("base_sha256"), written("found").alias("spans"))
