"""Finding passwords, keys and tokens in texts: by pattern, and by how random a string looks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that keys and identifiers are made of.
SYMBOLS = r"[A-Za-z0-9+/_.=-]"
#: Kinds of finding, in the order that spans of one start are listed in.
KINDS = ("assign", "access", "hex", "random")
#: Patterns of the first three kinds: a value set to a telling name, an access key, a long hexadecimal string.
ASSIGN = rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({SYMBOLS}+)"""
#: What any such setting holds: the end of a name, and a sign.
ASSIGN_END = r"""[dtnyDTNY]["']?\x20*[:=]"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Shortest value that counts as set to a name, and shortest string judged by its characters alone.
SHORTEST_VALUE, SHORTEST_RANDOM = 6, 16
RANDOM = rf"{SYMBOLS}{{{SHORTEST_RANDOM},}}"

#: A word inside a string, and the part of its characters outside words up to which a string is an ordinary name.
WORD, LOOSE_PART = "[A-Z]?[a-z]{3,}|[A-Z]{4,}", 0.25

#: Log-likelihood ratio from which on a string counts as random: odds of about 3,000 to 1.
SURE = 8.0
STRINGS = "array<struct<start:bigint,rank:int,end:bigint,value:string>>"

#: Followers that each character is taken to have had already, spread like those of all characters.
PRIOR = 10
#: Elements that running sums are worked out in at a time.
CHUNK = 1000


def _running_sums(sizes: Column) -> Column:
    """Sum of the elements before each one. In two steps, as appending to an array copies it."""
    def sums(part: Column, offset: Column) -> Column:
        begin = F.struct(offset.cast("long").alias("at"), F.array().cast("array<long>").alias("out"))
        return F.aggregate(part, begin, lambda held, size: F.struct(
            (held["at"] + size).alias("at"), F.concat(held["out"], F.array(held["at"])).alias("out")), lambda held: held["out"])

    chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(CHUNK)), lambda at: F.slice(sizes, at, CHUNK))
    totals = F.transform(chunks, lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda total, size: total + size))
    return F.flatten(F.zip_with(chunks, sums(totals, F.lit(0)), sums))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost matches that don't overlap: array of (``start``, ``end``, ``value``), in characters.

    ``value`` is what the group holds. A text without a match gives an empty array.
    """
    def placed(cut: Column) -> Column:
        gaps, matches = cut["gaps"], cut["matches"]
        steps = F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
        starts = F.zip_with(_running_sums(steps), gaps, lambda before, gap: before + F.length(gap))
        return F.filter(F.zip_with(F.arrays_zip(matches.alias("match"), cut["values"].alias("value")), starts, lambda each, start: F.struct(
            start.alias("start"), (start + F.length(each["match"])).alias("end"), each["value"].alias("value"))), lambda each: each["end"].isNotNull())

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else F.lit(None).cast("array<string>")
    cut = F.struct(F.split(text, pattern).alias("gaps"), matches.alias("matches"), values.alias("values"))  # a gap before each match, and one after the last
    if not value_group:
        found = _once(cut, lambda held: placed(held.withField("values", held["matches"])))
    else:
        found = _once(cut, placed)
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def list_strings(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Adds ``strings`` to every document: what patterns find, and what else is long enough to be a key.

    Each has its ``start``, ``rank`` (the place of its kind in ``KINDS``), ``end`` and ``value``. Those of
    the last kind hold a letter and nothing that a pattern finds; whether they are secrets is left
    to the model.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    values = F.filter(spans(text, ASSIGN, 2), lambda each: F.length(each["value"]) >= SHORTEST_VALUE)
    others = F.filter(spans(text, RANDOM), lambda each: each["value"].rlike("[A-Za-z]") & ~each["value"].rlike(f"{ACCESS}|{HEX}|{ASSIGN}"))

    def ranked(found: Column, rank: int) -> Column:
        return F.transform(found, lambda each: F.struct(each["start"].alias("start"), F.lit(rank).alias("rank"), each["end"].alias("end"), each["value"].alias("value")))

    assign = F.when(F.regexp_like(text, F.lit(ASSIGN_END)), ranked(values, 0)).otherwise(F.array().cast(STRINGS))
    return docs.withColumn("strings", F.array_sort(F.concat(assign, ranked(spans(text, ACCESS), 1), ranked(spans(text, HEX), 2), ranked(others, 3))))


def labelled_strings(listed: DataFrame) -> DataFrame:
    """Samples to learn from (``string``, ``secret``), drawn from all ``strings`` of a table.

    Secrets are the values that patterns find. Ordinary are other long strings made up
    mostly of words: names, hosts, paths. For each of these, a digest of it in base 64, of
    the same length, counts as one more secret, so that keys of any alphabet are known.
    The rest has no label and is left out, as it may hold keys that no pattern finds.
    A string counts once, so that one that is copied everywhere doesn't make up the sample.
    """
    strings = listed.select(F.explode("strings").alias("each")).select("each.rank", F.col("each.value").alias("string")).distinct()
    ordinary = F.length(F.regexp_replace("string", WORD, "")) <= LOOSE_PART * F.length("string")
    digest = F.substr(F.base64(F.unhex(F.sha2("string", 512))), F.lit(1), F.length("string"))

    def sample(string: Column, secret: bool) -> Column:
        return F.struct(string.alias("string"), F.lit(secret).alias("secret"))

    samples = F.when(F.col("rank") < KINDS.index("random"), F.array(sample(F.col("string"), True))).when(
        ordinary, F.array(sample(F.col("string"), False), sample(digest, True)))
    return strings.select(F.explode(samples).alias("sample")).select("sample.*")


def train_string_model(samples: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of each pair of successive characters, secret against ordinary strings.

    Two Markov models of first order, counted over all samples. What follows a character that
    is rare in one of them is told by how often each character follows any.
    Only the counts by pair, at most a few thousand, come to the driver.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda at: F.substr("string", at, F.lit(2)))
    counted = (samples.filter(F.length("string") > 1).filter(F.col("string").rlike(f"^{SYMBOLS}+$")).select("secret", F.explode(pairs).alias("pair"))
               .groupBy("pair").agg(F.count_if("secret").alias("secret"), F.count_if(~F.col("secret")).alias("ordinary")).collect())
    symbols = sorted({symbol for row in counted for symbol in row["pair"]})
    logs = []
    for kind in ("secret", "ordinary"):
        follows = np.zeros((len(symbols), len(symbols)))
        for row in counted:
            follows[symbols.index(row["pair"][0]), symbols.index(row["pair"][1])] = row[kind]
        overall = (follows.sum(0) + 1) / (follows.sum() + len(symbols))
        logs.append(np.log((follows + PRIOR * overall) / (follows.sum(1, keepdims=True) + PRIOR)))
    ratios = (logs[0] - logs[1]).tolist() if symbols else []
    return {a + b: ratio for a, row in zip(symbols, ratios) for b, ratio in zip(symbols, row)}


def randomness(string: Column, model: dict[str, float]) -> Column:
    """Log-likelihood ratio of a string: above 0, it reads more like a secret than like an ordinary one."""
    table = [0.0] * (128 * 128)
    for pair, ratio in model.items():
        table[ord(pair[0]) * 128 + ord(pair[1])] = ratio
    ratios = F.split(F.lit(",".join(f"{ratio:.4g}" for ratio in table)), ",").cast("array<double>")  # folded into one constant
    return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0), lambda total, at: total + F.get(
        ratios, F.ascii(F.substr(string, at, F.lit(1))) * 128 + F.ascii(F.substr(string, at + 1, F.lit(1)))))


def judge_strings(listed: DataFrame, model: dict[str, float], *, sure: float = SURE) -> DataFrame:
    """Turns ``strings`` into ``secrets``: all that patterns found, and what the model is ``sure`` of."""
    names = F.array(*map(F.lit, KINDS))
    scored = F.transform("strings", lambda each: each.withField("score", F.when(each["rank"] == KINDS.index("random"), randomness(each["value"], model))))
    kept = F.filter(scored, lambda each: each["score"].isNull() | (each["score"] >= sure))
    return listed.withColumn("secrets", F.transform(kept, lambda each: F.struct(
        each["start"].alias("start"), F.get(names, each["rank"]).alias("kind"), each["end"].alias("end"),
        each["value"].alias("value"), each["score"].alias("score")))).drop("strings")


def find_secrets(docs: DataFrame, model: dict[str, float], *, text_col: str = "text", sure: float = SURE) -> DataFrame:
    """Adds ``secrets`` to every document: (``start``, ``kind``, ``end``, ``value``, ``score``) of each finding.

    Starts and ends count characters, the end excluded. Kinds are those of ``KINDS``, listed
    by start and then in that order. Patterns find the first three; ``random`` are further
    strings whose log-likelihood ratio under ``model`` (see ``train_string_model``) is ``sure``
    or more, given as their ``score``, which the others lack. Strings without a letter never
    are: they are dates, numbers of cards or phones.

    All is done by built-in functions. Null and empty texts have no secrets, repeated rows get
    equal results, an empty table gives no rows, and columns named ``secrets`` or ``strings`` are
    not kept. To train on the table that is searched, list its strings once, and judge those.
    """
    return judge_strings(list_strings(docs, text_col=text_col), model, sure=sure)
