"""Credentials in text: known forms, and tokens that look random.

Assignments to password-like names, access keys and long hexadecimal runs are
found by pattern.  Other long tokens go through two sets of tests.

The first asks whether a token can be random.  Its encoding (hexadecimal, letters of
one case, base 32, 62 or 64 and the like) is inferred from the characters; a random
string uses its alphabet evenly (chi-squared), crosses the alphabet's middle about
every second character (runs), and says nothing about the next character (serial
correlation).  Fillers and tables of repeated letters fail here.

The second asks whether it can be ordinary: a name, path or other string made of
words.  Words prefer common letters, alternate between vowels and consonants, and
seldom switch between capitals, small letters and digits.  The more a token departs
from that, the smaller its p-value.

False-discovery control over all tokens of similar length decides what is reported:
about ``REPORTED_WRONGLY`` of the reported tokens may be ordinary, as far as ordinary
tokens are made of words.  Encoded data and abbreviations aren't, and add to that.
Longer tokens give stronger evidence, hence the classes of length.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.staging import stage_table

REPORTED_WRONGLY = 0.05
LEAST_RANDOM = 0.001    # p-value of the first tests below which a token isn't random

# In names and paths of program code: the share of letters that are among the
# common ones, of neighbouring letters of which one is a vowel, and of neighbouring
# characters of different kinds.
COMMON_LETTERS, VOWELS = "etaoinsrhld", "aeiouy"
COMMON, ALTERNATING, SWITCHING = 0.75, 0.71, 0.27

UUID = "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"

#: Kind: the pattern, the group that is the secret, and its shortest length.
PATTERNS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "random": (r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
#: Cheap tests that every text with a find of that kind passes.
_CUES = {
    "assign": PATTERNS["assign"][0], "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}",
    "random": r"[A-Za-z0-9+/_=-]{20}",
}


def _located(texts: DataFrame) -> DataFrame:
    """(doc_id, key, kind, start, end, secret) of all matches of all patterns.

    The text between matches and the matches themselves alternate, so a running
    sum of their lengths gives the places.
    """
    def matches(kind: str) -> Column:
        pattern, group, _ = PATTERNS[kind]
        between = F.transform(F.split("text", pattern), lambda t: F.length(t))
        return F.transform(
            F.arrays_zip(between.alias("gap"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("secret")),
            lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].alias("gap"),
                               m["match"].alias("match"), m["secret"].alias("secret")))

    # A text is read once per kind, and only where the kind's cue is present.
    none = F.array().cast("array<struct<kind:string,gap:int,match:string,secret:string>>")
    kinds = [texts.where(F.col(f"has_{kind}")).select(
        "doc_id", "key", F.posexplode_outer(F.coalesce(matches(kind), none)).alias("n", "m"))
        for kind in PATTERNS]
    rows = reduce(DataFrame.union, kinds).select("doc_id", "key", "n", "m.*").distinct()
    before = Window.partitionBy("doc_id", "key", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(before)
    return (rows.withColumn("end", end).where("match is not null")
            .select("doc_id", "key", "kind", (F.col("end") - F.length("match")).alias("start"),
                    "end", "secret"))


def _tail(z: Column) -> Column:
    """The normal distribution's upper tail, to about seven digits."""
    x = F.abs(z) / 2 ** 0.5
    t = 1 / (1 + 0.3275911 * x)
    series = reduce(lambda total, c: (total + c) * t,  # coefficients of a known expansion of erfc
                    (-1.453152027, 1.421413741, -0.284496736, 0.254829592), 1.061405429 * t)
    half = series * F.exp(-x * x) / 2
    return F.when(z >= 0, half).otherwise(1 - half)


def randomness(token: Column) -> Column:
    """The combined p-value of a token under "its characters are random"."""
    body = F.regexp_replace(token, "=+$", "")
    upper, lower, digits = string.ascii_uppercase, string.ascii_lowercase, string.digits
    alphabet = (F.when(body.rlike("^[0-9a-f]+$"), digits + "abcdef")
                .when(body.rlike("^[0-9A-F]+$"), digits + "ABCDEF")
                .when(body.rlike("^[a-z]+$"), lower).when(body.rlike("^[A-Z]+$"), upper)
                .when(body.rlike("^[A-Z2-7]+$"), upper + "234567")
                .when(body.rlike("^[a-z0-9]+$"), digits + lower)
                .when(body.rlike("^[A-Z0-9]+$"), digits + upper)
                .when(body.rlike("^[A-Za-z]+$"), upper + lower)
                .when(body.rlike("^[A-Za-z0-9]+$"), digits + upper + lower)
                .when(body.rlike("[-_]"), digits + upper + lower + "-_")
                .otherwise(digits + upper + lower + "+/"))
    letters = F.filter(F.split(body, ""), lambda c: c != "")
    n, k = F.length(body), F.length(alphabet)
    squares = F.aggregate(
        F.array_distinct(letters), F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2)))
    uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    place = F.transform(letters, lambda c: F.position(c, alphabet) - (k + 1) / 2)
    pairs = F.filter(F.zip_with(place, F.slice(place, F.lit(2), n), lambda a, b: a * b),
                     lambda product: product.isNotNull())
    crossings = F.size(F.filter(pairs, lambda product: product < 0))
    runs = (crossings - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p) \
        / ((k * k - 1) / 12 * F.sqrt(n - 1))
    p_values = [_tail(uneven), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial))]
    # The Cauchy combination holds for dependent tests.
    cauchy = sum(F.tan((0.5 - F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-15))) * 3.141592653589793)
                 for p in p_values) / 3
    return 0.5 - F.atan(cauchy) / 3.141592653589793


def ordinariness(token: Column) -> Column:
    """The combined p-value of a token under "it is made of words"."""
    body = F.regexp_replace(token, "=+$", "")
    letters = F.regexp_replace(F.lower(body), "[^a-z]+", " ")
    n, m = F.length(body), F.length(F.replace(letters, F.lit(" "), F.lit("")))

    def runs(kinds: Column) -> Column:
        return F.length(F.regexp_replace(kinds, r"([^ ])\1+", "$1"))

    consonants = "".join(c for c in string.ascii_lowercase if c not in VOWELS)
    sounds = F.translate(letters, VOWELS + consonants, "v" * len(VOWELS) + "c" * len(consonants))
    gaps = F.length(letters) - m
    words = F.length(F.regexp_replace(letters, "[a-z]+", "w")) - gaps
    kinds = F.translate(body, string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_=",
                        "A" * 26 + "a" * 26 + "0" * 10 + "-" * 4)

    def departure(count: Column, of: Column, share: float) -> Column:
        """How far a count lies from its share, in standard deviations."""
        return (count - share * of) / F.sqrt(F.greatest(of, F.lit(1)) * share * (1 - share))

    common = m - F.length(F.translate(F.replace(letters, F.lit(" "), F.lit("")), COMMON_LETTERS, ""))
    tests = [departure(common, m, COMMON),
             departure(runs(sounds) - gaps - words, m - words, ALTERNATING),
             # Few switches say nothing: many encodings have small letters only.
             F.least(-departure(runs(kinds) - 1, n - 1, SWITCHING), F.lit(0))]
    # The first two depend on each other a little, and the third is never positive.
    return _tail(-sum(tests) / 2.4 ** 0.5)


def _random_tokens(tokens: DataFrame) -> DataFrame:
    """The tokens that false-discovery control reports as not ordinary.

    The step-up rule needs ranks among all tokens of a length class.  They come
    from counts per class and tenth of the p-value's magnitude, a table of fixed
    size, instead of a sort of everything.
    """
    tested = stage_table(
        tokens.withColumn("p", F.when(randomness(F.col("secret")) >= LEAST_RANDOM,
                                      ordinariness(F.col("secret"))).otherwise(1.0))
        .withColumn("length_class", F.floor(F.log2(F.length("secret"))).cast("int"))
        .withColumn("magnitude", F.floor(
            -10 * F.log10(F.greatest("p", F.lit(1e-30)))).cast("int")), "tokens")
    of_class = Window.partitionBy("length_class")
    counts = (tested.groupBy("length_class", "magnitude").count()
              .withColumn("smaller", F.sum("count").over(of_class.orderBy(F.desc("magnitude"))))
              .withColumn("all", F.sum("count").over(of_class)))
    cut = (counts.where(F.pow(F.lit(10.0), -F.col("magnitude") / 10)
                        <= REPORTED_WRONGLY * F.col("smaller") / F.col("all"))
           .groupBy("length_class").agg(F.min("magnitude").alias("cut")))
    return (tested.join(F.broadcast(cut), "length_class").where(F.col("magnitude") >= F.col("cut"))
            .select(tokens.columns))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, key, kind, start, end, secret), a row per find.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``start``
    and ``end`` are characters from 0, the end exclusive; ``key`` is the hash of
    the text, which tells texts apart where an id repeats.  Equal rows count
    once.  Null and empty texts have no finds.  A random-looking token is
    reported only where it overlaps no find of the other kinds.  Tokens without
    letters and UUIDs, which name things and protect nothing, aren't.
    """
    cued = docs.select("doc_id", "text", F.xxhash64("text").alias("key"),
                       *(F.col("text").rlike(cue).alias(f"has_{kind}")
                         for kind, cue in _CUES.items()))
    texts = stage_table(cued.where(" or ".join(f"has_{kind}" for kind in PATTERNS)), "cued")
    accepted = reduce(lambda a, b: a | b, (
        (F.col("kind") == kind) & (F.length("secret") >= shortest)
        for kind, (_, _, shortest) in PATTERNS.items()))
    found = stage_table(_located(texts).where(accepted), "finds")
    is_random = F.col("kind") == "random"
    in_text = Window.partitionBy("doc_id", "key").orderBy("start", "kind")
    known_end = F.max(F.when(~is_random, F.col("end"))).over(
        in_text.rowsBetween(Window.unboundedPreceding, 0))
    known_start = F.min(F.when(~is_random, F.col("start"))).over(
        in_text.rowsBetween(0, Window.unboundedFollowing))
    clear = (found.withColumn("known_end", known_end).withColumn("known_start", known_start)
             .where(is_random & F.coalesce(F.col("known_end") <= F.col("start"), F.lit(True))
                    & F.coalesce(F.col("known_start") >= F.col("end"), F.lit(True))
                    & F.col("secret").rlike("[A-Za-z]") & ~F.col("secret").rlike(UUID))
             .select(found.columns))
    return found.where(~is_random).unionByName(_random_tokens(clear))
