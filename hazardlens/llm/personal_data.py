r"""Finding personal data: by form first, then by the contexts such data appear in.

E-mail addresses, IP addresses, card and phone numbers have a form of their own and are
found by patterns. Each then serves as a seed, with its whole value. The words before a
seed are a lexical pattern; a pattern that mostly precedes known identifiers is trusted,
and any other token with a digit that follows it counts as an identifier too. Newly found identifiers lend
weight to further patterns, so scoring repeats over the graph of patterns and
identifiers. Everything runs as Spark expressions, aggregations and joins.

The expressions below give what plain left-to-right matching gives. Their possessive
quantifiers and the guard `(?:\G|(?<!...))`, which lets a match start only where a run of
characters starts or the previous match ended, keep them linear on very long texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.scratch import saved

KINDS = ("email", "ip", "card", "phone")
FOUND = "context"

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: A run of identifier characters with a digit in it, not ending in punctuation.
TOKEN = r"(?:\G|(?<![\w@.%+:/#-]))[A-Za-z_@.%+:/#-]*+[0-9][\w@.%+:/#-]*(?<![@.%+:/#-])"
SHORTEST = 5

#: A pattern is trusted when at least so many known identifiers follow it, and they are
#: at least this share of all that follow it.
SUPPORT, TRUST = 3, 0.7


def matches(text: Column, pattern: str) -> Column:
    """All matches as array<struct<start, end, value, before>>, in code points.

    The matches and the texts between them alternate, so running lengths give the
    offsets. `before` is the end of the text between the match and the previous one.
    """
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"), F.split(text, pattern, -1).alias("gap")
    )
    found = F.filter(found, lambda m: m["value"].isNotNull())
    kind = "array<struct<start:int,end:int,value:string,before:string>>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("all"))

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.char_length(m["gap"])
        end = start + F.char_length(m["value"])
        one = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"), F.right(m["gap"], F.lit(48)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["all"], F.array(one)).alias("all"))

    return F.aggregate(found, nothing, add, lambda done: done["all"])


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right doubled, nines cast out, the sum ends in 0."""
    reverse = F.reverse(digits)

    def worth(place: Column) -> Column:
        digit = F.substring(reverse, place, F.lit(1)).cast("int")
        return digit * F.when(place % 2 == 0, 2).otherwise(1) - F.when((place % 2 == 0) & (digit > 4), 9).otherwise(0)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def formed_matches(text: Column) -> Column:
    """What has the form of personal data, by start and then by kind.

    An array of struct<start, kind, end, value, before>; see `matches`. Matches of one kind never overlap; a match that fails its kind's check is dropped.
    """
    def digits(m: Column) -> Column:
        return F.regexp_replace(m["value"], "[^0-9]", "")

    checks = {
        "email": (EMAIL, lambda m: F.lit(True)),
        "ip": (IP, lambda m: m["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": (CARD, lambda m: F.when(F.length(digits(m)).between(14, 19), _passes_luhn(digits(m))).otherwise(False)),
        "phone": (PHONE, lambda m: F.length(digits(m)).between(10, 15)),
    }
    def of_kind(number: int, pattern: str, check: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.filter(matches(text, pattern), check),
            lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before")),
        )

    spans = [of_kind(number, *checks[kind]) for number, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*spans))


def _candidates(text: Column, formed: Column) -> Column:
    """Seeds and other identifier-like tokens, with the two words before them."""
    def describe(m: Column, seed: bool) -> Column:
        # words count from the last token with a digit on
        near = F.regexp_replace(m["before"], r"(?s)^.*[0-9][^\s]*", "")
        words = F.filter(F.split(F.lower(near), r"\s+"), lambda w: w != "")
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
            F.array_join(F.slice(words, -F.least(F.size(words), F.lit(2)) + F.when(F.size(words) == 0, 1).otherwise(0), 2), " ").alias("pattern"),
            F.lit(seed).alias("seed"),
        )

    def overlap(m: Column, s: Column) -> Column:
        return (m["start"] < s["end"]) & (s["start"] < m["end"])

    def part(m: Column) -> Column:
        """Whether another form covers the start of `m`, as a phone number does its digits."""
        return F.exists(formed, lambda s: overlap(m, s) & ((s["start"] < m["start"]) | ((s["start"] == m["start"]) & (s["end"] > m["end"]))))

    seeds = F.transform(F.filter(formed, lambda m: ~part(m)), lambda m: describe(m, True))
    tokens = F.filter(matches(text, TOKEN), lambda m: (F.length(m["value"]) >= SHORTEST) & ~F.exists(formed, lambda s: overlap(m, s)))
    return F.filter(F.concat(seeds, F.transform(tokens, lambda m: describe(m, False))), lambda c: c["pattern"] != "")


def trusted_patterns(links: DataFrame) -> DataFrame:
    """Patterns to trust, from rows (pattern, value, seed): a graph of who follows what.

    A pattern scores the mean of its identifiers' scores, slightly less when it has few.
    An identifier that is no seed scores as the best trusted pattern before it. Scoring
    repeats until no further pattern is trusted.
    """
    graph = saved(links.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")), "pattern-graph")
    scored, known = graph.withColumn("score", F.col("seed")), 0
    while True:
        trusted = saved(
            scored.groupBy("pattern").agg(F.sum("score").alias("known"), F.count("*").alias("n"))
            .withColumn("trust", F.col("known") / (F.col("n") + 0.5))
            .where((F.col("known") >= SUPPORT) & (F.col("trust") >= TRUST))
            .select("pattern", "trust"),
            "trusted-patterns",
        )
        # scores only rise, so a trusted pattern stays trusted
        before, known = known, trusted.count()
        if known == before:
            return trusted
        reached = graph.join(trusted, "pattern").groupBy("value").agg(F.max("trust").alias("trust"))
        scored = (
            graph.join(reached, "value", "left")
            .withColumn("score", F.greatest("seed", F.coalesce("trust", F.lit(0.0)))).drop("trust")
        )


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` without its text, with `formed` and `found`, arrays of spans.

    `formed` holds struct<start, kind, end> with an index into KINDS, `found` the spans
    that only their context gave away, as struct<start, end>; none of these overlaps a
    formed one. Offsets count code points, the end is exclusive. Null and empty texts
    have no spans. Repeated rows each keep their spans. Columns of `df` named `formed`
    or `found` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # all kinds and tokens need a digit or an @; most texts have neither
    some = whole.rlike("[0-9@]")
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,before:string>>")
    rows = saved(
        df.withColumn("formed", F.when(some, formed_matches(whole)).otherwise(none))
        .withColumn("_candidates", F.when(some, _candidates(whole, F.col("formed"))))
        .withColumn("formed", F.transform("formed", lambda m: F.struct(*(m[x].alias(x) for x in ("start", "kind", "end")))))
        .withColumn("_row", F.monotonically_increasing_id())
        .drop(text, "found"),
        "personal-data",
    )
    candidates = rows.select("_row", F.inline("_candidates"))
    found = (
        candidates.where(~F.col("seed")).join(trusted_patterns(candidates), "pattern", "left_semi")
        .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (
        rows.drop("_candidates").join(found, "_row", "left").drop("_row")
        .withColumn("found", F.coalesce("found", none))
    )
