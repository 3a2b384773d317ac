"""Personal data found by patterns, then by the contexts in which it stands.

Fixed patterns find e-mail and IP addresses, card and phone numbers. These seed
a search for identifiers that no pattern knows: the last plain word before a
value and the value's written form make a graph of contexts and forms. Forms that
reliable contexts hold become reliable, and so do contexts that hold reliable
forms. After a few rounds, values in reliable contexts are reported although no
fixed pattern matches them. Everything runs as DataFrame expressions. Every value
holds a digit or an at sign, so texts are first cut down to the words around these
in one quick pass; the patterns run on what is left, and only the matches move on.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish

# Possessive quantifiers and look-behinds keep long runs linear; they match the same text as the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "context")
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPACE, WORD = r"[\x20\t-\r]", r"[^\x20\t-\r]"
# A word that holds a digit or an at sign is a value of its own. Only phone and card numbers are written with spaces.
MARKED = r"[^\x20\t-\r0-9@]*+[0-9@]"
SPACED = (
    r"[^\x20\t-\r0-9@+(]*+(?:\+[0-9][\x20().0-9-]*[0-9]|\([0-9]++\)\x20?[0-9]++(?:[\x20-][0-9]++)?+"
    r"|[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9]))"
)
# Values, and the words without digits right before them.
CONTEXT = rf"(?<!{WORD})(?:[^\x20\t-\r0-9@]++(?={SPACE}++{MARKED})|(?:{SPACED}|{MARKED}){WORD}*+)"
# Words that take no part in any match: neither digits nor at signs in them, and not right before a word that has some.
# The first one starts with a character that ends a phone number.
IDLE = (
    rf"(?<!{WORD})[^\x20\t-\r0-9@().-][^0-9@]*"
    rf"(?:\z|(?<!{SPACE})(?={SPACE}++[^\x20\t-\r0-9@]++{SPACE}++{MARKED}))"
)

ROUNDS = 3
# Occurrences without evidence that every context and form is taken to have besides its own.
DOUBT = 2.0
RELIABLE_CONTEXT, RELIABLE_FORM = 0.6, 0.3


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the characters between it and the one before; null without a match."""
    between = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.arrays_zip(between.alias("gap"), found.alias("value")))


def without_idle_words(text: Column) -> Column:
    """What idle words leave of a text, in order, each with the characters from its start to that of the next."""
    left = F.split(text, IDLE, -1)
    idle = F.transform(F.regexp_extract_all(text, F.lit(IDLE), F.lit(0)), lambda words: F.length(words))
    return F.zip_with(left, idle, lambda part, after: F.struct(part.alias("text"), (F.length(part) + after).alias("size")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds."""
    def doubled(total, i):
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), doubled) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """What a match of a fixed pattern must also fulfil."""
    length = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": F.when(length.between(16, 19), passes_luhn(_digits(value))).otherwise(False),
        "phone": length.between(8, 15),
    }[kind]


def _holds_seed(value: Column) -> Column:
    """Whether a valid match of a fixed pattern lies in the value."""
    found = F.lit(False)
    for kind, pattern in PATTERNS.items():
        found = found | F.exists(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), partial(is_valid, kind))
    return found


def _is_refused(value: Column) -> Column:
    """Whether the value is written like a card, phone or IP number but breaks its rule, which no context can make good."""
    length = F.length(_digits(value))
    card = value.rlike(r"^[0-9](?:[\x20-]?[0-9])++$") & length.between(16, 19)
    return card | value.rlike(r"^[0-9]++(?:\.[0-9]++){3}$") | (value.rlike(r"^\+[0-9][\x20().0-9-]+[0-9]$") & ~length.between(8, 15))


def reliable_contexts(occurrences: DataFrame) -> DataFrame:
    """Pairs of ``context`` and ``form`` whose values are likely personal data.

    ``occurrences`` has one row per value with its ``context``, ``form`` and
    whether a fixed pattern knows it (``seed``). The graph is summed to one
    link per context and form, however often they occur.
    """
    links = publish(
        occurrences.groupBy("context", "form").agg(
            F.count("*").alias("times"), F.count_if("seed").alias("seeds")),
        f"{new_workspace(occurrences.sparkSession, 'contexts')}/links")
    forms = links.groupBy("form").agg((F.sum("seeds") / (F.sum("times") + DOUBT)).alias("form_score"))
    for _ in range(ROUNDS):
        contexts = links.join(forms, "form").groupBy("context").agg(
            (F.sum(F.greatest(F.col("seeds"), F.col("times") * F.col("form_score"))) / (F.sum("times") + DOUBT))
            .alias("context_score"))
        forms = links.join(contexts, "context").groupBy("form").agg(
            (F.sum(F.greatest(F.col("seeds"), F.col("times") * F.col("context_score"))) / (F.sum("times") + DOUBT))
            .alias("form_score"))
    return (
        links.join(contexts, "context").join(forms, "form")
        .where((F.col("context_score") >= RELIABLE_CONTEXT) & (F.col("form_score") >= RELIABLE_FORM))
        .select("context", "form")
    )


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Every document with its ``spans``: kind, start and end in characters, end left out.

    Spans are ordered by kind as in ``KINDS``, then by start; ``context`` marks
    values found by their context alone. A null or empty text has none. Rows
    that repeat an id each keep their own spans. Other columns are not read.
    """
    parts = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        without_idle_words(F.coalesce("text", F.lit(""))).alias("parts"),
    ).select("doc_id", "row", F.posexplode("parts").alias("part", "p")).where("part = 0 or p.text != ''")
    found = publish(
        parts.select("doc_id", "row", "part", "p.size",
                     *[_matches(F.col("p.text"), p).alias(k) for k, p in (*PATTERNS.items(), ("context", CONTEXT))]),
        f"{new_workspace(docs.sparkSession, 'personal-data')}/matches")
    earlier = Window.partitionBy("row").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_kind = F.array(*[F.struct(F.lit(i).alias("rank"), F.col(k).alias("matches")) for i, k in enumerate(KINDS)])
    each = (
        found.withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .where(F.coalesce(*KINDS).isNotNull()).select("row", "part", "offset", F.explode(by_kind).alias("k"))
        .select("row", "part", "offset", "k.rank", F.posexplode("k.matches").alias("number", "m")).where("m.value is not null")
        .select("row", "part", "offset", "rank", "number", "m.gap", "m.value")
    )
    upto = Window.partitionBy("row", "part", "rank").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    each = each.withColumn("end", F.col("offset") + F.sum(F.col("gap") + F.length("value")).over(upto)).withColumn(
        "start", F.col("end") - F.length("value")).withColumn(
        "before", F.last(F.when(~F.col("value").rlike("[0-9@]"), F.col("value")), ignorenulls=True).over(upto))
    valid = F.lit(False)
    for i, kind in enumerate(PATTERNS):
        valid = F.when(F.col("rank") == i, is_valid(kind, F.col("value"))).otherwise(valid)
    base = each.where(F.col("rank") < len(PATTERNS)).where(valid).select("row", "rank", "start", "end")

    value = F.regexp_replace("value", r"[.,;:!?)\]}\"']++$", "")
    occurrences = each.where(F.col("rank") == len(PATTERNS)).where("before is not null and value rlike '[0-9@]'").select(
        "row", "rank", "start", F.lower(F.regexp_replace("before", r"[^\p{L}=:#]", "")).alias("context"), value.alias("found"),
    ).select(
        "*", (F.col("start") + F.length("found")).alias("end"), _holds_seed(F.col("found")).alias("seed"),
        F.regexp_replace(F.regexp_replace("found", r"\p{L}+", "a"), "[0-9]", "9").alias("form"))
    unseen = occurrences.where("not seed and found != ''").where(~_is_refused(F.col("found"))).join(
        reliable_contexts(occurrences), ["context", "form"]).select("row", "rank", "start", "end")
    spans = base.union(unseen).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "start", "end"))).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    return found.where("part = 0").select("doc_id", "row").join(spans, "row", "left").select(
        "doc_id",
        F.transform(F.coalesce("spans", F.array().cast("array<struct<rank:int,start:bigint,end:bigint>>")),
                    lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        .alias("spans"))
