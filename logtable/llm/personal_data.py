"""Finding and redacting personal data with column expressions and boosted trees.

Fixed formats (e-mail and IP addresses, card and phone numbers) are always
found. Beside them, generous patterns propose further spans that may overlap;
gradient-boosted trees score these by their format and context, and a threshold
calibrated on examples that the trees haven't seen decides which to add. The trees learn from the
documents themselves: spans that a fixed format confirms, that are grouped like a
phone number or that follow a word for a credential or a personal number are
examples of personal data; dates, names of paths and long numbers without a valid
check digit are examples of other text. The rest teaches nothing and is only scored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.llm.tables import stored
from logtable.llm.text import text_or_empty

# Equal to the plain patterns in what they match; possessive and anchored so that long runs cost no retries.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "address": r"(?<![^\s@<>\"'(),:;=\[\]])[^\s@<>\"'(),:;=\[\]]++@[^\s<>\"'(),:;=\[\]]*[\p{L}\p{N}]",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){8,24}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{20,}+",
}
CREDENTIAL = r"(?i)(?:token|secret|password|passwd|api_?key)\W{0,4}$"
# Written like a phone number, and words that announce a number as personal.
PHONE_GROUPS = r"^(?:\+[0-9(]|(?:[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4})$)"
ANNOUNCED = r"(?i)\b(?:tel|telephone|phone|mobile|cell|fax|call|card|visa|mastercard|iban|account|ssn|telefon|handy|t[ée]l[ée]phone|tel[ée]fono)\b\W{0,4}(?:(?:no|nr|number|is)\b\W{0,3})?$"
# Dates, and words joined to a path or a name.
HARMLESS = r"^(?:19|20)[0-9]{2}([-./]?)[01][0-9]\1[0-3][0-9](?:[^0-9]|$)|^[a-z/]+(?:[-_/]+(?:[a-z]+|[0-9]{1,4}))+$"
CONTEXT = 24
SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
FEATURES = ["size", "digits", "letters", "separators", "dots", "is_address", "plus", "luhn", "quoted", "assigned", "word_before", "grouped", "announced", "credential"]
FEWEST = 20


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """What ``body`` makes of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, ``add`` over all up to it.

    Growing an array copies it, so it is done in blocks of about the square root of the length.
    """
    last = lambda done: F.get(done, F.size(done) - 1)
    totals = lambda part: F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(F.coalesce(add(last(done), x), x))))

    def blocks(all_values: Column) -> Column:
        side = F.greatest(F.ceil(F.sqrt(F.size(all_values))).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(all_values) - 1, F.lit(0)), side), lambda at: totals(F.slice(all_values, at + 1, side)))

    def joined(parts: Column) -> Column:
        return bound(totals(F.transform(parts, last)), lambda before: F.flatten(F.transform(
            parts, lambda part, i: bound(F.get(before, i - 1), lambda start: F.transform(part, lambda x: F.coalesce(add(start, x), x))))))

    return bound(bound(values, blocks), joined)


def located(text: Column, pattern: str) -> Column:
    """Start, end, value and the text before each match of ``pattern``; null without any."""
    def place(found: Column) -> Column:
        pairs = F.zip_with(found, F.slice(F.split(text, pattern), 1, F.size(found)),
                           lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        span = lambda x, end: F.struct((end - F.char_length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"),
                                       F.right(x["gap"], F.lit(CONTEXT)).alias("before"))
        ends = lambda x: running(F.transform(x, lambda pair: F.char_length(pair["gap"]) + F.char_length(pair["value"])), lambda a, b: a + b)
        return F.when(F.size(found) > 0, bound(pairs, lambda x: F.zip_with(x, ends(x), span)))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def confirmed(kind: str, value: Column) -> Column:
    """The checks that a match of a fixed format must pass."""
    digits = only_digits(value)
    return {"email": F.lit(True),
            "ip": F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))),
            "card": F.call_function("luhn_check", digits),
            "phone": F.char_length(digits).between(10, 15)}[kind]


def merged(spans: Column) -> Column:
    """Sorted spans as cuts (start, end, kind) that don't overlap; the first of overlapping ones gives the kind."""
    def cuts(x: Column, reach: Column) -> Column:
        """``reach`` is how far the spans up to each one extend; a cut begins where none of those before extends to."""
        firsts = F.filter(F.transform(x, lambda span, i: F.struct(span["start"].alias("start"), span["kind"].alias("kind"), i.alias("at"))),
                          lambda span: F.coalesce(F.get(reach, span["at"] - 1) <= span["start"], F.lit(True)))
        return bound(firsts, lambda first: F.transform(first, lambda span, i: F.struct(
            span["start"].alias("start"), F.get(reach, F.coalesce(F.get(first, i + 1)["at"], F.size(reach)) - 1).alias("end"), span["kind"].alias("kind"))))

    return bound(spans, lambda x: bound(running(F.transform(x, lambda span: span["end"]), F.greatest), lambda reach: cuts(x, reach)))


def replaced(text: Column, cuts: Column, by) -> Column:
    """``text`` with each of ``cuts`` (at least one) replaced by what ``by`` makes of it."""
    before = lambda i: F.coalesce(F.get(cuts, i - 1)["end"], F.lit(0))
    pieces = F.transform(cuts, lambda x, i: F.concat(F.substring(text, before(i) + 1, x["start"] - before(i)), by(x)))
    return F.concat(F.array_join(pieces, ""), F.substring(text, F.element_at(cuts, -1)["end"] + 1, F.char_length(text)))


def scan(documents: DataFrame) -> DataFrame:
    """Per document the fixed-format spans ``base`` and the proposals.

    Numbers are proposed once more from the text without these spans, for those
    that stand next to one and would otherwise be taken together with it.
    """
    text = text_or_empty()
    needs = {"email": text.contains("@"), "address": text.contains("@"), "phone": text.contains("+")}

    def spans(kind: str, pattern: str, text: Column = text) -> Column:
        found = located(text, pattern)
        if kind in FORMATS:
            found = F.filter(found, lambda x: confirmed(kind, x["value"]))
        return F.coalesce(F.when(needs.get(kind, F.lit(True)), F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit([*FORMATS, *PROPOSALS].index(kind)).alias("order"), x["end"].alias("end"),
            F.lit(kind).alias("kind"), x["value"].alias("value"), x["before"].alias("before")))), F.array())

    base = F.concat(*(spans(*item) for item in FORMATS.items()))
    proposals = F.concat(*(spans(*item) for item in PROPOSALS.items()))
    found = (documents.select("doc_id", text.alias("text"), base.alias("base"), proposals.alias("proposals"))
             .withColumn("cuts", F.when(F.size("base") > 0, merged(F.array_sort("base"))))
             .withColumn("rest", F.when(F.col("cuts").isNotNull(), replaced(
                 F.col("text"), F.col("cuts"), lambda x: F.repeat(F.lit(" "), x["end"] - x["start"]))))
             .withColumn("again", spans("number", PROPOSALS["number"], F.coalesce("rest", F.lit("")))))
    new = F.filter("again", lambda x: ~F.exists("proposals", lambda p: (p["start"] == x["start"]) & (p["end"] == x["end"])))
    return found.select("doc_id", "base", F.concat("proposals", new).alias("proposals"))


def described(found: DataFrame) -> DataFrame:
    """One row per proposal with its features and example label, null without evidence either way."""
    x, value, before = F.col("x"), F.col("x.value"), F.col("x.before")
    digits = only_digits(value)
    same = F.exists("base", lambda b: (b["start"] < x["end"]) & (b["end"] > x["start"]))
    # A number that only touches a fixed format is proposed without it, too.
    covered = F.exists("base", lambda b: (b["start"] <= x["start"]) & (b["end"] >= x["end"])) | (same & (x["kind"] == "number"))
    is_number = x["kind"] == "number"
    grouped = is_number & value.rlike(PHONE_GROUPS) & F.char_length(digits).between(9, 15)
    announced = is_number & before.rlike(ANNOUNCED)
    evidence = grouped | announced | before.rlike(CREDENTIAL)
    # As long as a card number without its check digit, or of a harmless form.
    against = value.rlike(HARMLESS) | (is_number & value.rlike("^[0-9]{14,}$") & ~F.call_function("luhn_check", digits))
    features = {
        "size": F.char_length(value), "digits": F.char_length(digits),
        "letters": F.regexp_count(value, F.lit("[A-Za-z]")), "separators": F.regexp_count(value, F.lit("[ ()-]")),
        "dots": F.regexp_count(value, F.lit(r"\.")), "is_address": value.contains("@").cast("int"),
        "plus": value.startswith("+").cast("int"),
        "luhn": F.call_function("luhn_check", digits).cast("int"), "quoted": before.rlike("[\"']$").cast("int"),
        "assigned": before.rlike(r"[=:]\W{0,3}$").cast("int"), "word_before": before.rlike(r"\p{L} $").cast("int"),
        "grouped": grouped.cast("int"), "announced": announced.cast("int"),
        "credential": before.rlike(CREDENTIAL).cast("int")}
    return (found.select("doc_id", "base", F.explode("proposals").alias("x"))
            .select("doc_id", "x", covered.alias("known"), evidence.alias("evidence"),
                    F.when(same | evidence, 1).when(against, 0).alias("label"),
                    *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(k) for k, c in features.items())))


def chosen(proposals: DataFrame, sample_size: int, precision: float) -> DataFrame:
    """The proposals that the trees score above a threshold.

    Half of the examples, at most ``sample_size``, are for fitting. The other half, all of it, sets the threshold.
    """
    rows = (VectorAssembler(inputCols=FEATURES, outputCol="features").transform(proposals)
            .withColumn("h", F.xxhash64("doc_id", "x.start", "x.value")).withColumn("fit", F.pmod("h", F.lit(2)) == 0))
    sample = stored(rows.filter("label is not null and fit").select("label", "features", "h").orderBy("h").limit(sample_size), "proposals")
    if sample.groupBy("label").count().filter(F.col("count") >= FEWEST).count() < 2:
        return proposals.filter("evidence")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(sample.select("label", "features"))
    scored = stored(model.transform(rows).select("doc_id", "x", "known", "label", "fit", F.floor(
        vector_to_array("probability")[1] * 100).alias("score")), "scores")
    by_score = (scored.filter("label is not null and not fit").groupBy("score")
                .agg(F.sum("label").alias("good"), F.count("*").alias("all")).orderBy(F.desc("score")).collect())
    good = every = 0
    threshold = 101
    for row in by_score:  # at most 101 rows
        good, every = good + row["good"], every + row["all"]
        if good >= precision * every:
            threshold = row["score"]
    return scored.filter(F.col("score") >= threshold)


def find(documents: DataFrame, sample_size: int = 20_000, precision: float = 0.99) -> DataFrame:
    """Personal data in each text: doc_id, ``base`` and ``spans``.

    Both are arrays of (start, order, end, kind), sorted; positions count code
    points, the end is exclusive. ``base`` has the fixed formats, ``spans`` also
    the selected proposals. Takes unique doc_id and text (null: empty). Documents
    without any have empty arrays. Where there are fewer than FEWEST examples of
    either kind to learn from, proposals with evidence of their own are added.
    """
    found = stored(scan(documents), "spans")
    short = lambda name: F.array_sort(F.transform(name, lambda x: F.struct(*(x[k].alias(k) for k in ("start", "order", "end", "kind")))))
    more = (chosen(described(found), sample_size, precision).filter(~F.col("known"))
            .groupBy("doc_id").agg(F.collect_list("x").alias("more")))
    return found.join(more, "doc_id", "left").select(
        "doc_id", short("base").alias("base"),
        short(F.concat("base", F.coalesce("more", F.array()))).alias("spans"))


def redact(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind in brackets.

    Overlapping spans are replaced as one, by the kind of the first. Other columns stay as they are.
    """
    cuts = find(documents, **settings).filter(F.size("spans") > 0).select("doc_id", merged(F.col("spans")).alias("_cuts"))
    text = F.col("text")
    return documents.join(cuts, "doc_id", "left").withColumn("text", F.when(F.col("_cuts").isNull(), text).otherwise(replaced(
        text, F.col("_cuts"), lambda x: F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))))).drop("_cuts")
