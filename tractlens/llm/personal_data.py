"""Find e-mail and IP addresses, card and phone numbers in texts.

Fixed patterns with a check of each match find what is written plainly.  They
miss numbers that stand side by side, because the patterns run them together,
and what is written in another way, such as phone numbers without '+'.
For these, more generous generators propose spans, and gradient-boosted trees
that know the format and surroundings of a span decide.  The trees learn from
the plain matches of a sample of documents, also written in those other ways;
their threshold is set on spans that they were not fitted on.  All text work is
done with SQL functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Possessive quantifiers keep the search linear in long texts; a match starts
#: at the start of its run of characters or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Spans that may be personal data next to other numbers or in another writing.
GENERATORS = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)"
             r"[\p{L}0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\p{L}0-9-]++)++",
    "ip": rf"(?<![0-9])(?:{OCTET}\.){{3}}{OCTET}(?!\.?[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{1,7}(?![0-9])",
    "phone": r"\+?(?:[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}

#: Phone numbers with a separator between all groups.
GROUPED = r"^(?:\+?[0-9]{1,3}[\x20.-])?(?:\([0-9]{2,4}\)[\x20.-]?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}$"

SPAN = "struct<kind: string, start: int, end: int, found: string, ahead: string, behind: string>"
FEATURES = ("is_card", "is_phone", "n_digits", "length", "well_formed", "n_spaces", "n_dots", "n_dashes", "plus", "parentheses",
            "digit_ahead", "digit_behind", "letter_ahead", "letter_behind")
#: Documents with numbers that the trees are fitted on, at most.
MAX_TRAINING_DOCS = 5000
MIN_PRECISION = 0.98


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check-digit rule of card numbers, for a string of digits."""
    doubled = F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    each = F.split(F.reverse(number), "")

    def add(total: Column, at: Column) -> Column:
        digit = F.get(each, at).cast("int")
        return total + F.when(at % 2 == 1, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern is one."""
    number = digits(found)
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                        & (F.substring(F.concat(F.lit("00"), part), -3, 3) <= "255"))
    if kind == "card":
        return F.when(F.length(number).between(12, 19), passes_luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(number).between(9, 15)
    return F.lit(True)


def spans(text: Column, kind: str, pattern: str, accept) -> Column:
    """Matches of ``pattern`` from left to right that ``accept``, with their places.

    The text is cut into what lies between matches and the matches, whose
    lengths add up to the places.
    """
    cut = rf"(?s)(.*?)({pattern}|\z)"
    gaps, found = (F.regexp_extract_all(text, F.lit(cut), F.lit(i)) for i in (1, 2))
    pieces = F.arrays_zip(gaps.alias("gap"), found.alias("found"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        piece["found"].alias("found"), F.right(piece["gap"], F.lit(1)).alias("ahead"),
                        F.lit("").alias("behind"))
        keep = (F.length(piece["found"]) > 0) & accept(piece["found"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))
    return F.aggregate(pieces, empty, add)["spans"]


def plain_spans(text: Column) -> Column:
    """The checked matches of all kinds, by start, then kind as in ``KINDS``."""
    hint = {"email": "@", "ip": ".", "phone": "+"}
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    each = []
    for kind in KINDS:
        possible = F.contains(text, F.lit(hint[kind])) if kind in hint else F.lit(True)
        if kind != "email":
            possible = possible & F.rlike(text, F.lit("[0-9]"))
        each.append(F.when(possible, spans(text, kind, PATTERNS[kind], lambda f, k=kind: valid(k, f))).otherwise(none))
    return by_place(F.concat(*each))


def by_place(found: Column) -> Column:
    rank = F.array(*[F.lit(kind) for kind in KINDS])

    def compare(a: Column, b: Column) -> Column:
        ahead = F.array_position(rank, a["kind"]) - F.array_position(rank, b["kind"])
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(ahead.cast("int"))

    return F.array_sort(found, compare)


def proposed_spans(text: Column) -> Column:
    """Spans of the generators, which may overlap each other and plain spans."""
    hint = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]++\.[0-9]"}
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    each = []
    for kind, pattern in GENERATORS.items():
        def accept(found: Column, number: bool = kind not in hint) -> Column:
            return F.length(digits(found)).between(9, 19) if number else F.lit(True)

        possible = F.rlike(text, F.lit(hint.get(kind, "[0-9]{3}")))
        each.append(F.when(possible, spans(text, kind, pattern, accept)).otherwise(none))
    return F.transform(F.concat(*each), lambda s: s.withField("behind", F.substring(text, s["end"] + 1, F.lit(1))))


def well_formed(span: Column) -> Column:
    """Whether a proposed span is valid in itself, whatever surrounds it."""
    return (F.when(span["kind"] == "card", passes_luhn(digits(span["found"])))
            .when(span["kind"] == "phone", F.rlike(span["found"], F.lit(GROUPED))).otherwise(True))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def features(span: Column) -> dict[str, Column]:
    """Format and context of a proposed span, as numbers."""
    found, number = span["found"], digits(span["found"])

    def share(pattern: str, text: Column) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    values = (
        (span["kind"] == "card").cast("int"), (span["kind"] == "phone").cast("int"), F.length(number),
        F.length(found), well_formed(span).cast("int"),
        share(" ", found), share(r"\.", found), share("-", found), share(r"\+", found), share("[()]", found),
        share("[0-9]", span["ahead"]), share("[0-9]", span["behind"]),
        share(r"\p{L}", span["ahead"]), share(r"\p{L}", span["behind"]),
    )
    return {name: value.cast("double") for name, value in zip(FEATURES, values)}


class SpanModel:
    """Boosted trees as a SQL expression, with the threshold for acceptance."""

    def __init__(self, trees: list[tuple[float, object]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def score(self, values: dict[str, Column]) -> Column:
        columns = [values[name] for name in FEATURES]

        def walk(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(node.prediction())
            split = node.split()
            return F.when(columns[split.featureIndex()] <= split.threshold(),
                          walk(node.leftChild())).otherwise(walk(node.rightChild()))

        return reduce(Column.__add__, [walk(root) * weight for weight, root in self.trees], F.lit(0.0))


def rewritten(sample: DataFrame) -> DataFrame:
    """``text_key, span, label``: plain spans of ``sample`` in writings that the plain patterns miss.

    Right are numbers without '+' or country code, e-mail addresses with the
    signs spelled out and anything next to another number.  Wrong are card
    numbers with another last digit and phone numbers with a single separator.
    """
    found, kind = F.col("p.found"), F.col("p.kind")
    other_digit = F.concat(F.expr("left(p.found, length(p.found) - 1)"),
                           ((F.right(found, F.lit(1)).try_cast("int") + 1) % 10).cast("string"))
    one_separator = F.concat(digits(F.expr("left(p.found, length(p.found) - 5)")), F.right(found, F.lit(5)))
    spelled = F.replace(F.replace(found, F.lit("@"), F.lit(" [at] ")), F.lit("."), F.lit(" [dot] "))
    number = F.when(kind == "ip", F.lit("1234.")).otherwise(F.lit("1234567 "))
    writings = [
        (found, 1.0, number, kind.isNotNull()),
        (spelled, 1.0, F.col("p.ahead"), kind == "email"),
        (F.regexp_replace(found, r"^\+", ""), 1.0, F.col("p.ahead"), kind == "phone"),
        (F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20.-]", ""), 1.0, F.col("p.ahead"), kind == "phone"),
        (other_digit, 0.0, F.col("p.ahead"), kind == "card"),
        (one_separator, 0.0, F.col("p.ahead"), kind == "phone"),
    ]
    made = F.array(*[F.when(where, F.struct(new.alias("new"), F.lit(label).alias("label"), ahead.alias("ahead")))
                     for new, label, ahead, where in writings])
    return (
        sample.select("text_key", "text", F.explode(plain_spans(F.col("text"))).alias("p"))
        .select("text_key", kind.alias("kind"), F.substring("text", F.col("p.end") + 1, F.lit(1)).alias("behind"),
                F.explode(F.array_compact(made)).alias("made"))
        .select("text_key", "kind", "made", F.concat("made.ahead", "made.new", "behind").alias("text"))
        .select("text_key", "kind", "made", F.explode(proposed_spans(F.col("text"))).alias("span"))
        .where("span.kind = kind and span.found = made.new").select("text_key", "span", "made.label")
    )


def fit_spans(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> SpanModel | None:
    """Fit on the proposals of at most ``max_docs`` different texts that hold long numbers.

    They are those with the smallest hashes; only hashes are sorted, not texts.
    A proposal counts as right if it is exactly a plain span, wrong if no
    plain span touches it and it is not well-formed; other writings of the
    plain spans are added.  None if the sample has only one sort.
    """
    texts = docs.where(F.rlike("text", F.lit("[0-9]{4}"))).select("text", F.xxhash64("text").alias("text_key"))
    last = texts.select("text_key").distinct().orderBy("text_key").limit(max_docs).agg(F.max("text_key")).first()[0]
    # invented phone numbers show their form where the texts have none with '+'
    invented = docs.sparkSession.range(200).select(
        F.format_string("call +%d (%03d) 555-%04d now", F.col("id") % 90 + 1, F.col("id") * 37 % 800 + 200,
                        F.col("id") * 7919 % 10000).alias("text")).withColumn("text_key", F.xxhash64("text"))
    sample = texts.where(F.col("text_key") <= F.lit(last)).distinct().union(invented)
    plain, span = F.col("plain"), F.col("span")
    rows = (
        sample.select("text_key", plain_spans(F.col("text")).alias("plain"),
                      proposed_spans(F.col("text")).alias("spans"))
        .select("text_key", "plain", F.explode("spans").alias("span"))
        .withColumn("label", F.when(F.exists(plain, lambda p: (p["kind"] == span["kind"])
                                             & (p["start"] == span["start"]) & (p["end"] == span["end"])), 1.0)
                    .when(~overlaps(span, plain) & ~well_formed(span), 0.0))
        .where("label is not null").select("text_key", "span", "label").union(rewritten(sample))
        .select("text_key", "label", (F.xxhash64("span") % 3 == 0).alias("calibrate"),
                *[value.alias(name) for name, value in features(span).items()])
        .repartition(4, "text_key").sortWithinPartitions("text_key", "label", *FEATURES)
    )
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).checkpoint()
    fitted, held = rows.where("not calibrate"), rows.where("calibrate")
    if fitted.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(fitted)
    trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]
    scored = held.select("label", SpanModel(trees, 0.0).score({n: F.col(n) for n in FEATURES}).alias("score"))
    steps = scored.groupBy(F.round("score", 1).alias("score")).agg(F.sum("label"), F.count("*")).orderBy(F.desc("score"))
    threshold, right, total = math.inf, 0.0, 0  # nothing is added unless a threshold is precise enough
    for score, good, n in steps.collect():
        right, total = right + good, total + n
        if right >= MIN_PRECISION * total:
            threshold = score - 0.05
    return SpanModel(trees, max(threshold, 0.0))


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Add ``plain`` and ``added``, arrays of spans, to every document.

    Places are code points, the end exclusive.  Added spans overlap no plain
    span, and an added phone number overlaps no other added span.  Null and
    empty texts have no spans.  Columns of ``docs`` with these names are
    replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("plain", plain_spans(text))
    if model is None:
        return found.withColumn("added", F.expr(f"cast(array() as array<{SPAN}>)"))
    free = F.filter(proposed_spans(text), lambda s: ~overlaps(s, F.col("plain")))
    right = F.filter("added", lambda s: model.score(features(s)) > model.threshold)
    others = F.filter("added", lambda s: s["kind"] != "phone")
    return (
        found.withColumn("added", free).withColumn("added", right)
        .withColumn("added", F.filter("added", lambda s: (s["kind"] != "phone") | ~overlaps(s, others)))
    )


def listed(found: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_spans(docs))
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("plain")), 256).alias("base_sha256"),
                        listed(by_place(F.concat("plain", "added"))).alias("spans"))
