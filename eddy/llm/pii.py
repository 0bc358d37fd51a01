"""Personal data: spans of mail addresses, network addresses, card and phone numbers.

Strict rules find the base spans.  They miss numbers that stand next to each other, because
a match must not hold too many digits.  So generators with high recall propose further,
overlapping candidates, and boosted trees decide on them from their format and context.  The
trees learn from the documents themselves which candidates look like base spans, and a
calibrated threshold for each kind selects the spans to add.  Everything runs as DataFrame
operations; the trees become plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.inputs import read_corpus_table, stored

KINDS = ["email", "ip", "card", "phone"]

#: Base patterns.  Possessive repeats, and a start only where a run of the same characters
#: starts, keep the leftmost matches and make the search linear on long runs.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Generators of candidates, by kind.
CANDIDATES = [
    ("card", r"(?<![0-9])[0-9]{12,19}+(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])"),
    ("phone", r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"),
    ("phone", r"(?<![0-9])[0-9]{7,11}+(?![0-9])"),
]
#: Cuts a text into pieces of a few thousand characters, each at a blank or line end that no pattern can span.
PIECE = r"(?s).{4096}.*?(?:(?<=\n)|(?<=[^0-9 ().+-] )|(?<= )(?=\+))|.+"
PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
FEATURES = ["kind", "digits", "others", "plus", "brackets", "luhn", "first", "before", "after"]


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    at = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return (F.length(digits) > 0) & (F.aggregate(at, F.lit(0), add) % 10 == 0)


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes(kind: str, match: Column) -> Column:
    """What a match of a base pattern must fulfil besides the pattern."""
    digits = digits_of(match)
    if kind == "ip":
        return match.rlike(f"^{PART}(?:\\.{PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn_valid(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def located(text: Column, pattern: str) -> Column:
    """All matches with their place: an array of ``start``, ``end`` (exclusive) and ``match``.

    Places count characters.  The text between the matches gives their distances.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(found)).alias("out"))

    pairs = F.arrays_zip(matches.alias("match"), gaps.alias("gap"))
    pairs = F.filter(pairs, lambda p: p["match"].isNotNull())
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda s: s["out"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def character_class(char: Column) -> Column:
    """0: text end or white space, 1: letter, 2: digit, 3: anything else."""
    return F.when(char.rlike(r"^\s?$"), 0.0).when(char.rlike(r"^\p{L}$"), 1.0).when(char.rlike("^[0-9]$"), 2.0).otherwise(3.0)


def described(text: Column, kind: str, span: Column) -> Column:
    """A candidate: its kind, place, and the features of its format and context."""
    match, digits = span["match"], digits_of(span["match"])
    before = F.when(span["start"] > 0, F.substring(text, span["start"], F.lit(1))).otherwise("")
    features = [
        F.lit(float(KINDS.index(kind))), F.length(digits).cast("double"), (F.length(match) - F.length(digits)).cast("double"),
        match.startswith("+").cast("double"), F.contains(match, F.lit("(")).cast("double"),
        luhn_valid(digits).cast("double"), F.substring(digits, 1, 1).cast("double"),
        character_class(before), character_class(F.substring(text, span["end"] + 1, F.lit(1))),
    ]
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), *[f.alias(name) for f, name in zip(features, FEATURES)])


def find_spans(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, and its text in ``pieces``.

    A piece has its place ``at`` in the text, its ``text``, and the ``base`` spans and ``candidates``
    found there, with places inside the piece.  All later work stays within a piece, so that
    its cost grows with the length of a text and not with its square.
    """
    none = F.array(F.lit(0))
    longer = lambda ends, piece: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(piece)))
    rows = docs.select(F.struct("*").alias("row"), F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECE), F.lit(0)).alias("texts"))
    rows = rows.select("row", "texts", F.aggregate("texts", none, longer).alias("starts"))

    def searched(text: Column, i: Column) -> Column:
        valid = lambda k: lambda s: passes(k, s["match"])
        place = lambda k: lambda s: F.struct(F.lit(KINDS.index(k)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        candidate = lambda k: lambda s: described(text, k, s)
        base = [F.transform(F.filter(located(text, BASE[k]), valid(k)), place(k)) for k in KINDS]
        near = [F.transform(located(text, pattern), candidate(k)) for k, pattern in CANDIDATES]
        return F.struct(F.col("starts")[i].alias("at"), text.alias("text"), F.concat(*base).alias("base"), F.concat(*near).alias("candidates"))

    return rows.select("row", F.transform("texts", searched).alias("pieces"))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the least score for each kind."""

    trees: GBTClassificationModel
    thresholds: dict[int, float]

    def accepts(self, candidate: Column) -> Column:
        """Whether the trees take a candidate, as a column expression."""

        def walk(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            value = candidate[FEATURES[split.featureIndex()]]
            return F.when(value <= float(split.threshold()), walk(node.leftChild())).otherwise(walk(node.rightChild()))

        parts = [walk(tree._call_java("rootNode")) * weight for tree, weight in zip(self.trees.trees, self.trees.treeWeights)]
        margin = sum(parts[1:], parts[0])
        chance = 1 / (1 + F.exp(-2 * margin))
        least = F.lit(2.0)
        for kind, threshold in self.thresholds.items():
            least = F.when(candidate["kind"] == kind, threshold).otherwise(least)
        return chance >= least


def fit_span_model(docs: DataFrame, precision: float = 0.95, least_examples: int = 20) -> SpanModel | None:
    """Trees that tell candidates that are base spans from those that are not.

    They learn from the candidates of all documents.  Few differ in their features, so equal ones are
    counted and learned as one weighted example, however many documents there are.  The documents of
    one half fit the trees, those of the other set the threshold of each kind: the lowest score from
    which on at least ``precision`` of the candidates are base spans.  None if there are too few examples.
    """
    with_number = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9]{4}"))  # as every candidate has
    same = F.exists("base", lambda b: (b["kind"] == F.col("c.kind")) & (b["start"] == F.col("c.start")) & (b["end"] == F.col("c.end")))
    rows = find_spans(with_number).select("row.doc_id", F.explode("pieces").alias("p")).select("doc_id", "p.base", F.explode("p.candidates").alias("c"))
    rows = rows.select(*[f"c.{f}" for f in FEATURES], same.cast("double").alias("label"), (F.xxhash64("doc_id") % 2 == 0).alias("fitting"))
    rows = stored(rows.groupBy(*FEATURES, "label", "fitting").agg(F.count("*").cast("double").alias("n"))).coalesce(4)
    counts = {r["label"]: r["n"] for r in rows.where("fitting").groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) == 0 or sum(counts.values()) < least_examples:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=6, maxDepth=3, stepSize=0.3, seed=5, weightCol="n").fit(vectors.transform(rows.where("fitting")))
    scored = trees.transform(vectors.transform(rows.where("not fitting")))
    steps = scored.groupBy("kind", F.floor(vector_to_array("probability")[1] * 100).alias("step")).agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n"))
    good, seen, thresholds = {}, {}, {}
    for row in steps.orderBy(F.desc("step")).collect():
        kind = int(row["kind"])
        good[kind], seen[kind] = good.get(kind, 0) + row["good"], seen.get(kind, 0) + row["n"]
        if good[kind] >= precision * seen[kind]:
            thresholds[kind] = max(0.5, row["step"] / 100)
    return SpanModel(trees, thresholds)


def chosen_spans(piece: Column, model: SpanModel | None) -> Column:
    """The base spans of a piece and the candidates that the model adds.

    A candidate that overlaps a base span is not added, and of accepted candidates that overlap
    one another the first and longest stays.
    """
    if model is None:
        return piece["base"]
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = F.filter(piece["candidates"], lambda c: ~F.exists(piece["base"], lambda b: overlap(b, c)) & model.accepts(c))
    places = F.array_sort(F.array_distinct(F.transform(free, lambda c: F.struct(c["start"].alias("start"), (-c["end"]).alias("back"), c["kind"].cast("int").alias("kind")))))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")

    def take(kept: Column, c: Column) -> Column:
        span = F.struct(c["kind"].alias("kind"), c["start"].alias("start"), (-c["back"]).alias("end"))
        return F.when(F.exists(kept, lambda k: overlap(k, span)), kept).otherwise(F.concat(kept, F.array(span)))

    return F.concat(piece["base"], F.aggregate(places, none, take))


def personal_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Each row of ``docs`` as ``row``, its ``base`` spans, all ``spans``, and its ``redacted`` text.

    ``spans`` are the base spans with those that the model adds, in order of kind and place.
    Null and empty texts have no spans and stay as they are.
    """
    chosen = lambda p: F.struct(p["at"].alias("at"), p["text"].alias("text"), p["base"].alias("base"), chosen_spans(p, model).alias("spans"))
    found = find_spans(docs).select("row", F.transform("pieces", chosen).alias("pieces"))

    def placed(name: str) -> Column:
        moved = lambda at: lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + at).alias("start"), (s["end"] + at).alias("end"))
        return F.array_sort(F.flatten(F.transform("pieces", lambda p: F.transform(p[name], moved(p["at"])))))

    clean = F.array_join(F.transform("pieces", lambda p: redact(p["text"], p["spans"])), "")
    return found.select("row", placed("base").alias("base"), placed("spans").alias("spans"), F.when(F.col("row.text").isNotNull(), clean).alias("redacted"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets, like ``[email]``.

    Where spans overlap, they are replaced together, under the name of the first.
    """
    names = F.array(*[F.lit(k) for k in KINDS])
    sorted_spans = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = F.concat(state["out"], between, F.lit("["), names[s["kind"]], F.lit("]"))
        inside = s["start"] < state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(inside, state["out"]).otherwise(new).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(sorted_spans, start, replace, rest))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: counts and digest of the base spans, and all spans."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    found = personal_spans(docs, fit_span_model(docs))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("bigint")
    return found.select(
        "row.doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
    )
