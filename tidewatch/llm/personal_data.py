"""Personal data in texts: email addresses, IP addresses, card numbers and phone numbers.

Rules find what has a checkable form: a domain, a range, a check digit, a count of digits.
They miss what is written unusually, so broader patterns propose further spans, which may
overlap, and boosted trees judge them by their form and by what stands around them.

The trees learn from examples with known labels: addresses and numbers in unusual forms
against dates, amounts, codes and other look-alikes (FORMS), each with words before it. The
threshold is calibrated on examples kept from training: the mean probability there of
personal data is what certainty looks like.

Everything runs as column expressions on one pass over the texts, without a shuffle. Null texts
are empty. Rows with null or repeated ids are searched each on its own, other columns are kept.
"""

from __future__ import annotations

import random
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import saved

KINDS = ["email", "ip", "card", "phone"]

# A match can begin at the start of a run of its characters or where the last match ended. Saying so,
# and never giving a run back, keeps the time in proportion to the text's length.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
RULES = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE}

# Addresses with spelled-out signs or without a full domain, and any seven digits or more. Numbers are
# proposed with spaces and up to the next space, since one may follow another.
PROPOSALS = {
    "email": (r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]*+(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]++"
              r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)*+"),
    "spaced": r"[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "tight": r"[+(]{0,2}[0-9](?:[().-]{0,2}[0-9]){6,}+",
}
# Stands for each character that a rule has found, so that no proposal runs on into it.
_TAKEN = "\x01"

CONTEXT_CHARS = 24
_CUES = r"(?i)(mail|phone|tel|call|fax|mobile|contact|card|visa|account|ip|server|host)[^A-Za-z]{0,3}$"

# What the trees learn from: 9 stands for any digit and W for a word.
FORMS = {
    True: ["(999) 999-9999", "999-999-9999", "999.999.9999", "999 999 9999", "0999 9999999", "0099 99 9999999", "0999-9999999",
           "(0999) 999999", "9999.9999.9999.9999", "W [at] W [dot] org", "W.W(at)W.com", "W [at] W.net", "W99 (at) W (dot) de"],
    False: ["2099-09-29", "1999-2009", "29.09.2099", "9999999", "999999999", "9999999999", "999999999999", "9.9999999", "99.999999",
            "978-9-99-999999-9", "99 999 999", "9 999 999", "f9999999c", "W9999999999", "9.99.9999.99", "2099 2099 2099", "W@9.9.9", "W@W"],
}
_BEFORE = {True: ["call", "phone:", "tel.", "contact", "mobile", "mail"], False: ["order", "on", "about", "the", "value", "and", "see", "of"]}
_WORDS = ["anna", "river", "office", "info", "stone", "kim", "example", "market", "lee", "north"]
EXAMPLES_PER_FORM = 100
MIN_CERTAINTY = 0.9


def with_matches(df: DataFrame, name: str, text: str, pattern: str, needs: str = "") -> DataFrame:
    """Add an array of the pattern's matches in a text column: ``start``, ``end`` (code points, end
    exclusive), ``hit``, and the characters ``before`` and ``after`` it. Texts without the string
    ``needs`` have none, and are not searched."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    df = (df.withColumn("_hits", F.when(F.col(text).contains(needs), hits).otherwise(F.array().cast("array<string>")))
          .withColumn("_gaps", F.when(F.size("_hits") > 0, F.split(text, pattern, -1)).otherwise(F.array(F.lit("")))))
    n = F.size("_hits")
    parts = F.arrays_zip(F.col("_hits").alias("hit"), F.slice("_gaps", 1, n).alias("gap"), F.slice("_gaps", 2, n).alias("next"))
    kind = "struct<at: int, found: array<struct<start: int, end: int, hit: string, before: string, after: string>>>"

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        found = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit"),
                         F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
                         F.left(part["next"], F.lit(CONTEXT_CHARS)).alias("after"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(kind), step, lambda done: done["found"])
    return df.withColumn(name, found).drop("_hits", "_gaps")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        value = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(value > 9, value - 9).otherwise(value)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = _digits(hit)
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return {"email": F.lit(True), "ip": hit.rlike(rf"^{part}(?:\.{part}){{3}}$"),
            "card": F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False),
            "phone": F.length(digits).between(8, 15)}[kind]


def _valid_spans(kind: str) -> Column:
    return F.transform(F.filter(f"_{kind}", lambda m: _valid(kind, m["hit"])),
                       lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def _features(p: Column) -> dict[str, Column]:
    """What the trees see of a proposal. Digits' values are left out, since the rules check them."""
    hit = p["hit"]
    number = lambda condition: condition.cast("double")
    count = lambda pattern: F.length(F.regexp_replace(hit, f"[^{pattern}]", "")).cast("double")
    return {
        "length": F.length(hit).cast("double"), "digits": count("0-9"), "letters": count("A-Za-z"), "dots": count("."),
        "dashes": count("-"), "spaces": count(r"\x20"), "brackets": count(r"()\[\]"), "plus": number(hit.startswith("+")),
        "at": number(hit.contains("@")), "spelled": number(hit.rlike(r"[\[(]at[\])]")),
        "year": number(hit.rlike(r"^(19|20)[0-9]{2}([^0-9]|$)|[^0-9](19|20)[0-9]{2}$")),
        "first": F.length(F.regexp_extract(hit, "[0-9]+", 0)).cast("double"),
        "last": F.length(F.regexp_extract(hit, "[0-9]+$", 0)).cast("double"), "word_before": number(p["before"].rlike(r"[\p{L}0-9_=\"#/]$")),
        "word_after": number(p["after"].rlike(r"^[\p{L}0-9_=\"#/]")), "cue": number(p["before"].rlike(_CUES)),
    }


def find_by_rule(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base``: the spans that the rules find, as ``kind, start, end``, by kind and start."""
    df = df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    found = []
    for kind, pattern in RULES.items():
        df = with_matches(df, f"_{kind}", "_text", pattern, {"email": "@", "phone": "+"}.get(kind, ""))
        found.append(_valid_spans(kind))
    return df.withColumn("base", F.concat(*found)).drop("_text", *(f"_{kind}" for kind in RULES))


def with_proposals(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` and ``proposals``, the matches of the broader patterns in what the rules left.
    Proposals of different patterns may overlap."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def step(done: Column, s: Column) -> Column:
        hidden = F.repeat(F.lit(_TAKEN), F.greatest(s["end"] - F.greatest(s["start"], done["at"]), F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(
            done["parts"], F.array(F.substring(whole, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))), hidden)).alias("parts"))

    by_start = F.array_sort(F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.array().alias("parts")).cast("struct<at: int, parts: array<string>>")
    left = F.aggregate(by_start, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(whole, done["at"] + 1, F.length(whole))))
    df = find_by_rule(df, text).withColumn("_left", F.when(F.size("base") > 0, left).otherwise(whole))
    for name, pattern in PROPOSALS.items():
        df = with_matches(df, f"_{name}", "_left", pattern)
    names = [f"_{name}" for name in PROPOSALS]
    return df.withColumn("proposals", F.array_distinct(F.concat(*names))).drop("_left", *names)


class ProposalJudge:
    """Boosted trees as a column expression. Without ``trees`` nothing is accepted."""

    def __init__(self, trees: list[tuple[float, list[str]]], certain: float):
        self.trees = trees
        self.certain = certain

    def accepts(self, proposal: Column) -> Column:
        if not self.trees:
            return F.lit(False)
        features = list(_features(proposal).values())
        margin = sum((F.lit(weight) * _tree(iter(lines), features) for weight, lines in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin)) >= MIN_CERTAINTY * self.certain


def _tree(lines, features: list[Column]) -> Column:
    """One printed tree as nested conditions."""
    line = next(lines)
    if line.startswith("Predict"):
        return F.lit(float(line.split()[-1]))
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, features)
    next(lines)
    return F.when(features[int(feature)] <= float(limit), low).otherwise(_tree(lines, features))


def labelled_examples() -> list[tuple[str, str, bool]]:
    """Texts with one value each, the value, and whether it is personal data."""
    rng, rows = random.Random(7), []
    for label, forms in FORMS.items():
        for form in forms:
            for _ in range(EXAMPLES_PER_FORM):
                value = re.sub("[9W]", lambda m: rng.choice(_WORDS) if m[0] == "W" else str(rng.randrange(10)), form)
                # One of five stands after words that are usual for the other label.
                before = rng.choice(_BEFORE[label == (rng.random() < 0.8)])
                rows.append((f"{before} {value}{rng.choice(['', '.', ', ', ' and'])}", value, label))
    return rows


def one_per_proposal(found: DataFrame, *columns: str) -> DataFrame:
    """The given columns and one proposal, ``p``, in each row."""
    # Rows without proposals are dropped afterwards. A plain explode has Spark test for them first, in a filter
    # that repeats the whole search many times over.
    return found.select(*columns, F.explode_outer("proposals").alias("p")).where("p IS NOT NULL")


def learn_judge(spark: SparkSession) -> ProposalJudge:
    """Fit the trees on the proposals in the labelled examples. Parts of a value are no personal data."""
    examples = spark.createDataFrame(labelled_examples(), "text string, value string, label boolean")
    rows = one_per_proposal(with_proposals(examples), "value", "label")
    features = _features(F.col("p"))
    rows = rows.select((F.col("label") & (F.col("p.hit") == F.col("value"))).cast("double").alias("label"),
                       *[c.alias(n) for n, c in features.items()], (F.crc32(F.col("value").cast("binary")) % 4 == 0).alias("apart"))
    rows = saved(VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("label", "features", "apart"))
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(rows.where("not apart"))
    certain = (model.transform(rows.where("apart and label = 1"))
               .agg(F.avg(vector_to_array("probability")[1])).first()[0])
    printed = re.split(r"Tree \d+ \(weight (\S+)\):", model.toDebugString)[1:]
    return ProposalJudge([(float(weight), [line.strip() for line in tree.strip().splitlines()])
                          for weight, tree in zip(printed[::2], printed[1::2])], certain)


def _kind_of(proposal: Column) -> Column:
    """The kind that a proposal's form is nearest to."""
    digits = F.length(_digits(proposal["hit"]))
    return (F.when(proposal["hit"].rlike("[A-Za-z]"), "email").when(proposal["hit"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when((digits >= 13) & ~proposal["hit"].startswith("+"), "card").otherwise("phone"))


def find_personal_data(documents: DataFrame, judge: ProposalJudge) -> DataFrame:
    """Add ``base``, the spans found by rule, and ``spans``, those and the accepted proposals,
    both as ``kind, start, end`` in code points, by kind and start."""
    more = F.transform(F.filter("proposals", judge.accepts), lambda p: F.struct(
        _kind_of(p).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    key = lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    ordered = F.transform(F.array_sort(F.transform(F.concat("base", "_more"), key)),
                          lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (with_proposals(documents).withColumn("_more", more)
            .withColumn("spans", F.when(F.size("_more") == 0, F.col("base")).otherwise(ordered)).drop("proposals", "_more"))


def redact(documents: DataFrame, judge: ProposalJudge) -> DataFrame:
    """Put a mark such as ``[EMAIL]`` in place of each span of personal data in ``text``. Spans that
    overlap share the first one's mark."""
    kind = "struct<at: int, parts: array<string>>"
    text = F.col("text")

    def step(done: Column, s: Column) -> Column:
        mark = F.when(s["start"] >= done["at"], F.array(
            F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["parts"], F.coalesce(mark, F.array().cast("array<string>"))).alias("parts"))

    by_start = F.array_sort(F.transform("_row.spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    clean = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.array().alias("parts")).cast(kind), step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    columns = documents.columns
    row = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_own"))
    found = find_personal_data(row, judge).select("_own", "text", F.struct("spans").alias("_row"))
    return (found.withColumn("_clean", F.when(F.size("_row.spans") > 0, clean).otherwise(text))
            .select(*[F.col("_clean").alias("text") if c == "text" else F.col(f"_own.`{c}`") for c in columns]))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark, sf_dir: str) -> DataFrame:
    """Where personal data stands in each document, and how much of it the rules found."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, learn_judge(spark))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
