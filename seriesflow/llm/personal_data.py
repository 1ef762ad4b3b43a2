"""Personal data in texts: patterns propose spans, labelers vote on them, and a classifier learns from the votes' likeliest truth.

Everything that touches texts is Spark SQL. The driver sees one count for each
combination of votes, and one for each value of a few span features.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.session import stored

#: What base spans look like, in the order in which kinds are listed. Possessive repeats and the tests of what
#: stands before keep the search linear in a long run of letters or digits; they match what plain repeats match.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Spans that are personal data only if the classifier says so.
MORE = {
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{24,}+",
    "local_phone": r"(?<![0-9+()-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "number": r"(?<![0-9.])[0-9]{13,19}+(?![0-9])",
}
KINDS = [*BASE, *MORE]
#: Words that often stand before each kind.
CUES = {"secret": "token|key|secret|passw|auth|bearer", "local_phone": "tel|phone|call|fax|mobil", "id_number": "ssn|social|security|id|tax", "number": "card|visa|master|amex|account|konto|iban|cuenta|carte"}
#: First digits of payment cards' issuers.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
BEFORE = 24


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.split(F.reverse(digits), "")
    twice = lambda x, k: F.when(k % 2 == 0, x.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), x.cast("int") + 1))
    return F.aggregate(F.transform(each, twice), F.lit(0), lambda a, b: a + b) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def _found(text: Column, kind: str, pattern: str) -> Column:
    """The pattern's leftmost matches as (start, rank, end, kind, value, before); positions count code points.

    The pieces between matches and the matches themselves give the positions.
    """
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    span = "struct<start:int,rank:int,end:int,kind:string,value:string,before:string>"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["value"])
        new = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"), F.lower(F.substring(text, F.greatest(start - BEFORE, F.lit(0)) + 1, F.least(start, F.lit(BEFORE)))).alias("before"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(part["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(new))).cast(f"array<{span}>").alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    spans = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), F.filter(spans, lambda x: _valid(kind, x["value"]))).otherwise(F.array().cast(f"array<{span}>"))


def proposed(text: Column) -> Column:
    """All spans that may be personal data, by start, then kind."""
    return F.array_sort(F.concat(*(_found(text, kind, pattern) for kind, pattern in (BASE | MORE).items())))


def _votes(span: Column) -> list[Column]:
    """1 for, -1 against, 0 no opinion: its pattern's checks, lists of known beginnings, the words before it, and how it is set off."""
    value, kind, digits = span["value"], span["kind"], _digits(span["value"])
    form = F.when(kind == "number", F.when(_luhn(digits), 1).otherwise(-1)).when(kind == "secret", F.when(value.rlike("^(?:[0-9a-f]{24,}|[0-9A-F]{24,})$") | value.rlike("[a-z].*[A-Z].*[0-9]|[0-9].*[A-Z].*[a-z]"), 1).otherwise(-1)).otherwise(0)
    known = F.when(kind == "number", F.when(digits.rlike(ISSUERS), 1).otherwise(-1)).when(kind == "id_number", F.when(value.rlike("^(000|666|9)|-00-|-0000$"), -1).otherwise(1)).when(kind == "local_phone", F.when(digits.rlike("^[01]"), -1).otherwise(1)).when(kind == "secret", F.when(value.rlike("^(sk|pk|ghp|AKIA|eyJ)"), 1).otherwise(0)).otherwise(0)
    cue = F.lit(0)
    for name, cues in CUES.items():
        cue = F.when(kind == name, F.when(span["before"].rlike(cues), 1).otherwise(F.when(span["before"].rlike("http|www|/$"), -1).otherwise(0))).otherwise(cue)
    apart = F.when(span["before"].rlike(r"(^|[\s\"'(=:])$"), 1).otherwise(-1)
    return [form.cast("int"), known.cast("int"), cue.cast("int"), apart.cast("int")]


def _features(span: Column) -> Column:
    """What the final classifier sees of a span: its length, make-up and the character before, and its kind alone."""
    value, size = span["value"], F.length(span["value"])
    shape = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), "[a-z]+", "a"), "[A-Z]+", "A"), " ", "_")
    seen = {
        "length": F.least(size, F.lit(64)).cast("string"),
        "shape": F.when(F.length(shape) > 8, "mixed").otherwise(shape),
        "digits": F.floor(10 * F.length(_digits(value)) / size).cast("string"),
        "before": F.regexp_extract(span["before"], r"([\"'=:(\s]?)$", 1),
        "all": F.lit(""),
    }
    return F.array(*(F.concat_ws("|", span["kind"], F.lit(name), x) for name, x in seen.items()))


def reliabilities(patterns: dict[tuple, int], rounds: int = 100) -> dict[tuple, float]:
    """By expectation-maximisation, how likely each (kind, votes...) is personal data.

    Two classes for each kind; given the class, labelers vote independently. The start trusts the majority.
    """
    belief = {x: 1 / (1 + math.exp(-sum(x[1:]))) for x in patterns}
    for _ in range(rounds):
        log = {x: [0.0, 0.0] for x in patterns}
        for kind in {x[0] for x in patterns}:
            own = [x for x in patterns if x[0] == kind]
            weight = [[patterns[x] * (1 - belief[x]), patterns[x] * belief[x]] for x in own]
            for k in (0, 1):
                total = sum(w[k] for w in weight)
                for x in own:
                    log[x][k] = math.log(total + 1)
                    for j, vote in enumerate(x[1:], 1):
                        prior = 3.0 if vote == 2 * k - 1 else 1.0  # a vote is likelier right than wrong
                        log[x][k] += math.log((sum(w[k] for w, y in zip(weight, own, strict=True) if y[j] == vote) + prior) / (total + 5))
        belief = {x: 1 / (1 + math.exp(min(a - b, 700.0))) for x, (a, b) in log.items()}
    return belief


def fit(spans: DataFrame) -> dict[str, float]:
    """Log odds of span features, learned from the labelers' likeliest truth.

    ``spans`` has a column ``span``, one row for each proposed span beyond the base ones.
    """
    votes = ["kind", "form", "known", "cue", "apart"]
    voted = stored(spans.select(F.col("span.kind").alias("kind"), *(v.alias(name) for name, v in zip(votes[1:], _votes(F.col("span")), strict=True)), _features(F.col("span")).alias("features")), "votes")
    belief = reliabilities({tuple(x)[:5]: x["n"] for x in voted.groupBy(*votes).agg(F.count("*").alias("n")).collect()})
    if not belief:
        return {}
    likely = F.create_map(*(F.lit(y) for x, p in belief.items() for y in ("|".join(map(str, x)), p)))
    rows = voted.select("features", F.element_at(likely, F.concat_ws("|", *votes)).alias("belief"))
    sums = rows.select("belief", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("belief").alias("yes"), F.sum(1 - F.col("belief")).alias("no")).collect()
    every = {x["feature"].split("|")[0]: x for x in sums if x["feature"].endswith("|all|")}
    weights = {}
    for x in sums:
        kind = every[x["feature"].split("|")[0]]
        weights[x["feature"]] = math.log((x["yes"] + 0.5) / (x["no"] + 0.5)) - (0 if x is kind else math.log((kind["yes"] + 0.5) / (kind["no"] + 0.5)))
    return weights


def accepted(spans: Column, weights: dict[str, float]) -> Column:
    """The base spans, and those others that the classifier holds for personal data."""
    base = lambda x: x["rank"] < len(BASE)
    if not weights:
        return F.filter(spans, base)
    table = F.create_map(*(F.lit(y) for x in weights.items() for y in x))
    odds = lambda x: F.aggregate(_features(x), F.lit(0.0), lambda a, f: a + F.coalesce(F.try_element_at(table, f), F.lit(0.0)))
    return F.filter(spans, lambda x: base(x) | (odds(x) > 0))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    Returns for each row ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (base spans: patterns with checked
    numbers), ``base_sha256`` (of their kind:start:end list, by start, then kind) and ``spans``, the same list with the spans
    that the classifier adds. Positions count code points, the end is exclusive. A null text has no spans.
    """
    found = stored(docs.select("doc_id", proposed(F.coalesce("text", F.lit(""))).alias("found")), "proposed")
    weights = fit(found.select(F.explode(F.filter("found", lambda x: x["rank"] >= len(BASE))).alias("span")))
    base = F.filter("found", lambda x: x["rank"] < len(BASE))
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(accepted(F.col("found"), weights)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with a mark such as [EMAIL] in place of each span; of spans that overlap, the first gives the mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] < state["at"], F.array().cast("array<string>")).otherwise(F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], new).alias("parts"))

    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by a mark; a null text stays null. All other columns stay as they are."""
    spans = proposed(F.coalesce("text", F.lit("")))
    more = docs.select(F.explode(F.filter(spans, lambda x: x["rank"] >= len(BASE))).alias("span"))
    weights = fit(more)
    row = docs.select(F.struct("*").alias("row"), F.explode(F.array(spans)).alias("found"))
    return row.select(F.col("row").withField("text", redacted(F.col("row.text"), accepted(F.col("found"), weights))).alias("row")).select("row.*")
