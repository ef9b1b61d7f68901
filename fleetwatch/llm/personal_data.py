"""Find personal data by weak supervision, with DataFrame operations alone.

Patterns propose spans: email, ip, card and phone by base rules, wider forms of
these four, and social security numbers, bank accounts and secrets such as
access keys. Four labelers vote on every span (yes, no, or no opinion):

* form: the value passes the checks of its kind (parts of an address, checksum, number of digits);
* gazetteer: a known top-level domain, calling code, card issuer, public network or key prefix;
* context: a cue word such as "mail", "call" or "card" stands shortly before it;
* edges: it stands free, not inside a longer word or number.

Expectation-maximisation over the counts of vote patterns, of which there are at
most 81 for each kind, estimates how reliable each labeler is. Its probabilities are the
labels for the final classifier, naive Bayes over what a span looks like: its shape, its
length, the word before it and the characters around it. The classifier decides about spans outside
the base rules. Spans that meet the base rules always stay.
"""

from __future__ import annotations

import functools
import json
import math
import operator
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.shared_files import checkpointed

#: Kinds with base rules, and all kinds in the order of results.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")
LABELERS = ("form", "gazetteer", "context", "edges")

# The look-behinds and possessive loops change no match; they keep long runs linear.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Prefixes by which services mark their keys and tokens, with what follows them.
KEYS = "|".join((
    "(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])", "AIza[0-9A-Za-z_-]{35}", "gh[oprsu]_[0-9A-Za-z]{36,}+", "github_pat_[0-9A-Za-z_]{22,}+",
    "glpat-[0-9A-Za-z_-]{20,}+", "npm_[0-9A-Za-z]{36}", "xox[abeoprs]-[0-9A-Za-z-]{10,}+", "[rs]k_(?:live|test)_[0-9A-Za-z]{10,}+", "sk-[0-9A-Za-z_-]{20,}+",
    r"eyJ[0-9A-Za-z_-]{8,}+\.[0-9A-Za-z_-]{8,}+\.[0-9A-Za-z_-]{8,}+",
))
#: Forms outside the base rules that people also use.
WIDER = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])",
    "phone": r"(?<![0-9+.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}|00[1-9][0-9 ()-]{7,17}[0-9])(?![0-9])",
    "ssn": r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "secret": rf"(?<![0-9A-Za-z_/+-])(?:{KEYS}|(?i:pass(?:word|wd|phrase)|pwd|(?:api|access|secret|private)[_ -]?key|(?:access|auth|api|bearer)[_ -]?token|client[_ -]?secret)[\"']?+ ?[:=] ?[\"']?+[^\s\"']{{8,}}+)"
    "|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
}
#: Of these strings each text with a wider form contains one; looking for them is faster than the pattern.
SIGNS = {
    "email": ("at)", "at]"), "ip": (":",), "phone": ("-", "00"), "ssn": ("-",), "iban": ("",),
    "secret": ("AKIA", "ASIA", "AIza", "eyJ", "_", "-", ":", "="),
}
CUES = {
    "email": "mail|contact|write|reply",
    "ip": r"\bip\b|address|host|server|login",
    "card": "card|visa|credit|payment",
    "phone": r"phone|call|\btel|mobile|fax|contact",
    "ssn": r"social|security|\bssn\b|tax",
    "iban": r"iban|account|bank|transfer",
    "secret": r"key|token|secret|password|credential|login",
}
#: What the gazetteer knows. For kinds that are not here it has no opinion.
GAZETTEER = {
    # generic top-level domains; all of two letters belong to countries
    "email": r"(?i)(\.|dot[\])] ?)(com|org|net|edu|gov|mil|int|info|biz|name|pro|aero|asia|cat|coop|jobs|mobi|museum|post|tel|travel|app|dev|[a-z]{2})$",
    # networks that are not reserved for private, local, test or multicast use
    "ip": r"^(?!0+\.|10\.|127\.|100\.(6[4-9]|[7-9][0-9]|1[01][0-9]|12[0-7])\.|169\.254\.|172\.(1[6-9]|2[0-9]|3[01])\.|192\.(168|0\.[02]|88\.99)\.|198\.(1[89]|51\.100)\.|203\.0\.113\.|22[4-9]\.|2[3-5][0-9]\.)([0-9]+\.|[23][0-9A-Fa-f]{3}:)",
    # first digits of the card networks
    "card": r"^(4|5[0-8]|6[0-9]|2[2-7]|3[04-9])",
    # assigned calling codes; numbers without one are national
    "phone": r"^(\+|00)(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|21[1-368]|2[2-6][0-9]|29[0179]|3[57][0-9]|38[0-35-79]|42[013]|50[0-9]|59[0-9]|6[789][0-9]|8[05][0-9]|8[78][0-9]|9[679][0-9])|^[(1-9]",
    "secret": f"^({KEYS}|-----BEGIN)",
}
#: The classifier looks at this many features of a span; the values of each fall into so many buckets.
FEATURES, BUCKETS = 5, 256


def _positions(sizes: Column) -> Column:
    """The sum of ``sizes`` before each entry. Full blocks are set aside, so that an entry never copies all before it."""
    block = 512
    longs = F.array().cast("array<bigint>")
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<array<bigint>>").alias("blocks"), longs.alias("last"))

    def step(a: Column, x: Column) -> Column:
        full = F.size(a["last"]) == block
        return F.struct(
            (a["sum"] + x).alias("sum"), F.when(full, F.concat(a["blocks"], F.array(a["last"]))).otherwise(a["blocks"]).alias("blocks"),
            F.concat(F.when(full, longs).otherwise(a["last"]), F.array(a["sum"])).alias("last"),
        )

    return F.aggregate(sizes, start, step, lambda a: F.concat(F.flatten(a["blocks"]), a["last"]))


def _matches(text: Column, pattern: str, may_match: Column) -> Column:
    """Leftmost matches with the size of the gap before each and its surroundings; none where ``may_match`` is false.

    What ``split`` leaves between the matches gives the gaps.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    slim = F.transform(between, lambda x: F.struct(F.length(x).cast("long").alias("gap"), F.lower(F.right(x, F.lit(40))).alias("before"), F.left(x, F.lit(1)).alias("next")))
    joined = F.filter(F.arrays_zip(found.alias("value"), slim.alias("at"), F.slice(slim, 2, 1 << 30).alias("after")), lambda x: x["value"].isNotNull())
    matches = F.transform(joined, lambda x: F.struct(x["value"].alias("value"), x["at"]["gap"].alias("gap"), x["at"]["before"].alias("before"), x["after"]["next"].alias("after")))
    return F.when(may_match, matches).otherwise(F.array().cast("array<struct<value:string,gap:bigint,before:string,after:string>>"))


def _voter(kind: str, base: bool):
    return lambda m: _votes(kind, m, base)


def _valid_account(value: Column) -> Column:
    """Whether a bank account number, its first four characters put last, leaves 1 when divided by 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.left(plain, F.lit(4)))
    number = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + number(c)) % 97
    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), step) == 1


def _features(kind: str, m: Column) -> Column:
    """The bucket of each feature of a span. The first feature has one bucket only: how common true spans of the kind are."""
    shape = F.regexp_replace(F.regexp_replace(m["value"], "\\p{L}+", "a"), "[0-9]", "9")
    values = F.left(shape, F.lit(40)), F.length(m["value"]), F.regexp_extract(m["before"], "(\\p{L}+)[^\\p{L}]*$", 1), F.concat(F.right(m["before"], F.lit(1)), F.lit("_"), m["after"])
    first = KINDS.index(kind) * FEATURES * BUCKETS
    return F.array(F.lit(first), *((first + i * BUCKETS + F.pmod(F.xxhash64(v), F.lit(BUCKETS))).cast("int") for i, v in enumerate(values, 1)))


def _votes(kind: str, m: Column, base: bool) -> Column:
    """A span with its place, votes (1 yes, 0 no, null no opinion) and features."""
    digits = F.regexp_replace(F.regexp_replace(m["value"], "^00", ""), "[^0-9]", "") if kind == "phone" and not base else F.regexp_replace(m["value"], "[^0-9]", "")
    part = "0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
    form = {
        "email": lambda: F.lit(True),
        "ip": lambda: m["value"].rlike(rf"^{part}\.{part}\.{part}\.{part}$" if base else "[0-9].*:.*:.*:"),
        "card": lambda: F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": lambda: F.length(digits).between(9, 15),
        "ssn": lambda: m["value"].rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
        "iban": lambda: _valid_account(m["value"]),
        "secret": lambda: m["value"].rlike(f"^(?:{KEYS}|-----BEGIN)|[:=].*[0-9]"),
    }[kind]()
    free = ~m["before"].rlike("[\\p{L}0-9]$") & ~m["after"].rlike("^[\\p{L}0-9]")
    bit = lambda c: c.cast("int")
    return F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"),
        (form if base else F.lit(False)).alias("base"),
        bit(form).alias("form"), (bit(m["value"].rlike(GAZETTEER[kind])) if kind in GAZETTEER else F.lit(None).cast("int")).alias("gazetteer"),
        F.when(m["before"].rlike(CUES[kind]), 1).alias("context"), bit(free).alias("edges"), _features(kind, m).alias("features"),
    )


def with_candidates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``__candidates``: every proposed span, by kind as in KINDS, then base before wider forms, then start."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digit = text.rlike("[0-9]")
    may = {"email": F.contains(text, F.lit("@")), "ip": digit & F.contains(text, F.lit(".")), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": F.contains(text, F.lit("+"))}
    sources = [(f"__{k}", k, True, _matches(text, BASE[k], may[k])) for k in BASE_KINDS]
    signs = lambda kind: functools.reduce(operator.or_, (F.contains(text, F.lit(sign)) for sign in SIGNS[kind]))
    more = {"email": F.lit(True), "ip": text.rlike(":[0-9A-Fa-f]{0,4}:")}
    sources += [(f"__wider_{k}", k, False, _matches(text, p, signs(k) & more.get(k, digit) & text.rlike(p))) for k, p in WIDER.items()]
    found = documents.select("*", *(c.alias(n) for n, _, _, c in sources))
    parts = []
    for name, kind, base, _ in sorted(sources, key=lambda s: KINDS.index(s[1])):
        m = F.col(name)
        before = _positions(F.transform(m, lambda x: x["gap"] + F.length(x["value"])))
        placed = F.transform(F.arrays_zip(m.alias("m"), before.alias("p")), lambda x: F.struct(x["m"]["value"].alias("value"), (x["p"] + x["m"]["gap"]).alias("start"), x["m"]["before"].alias("before"), x["m"]["after"].alias("after")))
        parts.append(F.when(F.size(m) > 0, F.transform(placed, _voter(kind, base))))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,base:boolean,form:int,gazetteer:int,context:int,edges:int,features:array<int>>>")
    return found.withColumn("__candidates", F.concat(*(F.coalesce(p, empty) for p in parts))).drop(*(s[0] for s in sources))


def reliabilities(patterns: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Expectation-maximisation: the probability that spans with each vote pattern are personal data.

    A pattern is (kind, vote, ...). Each labeler has, over all kinds, a chance to
    vote yes on true and on false spans; each kind has its share of true spans.
    Starts from the majority of votes.
    """
    truth = {p: (1 + sum(v == 1 for v in p[1:])) / (2 + sum(v is not None for v in p[1:])) for p in patterns}
    for _ in range(rounds):
        yes, total, kinds = defaultdict(lambda: 1.0), defaultdict(lambda: 2.0), defaultdict(lambda: [1.0, 2.0])
        for p, n in patterns.items():
            kinds[p[0]][0] += n * truth[p]
            kinds[p[0]][1] += n
            for i, v in enumerate(p[1:]):
                if v is not None:
                    for side, share in ((True, truth[p]), (False, 1 - truth[p])):
                        yes[i, side] += n * share * v
                        total[i, side] += n * share
        for p in patterns:
            odds = math.log(kinds[p[0]][0] / (kinds[p[0]][1] - kinds[p[0]][0]))
            for i, v in enumerate(p[1:]):
                if v is not None:
                    a, b = (yes[i, side] / total[i, side] for side in (True, False))
                    if a < b:  # a labeler is never taken to vote against the truth
                        continue
                    odds += math.log(a / b) if v else math.log((1 - a) / (1 - b))
            truth[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def fit_classifier(documents: DataFrame) -> list[float]:
    """The weight of each bucket of each feature: how much it raises the log odds that a span is personal data.

    Learns from the spans of all documents. They are counted by votes and features first, then by votes and bucket,
    so that no text is read twice and only counts reach the driver.
    """
    votes = ["kind", *LABELERS]
    # an inner explode would add a filter that finds all candidates a second time
    spans = with_candidates(documents.select("text")).select(F.explode_outer("__candidates").alias("c")).where("c is not null")
    alike = checkpointed(spans.groupBy(*(F.col("c")[v].alias(v) for v in (*votes, "features"))).count())
    counted = alike.select(*votes, "count", F.explode("features").alias("bucket")).groupBy(*votes, "bucket").agg(F.sum("count").alias("count"))
    priors = {KINDS.index(k) * FEATURES * BUCKETS for k in KINDS}
    patterns = {tuple(r[v] for v in votes): r["count"] for r in counted.where(F.col("bucket").isin(priors)).collect()}
    truth = {"".join("-" if v is None else str(v) for v in p): share for p, share in reliabilities(patterns).items()}
    share = F.from_json(F.lit(json.dumps(truth)), "map<string,double>")[F.concat(*(F.coalesce(F.col(v).cast("string"), F.lit("-")) for v in votes))]
    sums = {r["bucket"]: (r["true"], r["all"]) for r in counted.groupBy("bucket").agg(F.sum(share * F.col("count")).alias("true"), F.sum("count").alias("all")).collect()}
    odds = lambda p: math.log(p / (1 - p))
    weights = [0.0] * (len(KINDS) * FEATURES * BUCKETS)
    for bucket, (true, number) in sums.items():
        prior = bucket - bucket % (FEATURES * BUCKETS)
        usual = (sums[prior][0] + 1) / (sums[prior][1] + 2)
        # rare values say little: each counts as if seen ten times more among usual spans
        weights[bucket] = odds(usual) if bucket == prior else odds((true + 10 * usual) / (number + 10)) - odds(usual)
    return weights


def find_personal_data(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """``documents`` with ``spans``: arrays of (kind, start, end, base) by kind, then start.

    Positions count characters; ``end`` is exclusive. A span outside the base rules
    is added where the classifier gives it ``least`` probability, its form holds, and no base
    span of its kind overlaps it. Null and empty texts have no spans. Other columns stay, but for one named spans.
    """
    weights = F.split(F.lit(",".join(f"{w:.3f}" for w in fit_classifier(documents))), ",").cast("array<double>")

    def accepted(c: Column) -> Column:
        score = F.aggregate(c["features"], F.lit(0.0), lambda total, bucket: total + F.get(weights, bucket))
        return (score >= math.log(least / (1 - least))) & (c["form"] == 1)

    slim = lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), c["base"].alias("base"))
    found = with_candidates(documents)
    base = F.filter("__candidates", lambda c: c["base"])
    free = lambda c: ~F.exists(base, lambda b: (b["kind"] == c["kind"]) & (b["start"] < c["end"]) & (c["start"] < b["end"]))
    more = F.filter("__candidates", lambda c: ~c["base"] & accepted(c) & free(c))
    number = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    ordered = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda c: F.struct(number(c["kind"]), c["start"], slim(c).alias("s")))), lambda x: x["s"])
    spans = F.when(F.size(more) == 0, F.transform(base, slim)).otherwise(ordered(F.concat(base, more)))
    return found.withColumn("spans", spans).drop("__candidates")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind in brackets, such as [email].

    Of spans that overlap, the later one is replaced as far as it is still there. ``n_chars`` follows where the
    table has it; other columns stay.
    """
    others = F.struct(F.lit(0).alias("__none"), *(c for c in documents.columns if c != "text"))  # whatever their names
    found = find_personal_data(documents.select("text", others.alias("__others")))
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    step = lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["end"] <= a["at"], a["parts"]).otherwise(F.concat(a["parts"], F.array(
            F.substring("text", (a["at"] + 1).cast("int"), F.greatest(s["start"] - a["at"], F.lit(0)).cast("int")), F.concat(F.lit("["), s["kind"], F.lit("]")),
        ))).alias("parts"),
    )
    whole = F.aggregate(by_start, start, step, lambda a: F.concat(F.array_join(a["parts"], ""), F.substring("text", (a["at"] + 1).cast("int"), F.length("text"))))
    found = found.withColumn("text", F.when(F.size("spans") > 0, whole).otherwise(F.col("text")))
    columns = {c: F.col("__others")[c] for c in documents.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("spans") > 0, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return found.select(*(columns[c].alias(c) for c in documents.columns))
