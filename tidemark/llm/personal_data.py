"""Personal data and credentials in texts, found by patterns and a weakly supervised span classifier.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed patterns. Credentials do not:
any long run of letters and digits may be one. Three labelers vote on such candidates (its shape, a word
list just before it, an assignment around it). Expectation-maximisation estimates how reliable each labeler is
from how often their votes agree, and a logistic span classifier is fitted to the resulting
probabilities. All corpus work is done by DataFrame expressions; only the counts of vote patterns, at most
``2**6`` rows, reach the driver.

Null texts count as empty. Offsets are in code points, ends exclusive. Input columns are kept; a column
named ``personal_data`` is replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind: string, start: long, end: long>"
MATCH = "struct<start: long, end: long, value: string, before: string>"
MARK, OTHER = "\x01", "\x02"
KINDS = ["email", "ip", "card", "phone", "secret"]

#: A match starts where its run of characters does, or where the match before it ended. With possessive
#: repetition, each text is then read in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"  # shorter runs of digits are no card numbers
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"  # the digit may stand anywhere

#: Words that announce a credential.
CREDENTIAL_WORDS = ["token", "key", "secret", "password", "passwd", "pwd", "credential", "bearer"]
LABELERS = {
    "shape": lambda m: m["value"].rlike(r"^(?:[0-9a-f]{24,}|[0-9A-F]{24,}|(?=.*[0-9].*[0-9].*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]{20,})$"),
    "gazetteer": lambda m: m["before"].rlike(r"(?i)(?:" + "|".join(CREDENTIAL_WORDS) + r")[^A-Za-z0-9]{0,6}$"),
    "context": lambda m: m["before"].rlike(r"[=:]\s*[\"']?$"),
}
FEATURES = {
    **LABELERS,
    "long": lambda m: F.length(m["value"]) >= 32,
    "one_word": lambda m: ~m["value"].rlike("[_-]"),
    "quoted": lambda m: m["before"].rlike("[\"']$"),
}


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, each with the characters before it."""
    parts = F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK)  # every second part is a match
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), F.array().cast(f"array<{MATCH}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        one = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), state["before"].alias("before"))
        found = F.when(state["inside"], F.concat(state["found"], F.array(one))).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), F.substring(part, -24, 24).alias("before"), found.alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def passes_luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0)))) % 10 == 0


def plain_text(text: Column) -> Column:
    """The text without the character that marks matches; offsets stay as they are."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit(OTHER))


def pattern_spans(text: Column) -> list[Column]:
    """The spans of each kind with a fixed pattern."""
    digits = lambda m: F.regexp_replace(m["value"], "[^0-9]", "")
    in_range = lambda m: F.forall(F.split(m["value"], r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        F.split(m["value"], r"\."), lambda p: F.coalesce(F.try_to_number(F.right(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255
    )
    rules = [
        ("email", EMAIL, text.contains("@"), lambda m: F.lit(True)),
        ("ip", IP, text.contains("."), in_range),
        ("card", CARD, F.lit(True), lambda m: F.length(digits(m)).between(16, 19) & passes_luhn(digits(m))),
        ("phone", PHONE, text.contains("+"), lambda m: F.length(digits(m)).between(8, 15)),
    ]
    return [spans(kind, F.when(possible, F.filter(matches(text, pattern), check))) for kind, pattern, possible, check in rules]


def spans(kind: str, found: Column) -> Column:
    named = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.coalesce(named, F.array().cast(f"array<{SPAN}>"))


def reliabilities(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a candidate with these votes is a credential, by expectation-maximisation."""
    n, total = len(next(iter(votes))), sum(votes.values())
    prior, yes, no = 0.5, [0.8] * n, [0.2] * n  # share of credentials, and of votes for each kind of candidate
    chance = {}
    for _ in range(rounds):
        for v in votes:
            p = prior * math.prod(yes[i] if x else 1 - yes[i] for i, x in enumerate(v))
            q = (1 - prior) * math.prod(no[i] if x else 1 - no[i] for i, x in enumerate(v))
            chance[v] = p / (p + q)
        good = sum(c * chance[v] for v, c in votes.items())
        prior = (good + 1) / (total + 2)
        yes = [(sum(c * chance[v] for v, c in votes.items() if v[i]) + 4) / (good + 5) for i in range(n)]
        no = [(sum(c * (1 - chance[v]) for v, c in votes.items() if v[i]) + 1) / (total - good + 5) for i in range(n)]
    return chance


def fit_classifier(docs: DataFrame, text: str = "text", steps: int = 400) -> list[float]:
    """The span classifier's weights, one per feature and the intercept, learned from all candidates."""
    found = docs.select(F.explode(matches(plain_text(F.col(text)), CANDIDATE)).alias("m"))
    seen = found.select(*[rule(F.col("m")).cast("int").alias(name) for name, rule in FEATURES.items()])
    counts = {tuple(r)[:-1]: r["count"] for r in seen.groupBy(*FEATURES).count().collect()}  # at most 2**6 rows
    if not counts:
        return [0.0] * (len(FEATURES) + 1)
    votes: dict[tuple[int, ...], int] = {}
    for f, c in counts.items():
        votes[f[: len(LABELERS)]] = votes.get(f[: len(LABELERS)], 0) + c
    chance, total = reliabilities(votes), sum(counts.values())
    weights = [0.0] * (len(FEATURES) + 1)
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for f, c in counts.items():
            x = (*f, 1)
            p = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))
            for i, v in enumerate(x):
                slope[i] += (p - chance[f[: len(LABELERS)]]) * v * c / total
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: the spans (kind, start, end), by kind in the order of ``KINDS``, then start."""
    weights = fit_classifier(docs, text)
    plain = plain_text(F.col(text))

    def is_secret(m: Column) -> Column:
        score = F.lit(weights[-1])
        for w, rule in zip(weights, FEATURES.values()):
            score = score + F.when(rule(m), w).otherwise(0.0)
        return score > 0

    fixed = F.concat(*pattern_spans(plain))
    secrets = spans("secret", F.filter(matches(plain, CANDIDATE), is_secret))
    both = docs.withColumn("personal_data", F.struct(fixed.alias("fixed"), secrets.alias("secrets")))
    known = F.col("personal_data.fixed")
    free = F.filter("personal_data.secrets", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return both.withColumn("personal_data", F.concat(known, free))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of ``personal_data`` in the text replaced by its kind in angle brackets."""
    ordered = F.array_sort(F.transform("personal_data", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        between = F.substring(F.col(text), (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], between, F.lit("<"), s["kind"], F.lit(">"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    finish = lambda state: F.concat(state["out"], F.substring(F.col(text), (state["at"] + 1).cast("int"), F.length(text)))
    return docs.withColumn(text, F.when(F.size("personal_data") > 0, F.aggregate(ordered, start, step, finish)).otherwise(F.col(text)))
