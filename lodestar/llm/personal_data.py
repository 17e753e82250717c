"""Personal data in texts, by patterns and by labelers that nobody labelled data for.

E-mail addresses, network addresses, card and phone numbers follow fixed
patterns and checks. Other candidates (secrets, account numbers, names) are
voted on by three labelers: one looks at the form, one at lists of known
prefixes and names, one at the words in front. Expectation-maximisation
estimates how reliable each vote is from how the labelers agree over all
documents. A logistic classifier trained on those estimates, with the length and
make-up of the span as further features, decides.

Everything here is a DataFrame expression. The driver only sees counts of vote
patterns, of which there are a few hundred at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.groups import saved

# A match starts where the last one ended or where its run of characters begins,
# which finds the same matches as a plain search without trying every place of a long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+"
NAME = r"(?<!\p{L})\p{Lu}\p{Ll}++\x20\p{Lu}\p{Ll}++(?!\p{L})"

BASE_KINDS = ["email", "ip", "card", "phone"]
OTHER_KINDS = ["secret", "account", "name"]

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
James Robert John Michael David William Richard Joseph Thomas Christopher Charles Daniel Matthew Anthony Mark Steven Andrew
Kenneth George Kevin Brian Edward Ronald Timothy Jason Jeffrey Ryan Jacob Eric Jonathan Stephen Benjamin Samuel Henry Peter
Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Sandra Margaret Ashley Emily Donna
Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Laura Helen Amy Anna Emma Olivia Rachel Janet Maria Julia Alice Grace
Hans Klaus Wolfgang Helmut Dieter Stefan Andreas Jürgen Uwe Matthias Markus Tobias Florian Lukas Felix Jonas Friedrich Heinz
Ursula Monika Petra Sabine Renate Brigitte Ingrid Katrin Heike Anja Birgit Greta Lena Hannah Johanna Katharina Sophie Gisela
Pierre Jean Michel Jacques Philippe Alain Bernard Nicolas Laurent Olivier François Antoine Julien Luc Étienne Gérard Marcel Louis
Marie Claire Isabelle Nathalie Sylvie Catherine Françoise Camille Chloé Élodie Céline Aurélie Manon Juliette Hélène Valérie
José Jose Juan Antonio Manuel Francisco Carlos Luis Miguel Pedro Javier Fernando Sergio Pablo Diego Alejandro Rafael Andrés
Carmen Ana Lucía Lucia Isabel Dolores Pilar Teresa Rosa Cristina Marta Elena Paula Sofía Beatriz Raquel Silvia Mercedes
""".split()
SECRET_PREFIXES = r"^(?:sk-|pk_|ghp_|gho_|xox[abp]-|AKIA|eyJ|glpat-)"
CUES = {
    "secret": r"(?i)(?:token|key|secret|password|passwd|pwd|credential|bearer)[\"'\s:=]*$",
    "account": r"(?i)(?:card|visa|mastercard|account|konto|cuenta|compte|iban|acct)[\w\"'\s:=#.]{0,12}$",
    "name": r"(?i)(?:\b(?:mr|mrs|ms|dr|herr|frau|señor|señora|monsieur|madame)\.?|name is|call me)\s*$",
}
AGAINST = r"(?i)(?:isbn|version|order|page|http\S*|sha\d*|commit|md5)[\"'\s:=#./]*$"
CONTEXT = 32  # characters looked at in front of a span

SPAN = "struct<kind:string,start:int,end:int>"
CANDIDATE = "struct<kind:string,start:int,end:int,votes:array<int>,shape:array<int>>"
ROUNDS = 50


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their places in code points: ``start``, ``end``, ``text``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(m.alias("text"), gap.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,text:string>>").alias("spans"))
    return F.aggregate(
        pairs,
        start,
        lambda state, m: F.struct(
            (state["at"] + m["gap"] + F.length(m["text"])).alias("at"),
            F.array_append(
                state["spans"],
                F.struct(
                    (state["at"] + m["gap"]).alias("start"),
                    (state["at"] + m["gap"] + F.length(m["text"])).alias("end"),
                    m["text"].alias("text"),
                ),
            ).alias("spans"),
        ),
        lambda state: state["spans"],
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether a digit string passes the Luhn check: from the right, every second digit is doubled."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(
        F.split(F.reverse(number), ""),
        F.struct(F.lit(0).alias("sum"), F.lit(False).alias("even")),
        lambda s, c: F.struct(
            (s["sum"] + F.when(s["even"], doubled(F.coalesce(F.try_to_number(c, F.lit("9")).cast("int"), F.lit(0)))).otherwise(F.coalesce(F.try_to_number(c, F.lit("9")).cast("int"), F.lit(0)))).alias("sum"),
            (~s["even"]).alias("even"),
        ),
        lambda s: s["sum"],
    )
    return total % 10 == 0


def _card(text: Column) -> Column:
    number = _digits(text)
    return F.length(number).between(16, 19) & _luhn(number)


def _candidates(text: Column, kind: str, spans: Column, form: Column | None = None) -> Column:
    """Spans as candidates with the votes of the three labelers (1 for, -1 against, 0 none) and their shape."""

    def candidate(m: Column) -> Column:
        value, before = m["text"], F.substr(text, F.greatest(m["start"] - CONTEXT + 1, F.lit(1)), F.least(m["start"], F.lit(CONTEXT)))
        digits = F.length(_digits(value))
        if kind == "secret":
            shape = F.when(value.rlike(r"^(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$"), 1).when(digits < 3, -1)
            listed = F.when(value.rlike(SECRET_PREFIXES), 1)
        elif kind == "account":
            shape = F.when(digits.between(12, 19), 1).when(digits < 9, -1).when(digits > 24, -1)
            listed = F.when(value.rlike("^[3-6]") & digits.between(15, 19), 1)
        else:
            # Within a sentence only names are written so; a word said twice is none.
            twice = F.substring_index(value, " ", 1) == F.substring_index(value, " ", -1)
            opens = (before == "") | before.rlike(r"(?:[^\pL\pN\s,;)]|\n)\s*$") & ~before.rlike(r"\b\p{Lu}\p{Ll}{1,2}\.\s*$")
            shape = F.when(twice | opens, -1).when(before.rlike(r"\p{Ll}[.,]?\x20$"), 1)
            listed = F.when(F.substring_index(value, " ", 1).isin(GIVEN_NAMES), 1).otherwise(-1)
        context = F.when(before.rlike(CUES[kind]), 1).when(before.rlike(AGAINST), -1)
        votes = F.array(*[F.coalesce(vote, F.lit(0)) for vote in (shape, listed, context)])
        size = F.length(value)
        made_of = F.array((size >= 16).cast("int"), (size >= 32).cast("int"), (2 * digits >= size).cast("int"))
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), votes.alias("votes"), made_of.alias("shape"))

    return F.transform(spans, candidate)


def _overlaps(spans: Column, other: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < other["end"]) & (s["end"] > other["start"]))


def _scan(rows: DataFrame) -> DataFrame:
    """Add ``base`` spans and other ``candidates`` to rows with a ``text``."""
    text = F.col("text")
    none = F.array().cast("array<struct<start:int,end:int,text:string>>")
    has_digit = text.rlike("[0-9]")
    found = rows.withColumns(
        {
            "emails": F.when(F.contains(text, F.lit("@")), _matches(text, EMAIL)).otherwise(none),
            "ips": F.when(text.rlike(r"[0-9]\.[0-9]"), _matches(text, IP)).otherwise(none),
            "numbers": F.when(has_digit, _matches(text, CARD)).otherwise(none),
            "phones": F.when(F.contains(text, F.lit("+")), _matches(text, PHONE)).otherwise(none),
            "secrets": F.when(has_digit, F.filter(_matches(text, SECRET), lambda m: m["text"].rlike("[0-9]"))).otherwise(none),
            "names": F.when(text.rlike(NAME), _matches(text, NAME)).otherwise(none),
        }
    )
    low = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
    valid = {
        "email": ("emails", None),
        "ip": ("ips", lambda m: m["text"].rlike(low)),
        "card": ("numbers", lambda m: _card(m["text"])),
        "phone": ("phones", lambda m: F.length(_digits(m["text"])).between(8, 15)),
    }

    def spans(kind: str) -> Column:
        column, test = valid[kind]
        kept = F.filter(column, test) if test else F.col(column)
        return F.transform(kept, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    found = found.withColumn("base", F.concat(*map(spans, BASE_KINDS)).cast(f"array<{SPAN}>"))

    def stands_alone(m: Column) -> Column:
        """Not part of a secret or of a word."""
        around = F.concat(F.substr(text, m["start"], F.lit(1)), F.lit(" "), F.substr(text, m["end"] + 1, F.lit(1)))
        return ~_overlaps(F.col("secrets"), m) & ((m["start"] == 0) | ~around.rlike(r"^[\pL_]")) & ~around.rlike(r"[\pL_]$")

    long_numbers = F.filter("numbers", lambda m: (F.length(_digits(m["text"])) >= 9) & stands_alone(m))
    others = F.concat(_candidates(text, "secret", F.col("secrets")), _candidates(text, "account", long_numbers), _candidates(text, "name", F.col("names")))
    candidates = F.filter(others.cast(f"array<{CANDIDATE}>"), lambda c: ~_overlaps(F.col("base"), c))
    return found.withColumn("candidates", candidates).drop("emails", "ips", "numbers", "phones", "secrets", "names")


def reliabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that each pattern of votes marks personal data, by expectation-maximisation over all patterns.

    A pattern with no more votes for than against marks none. Otherwise, in texts
    without any such data, the rarer of two harmless patterns would pass for it.
    """
    labelers = len(next(iter(counts), ()))
    truth = {v: 1 / (1 + math.exp(-1.5 * sum(v))) if sum(v) > 0 else 0.0 for v in counts}
    for _ in range(ROUNDS):
        share = {1: 1.0, 0: 1.0}
        votes = {(y, k, v): 0.5 + (v == (1 if y else -1)) for y in (0, 1) for k in range(labelers) for v in (-1, 0, 1)}
        for pattern, n in counts.items():
            for y, p in ((1, truth[pattern]), (0, 1 - truth[pattern])):
                share[y] += n * p
                for k, v in enumerate(pattern):
                    votes[y, k, v] += n * p
        score = {}
        for pattern in counts:
            odds = math.log(share[1] / share[0])
            for k, v in enumerate(pattern):
                odds += math.log(votes[1, k, v] / sum(votes[1, k, u] for u in (-1, 0, 1)))
                odds -= math.log(votes[0, k, v] / sum(votes[0, k, u] for u in (-1, 0, 1)))
            score[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))) if sum(pattern) > 0 else 0.0
        truth = score
    return truth


def fit_logistic(rows: list[tuple[tuple[int, ...], float, float]], steps: int = 500) -> list[float]:
    """Weights, constant last, for (features, target probability, weight) rows."""
    size = len(rows[0][0]) + 1 if rows else 1
    total = sum(w for _, _, w in rows) or 1.0
    weights = [0.0] * size
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for features, target, weight in rows:
            x = (*features, 1)
            guess = 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(a * b for a, b in zip(weights, x, strict=True))))))
            for k, value in enumerate(x):
                slope[k] += weight / total * (guess - target) * value
        weights = [w - 1.0 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def train_classifiers(candidates: DataFrame) -> dict[str, list[float]]:
    """Weights of the span classifier of each kind that occurs."""
    patterns = candidates.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes", "c.shape").count().collect()
    fitted = {}
    for kind in OTHER_KINDS:
        own = [(tuple(r.votes), tuple(r.shape), r["count"]) for r in patterns if r.kind == kind]
        counts: dict[tuple[int, ...], int] = {}
        for votes, _, n in own:
            counts[votes] = counts.get(votes, 0) + n
        if own:
            truth = reliabilities(counts)
            fitted[kind] = fit_logistic(sorted((votes + shape, truth[votes], float(n)) for votes, shape, n in own))
    return fitted


def find_personal_data(documents: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``base`` and ``spans`` to documents: arrays of ``kind``, ``start``, ``end`` in code points.

    ``base`` has the spans that fixed patterns define, by kind and place.
    ``spans`` has them too, and after them what the classifier accepts; those
    never overlap base spans. Null texts count as empty and have none. ``keep``
    names the columns to carry along (all by default).
    """
    kept = documents.columns if keep is None else keep
    rows = documents.select(F.struct(*[F.col(c) for c in kept]).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = saved(_scan(rows).drop("text"), "personal-data")
    weights = train_classifiers(found)

    def accepted(c: Column) -> Column:
        answer = F.lit(False)
        for kind, own in weights.items():
            features = [c["votes"][k] for k in range(3)] + [c["shape"][k] for k in range(3)]
            odds = sum((F.lit(w) * x for w, x in zip(own, features, strict=False)), F.lit(own[-1]))
            answer = F.when(c["kind"] == kind, odds > 0).otherwise(answer)
        return answer

    more = F.transform(
        F.filter("candidates", accepted), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))
    )
    return found.select("row.*", "base", F.concat("base", more).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans that overlap become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(
        ordered,
        start,
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] < state["at"], state["parts"])
            .otherwise(
                F.concat(
                    state["parts"],
                    F.array(F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))),
                )
            )
            .alias("parts"),
        ),
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1, F.length(text))),
    )
