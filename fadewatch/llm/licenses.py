"""License detection: ordered signatures over the words of a text, in column functions only.

A text's words are its runs of letters and digits. Each signature is a regular expression that starts with
a plain word; a text without any of those words is passed over, and an expression is tried only where its
first word stands. So the work on a text grows with its length and with the places of those words, and no
rows are shuffled.

Matches may overlap. Of those at one place the longest counts, among equally long ones that of the earlier
rule; a match whose words lie within a counted match before it is suppressed. Suppressed matches are
reported too, but give no label.

Defined cases: a null text counts as empty and has no matches; repeated rows are judged one by one; extra
columns stay, but columns named as the results are replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.license_rules import SIGNATURES, TAG_SCORE

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MOST_WORDS = 40  # that one signature may cover


@dataclass(frozen=True)
class Rule:
    """A signature: what it means (None: no license after all), its expression, and how sure a match is."""

    label: str | None
    pattern: str
    score: float

    @property
    def keyword(self) -> str:
        return re.match(r"[a-z0-9]+(?=[ (]|$)", self.pattern)[0]


def license_rules() -> list[Rule]:
    """The signatures of this package, then one for each label's machine-readable tag."""
    listed = [
        Rule(None if label == "-" else label, pattern, score)
        for score, lines in SIGNATURES.items()
        for label, pattern in (line.split(": ", 1) for line in lines.strip().splitlines())
    ]
    labels = dict.fromkeys(r.label for r in listed if r.label)
    return listed + [Rule(x, "spdx license identifier " + re.sub(r"[^a-z0-9]+", " ", x) + "( only| or later)?", TAG_SCORE) for x in labels]


def _rules_by_keyword(rules: list[Rule]) -> Column:
    grouped: dict[str, list[Column]] = {}
    for place, rule in enumerate(rules):
        grouped.setdefault(rule.keyword, []).append(
            F.struct(
                F.lit(place).alias("rule"),
                F.lit(rule.label).cast("string").alias("label"),
                F.lit(float(rule.score)).alias("score"),
                F.lit(f"^{rule.pattern}(?= )").alias("pattern"),
            )
        )
    return F.create_map(*(x for word, found in grouped.items() for x in (F.lit(word), F.array(*found))))


def find_licenses(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """docs with n_words and matches of docs.text.

    matches is an array of structs in the order of the text: word (where the match starts, from 0), words
    (how many it covers), rule (its place in rules), label, score, and counts (false: suppressed).
    """
    keywords = sorted({r.keyword for r in rules})
    gate = rf"(?i)(?:^| )(?:{'|'.join(keywords)})(?: |$)"
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BETWEEN_WORDS, " "))
    words, by_keyword = F.col("_words"), _rules_by_keyword(rules)

    def at(place: Column) -> Column:
        """All matches that start at a place, the one that counts first."""
        context = F.concat(F.array_join(F.slice(words, place + 1, MOST_WORDS), " "), F.lit(" "))
        tried = F.transform(
            F.element_at(by_keyword, F.get(words, place)),
            lambda r: F.struct(
                (-F.size(F.split(F.regexp_substr(context, r["pattern"]), " "))).alias("less"),
                r["rule"].alias("rule"),
                r["label"].alias("label"),
                r["score"].alias("score"),
            ),
        )
        return F.array_sort(F.filter(tried, lambda m: m["less"] < 0))

    def judged(found: Column, i: Column) -> Column:
        """The matches of one place; only the first may count, if no earlier place's first covers it."""
        stop = found["word"] - found["matches"][0]["less"]
        earlier = F.slice("_found", F.greatest(i - MOST_WORDS + 1, F.lit(1)), F.least(i, F.lit(MOST_WORDS)))
        free = ~F.exists(earlier, lambda e: e["word"] - e["matches"][0]["less"] >= stop)
        return F.transform(
            found["matches"],
            lambda m, k: F.struct(
                found["word"].cast("long").alias("word"),
                (-m["less"]).alias("words"),
                m["rule"].alias("rule"),
                m["label"].alias("label"),
                m["score"].alias("score"),
                ((k == 0) & free).alias("counts"),
            ),
        )

    places = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(keywords), i)), lambda i: i.isNotNull())
    return (
        docs.drop("n_words", "matches")
        .withColumn("_plain", plain)
        .withColumns(
            {
                "n_words": F.when(F.col("_plain") == "", 0).otherwise(F.length("_plain") - F.length(F.replace("_plain", F.lit(" "))) + 1).cast("long"),
                "_words": F.when(F.col("_plain").rlike(gate), F.split(F.lower("_plain"), " ")).otherwise(F.array().cast("array<string>")),
            }
        )
        .withColumn("_found", F.transform(places, lambda i: F.struct(i.alias("word"), at(i).alias("matches"))))
        .withColumn("_found", F.filter("_found", lambda f: F.size(f["matches"]) > 0))
        .withColumn("matches", F.flatten(F.transform("_found", judged)))
        .drop("_plain", "_words", "_found")
    )
