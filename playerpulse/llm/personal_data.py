"""Personal data detection: patterns plus a calibrated gradient-boosted selection of look-alikes.

Four kinds are found by pattern and a validity rule: email addresses, IP
addresses, payment cards (Luhn checksum) and phone numbers in international
form. High-recall generators also propose overlapping stretches of every longer
number, however it is punctuated, as a possible card and as a possible phone.
Boosted trees score each proposal from its format and the words before it. They
learn from proposals that the validity rules settle, but never see what the
rules look at (the leading plus and the checksum), so they carry over to numbers
written without them, such as a phone number in national form. A kind's
threshold is the lowest one that was precise enough on texts held out from
training. A proposal that also passes its kind's rule, such as one of two cards
side by side, needs only the lowest score of the held-out ones that do. Of
proposals that overlap, the best stays.

Email and IP addresses are also proposed in the forms that people write to hide
them from programs, and IP addresses in version 6. There the rule decides, once
the usual signs are put back: trees have no counterexamples to learn from.

Everything runs as DataFrame expressions: spans are cut out with markers set
by one regular-expression pass per kind, and the fitted trees become nested
CASE expressions. All patterns are possessive, so they take time in
proportion to the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import materialize

KINDS = ("email", "ip", "card", "phone")
# A match may start where the last one ended or where a run of its characters starts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9A-Za-z])\+?+\(?+[0-9](?:[\x20().-]{0,2}+[0-9])++(?![0-9A-Za-z])"
OCTETS = r"^0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"

AT = r"(?:\x20?[\[({]\x20?(?:at|@)\x20?[\])}]\x20?|\x20at\x20|@)"
DOT = r"(?:\x20?[\[({]\x20?(?:dot|\.)\x20?[\])}]\x20?|\x20dot\x20|\.)"
# Either the at sign or a dot is spelled out; a plain " at " needs a spelled dot, else it is a word of a sentence.
HIDDEN_EMAIL = (rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{{1,64}}+(?!\x20at\x20[a-z0-9-]{{1,63}}+\.){AT}"
                rf"[a-z0-9-]{{1,63}}+(?:{DOT}[a-z0-9-]{{1,63}}+){{1,8}}+")
HIDDEN_IP = rf"(?i)(?<![0-9.])[0-9]{{1,3}}+(?:{DOT}[0-9]{{1,3}}+){{3}}(?![0-9])"
IP6 = r"(?i)(?<![0-9a-z:.])(?:[0-9a-f]{1,4}+:|:){2,8}+(?:[0-9a-f]{1,4}+)?+(?![0-9a-z:])"
IP6_FULL = r"(?i)^(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}$"
# Shortened addresses start with a full group or are the local one; other double colons are mostly program text.
IP6_SHORT = r"(?i)^(?=.*[0-9])(?!.*::.*::)(?!(?:[^:]*:){8})(?:::1|[0-9a-f]{4}(?::[0-9a-f]{1,4})*::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?)$"

# A group of digits with the separators after it, so that groups tile a number.
GROUP = r"\+?+\(?+[0-9]++(?:(?!\(?[0-9])[\x20().-])*+"
PROPOSED_DIGITS = (9, 19)
CONTEXT_CHARS = 24
CONTEXT_CUES = {"phone_cue": r"(?i)phone|mobile|\btel|\bcall|\bfax|\bcell|whatsapp",
                "card_cue": r"(?i)card|visa|credit|debit|payment|amex"}
LEAST_PRECISION = 0.98
LEAST_SELECTED = 20
TREES, DEPTH = 10, 3

# Private-use characters: one marks span borders, the other stands in for the mark in the text itself.
MARK, STAND_IN = "\ue000", "\ue001"
SPANS = "array<struct<start:bigint,end:bigint,value:string>>"
# Long lists are built in portions of this many entries, since appending copies the list. An even number.
PORTION = 512


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_phone(value: Column) -> Column:
    return value.startswith("+") & F.length(_digits(value)).between(9, 15)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _parts(text: Column, pattern: str) -> Column:
    """The text cut at the borders of all matches: every second part is a match."""
    return F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK)


def _spans(text: Column, pattern: str, valid, possible: Column, more=None) -> Column:
    """Valid matches of a pattern as (start, end, value), leftmost first and not overlapping.

    ``more`` gives further fields by name from the text between a match and the one before.
    """
    more = more or (lambda between: {})
    fields = {"start": F.lit(0).cast("long"), "end": F.lit(0).cast("long"), "value": F.lit("")} | more(F.lit(""))
    none = F.filter(F.array(F.struct(*[v.alias(k) for k, v in fields.items()])), lambda s: F.lit(False))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(False).alias("inside"), F.lit("").alias("between"), none.alias("found"))

    def step(state, part):
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), *[v.alias(k) for k, v in more(state["between"]).items()])
        found = F.when(state["inside"] & valid(part), F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), part.alias("between"), found.alias("found"))

    def portions(parts):
        count = F.ceil(F.size(parts) / PORTION).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.aggregate(F.slice(parts, i * PORTION + 1, F.lit(PORTION)), start, step))

    def joined(state, portion):
        moved = F.transform(portion["found"], lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"]))
        return F.struct((state["at"] + portion["at"]).alias("at"), F.array_append(state["found"], moved).alias("found"))

    def whole(parts):
        first = F.struct(F.lit(0).cast("long").alias("at"), F.filter(F.array(none), lambda s: F.lit(False)).alias("found"))
        return F.flatten(F.aggregate(portions(parts), first, joined, lambda state: state["found"]))

    return F.when(possible, _let(_parts(text, pattern), whole)).otherwise(none)


def _masked(text: Column, pattern: str, valid) -> Column:
    """The text with valid matches overwritten, so that nothing else is found in them."""
    return F.array_join(F.transform(_parts(text, pattern), lambda part, i: F.when(
        (i % 2 == 1) & valid(part), F.repeat(F.lit(STAND_IN), F.char_length(part))).otherwise(part)), "")


def _with_base(docs: DataFrame) -> DataFrame:
    """doc_id, text and one array of valid spans per kind."""
    texts = docs.select("doc_id", F.translate(F.coalesce("text", F.lit("")), MARK, STAND_IN).alias("text"))
    text, digit = F.col("text"), F.col("text").rlike("[0-9]")
    return texts.withColumns({
        "email": _spans(text, EMAIL, lambda v: F.lit(True), text.contains("@")),
        "ip": _spans(text, IP, lambda v: v.rlike(OCTETS), text.rlike(r"[0-9]\.[0-9]")),
        "card": _spans(text, CARD, _is_card, digit),
        "phone": _spans(text, PHONE, _is_phone, text.contains("+"))})


def _features(value: Column, before: Column) -> dict[str, Column]:
    count = lambda chars: F.length(value) - F.length(F.translate(value, chars, ""))
    return {"digits": F.length(_digits(value)), "spaces": count(" "), "dots": count("."), "dashes": count("-"),
            "brackets": count("()"), "longest_run": F.array_max(F.transform(F.split(value, "[^0-9]+"), F.length)),
            "first_digit": F.substring(_digits(value), 1, 1).cast("int")} | {
            name: before.rlike(cue).cast("int") for name, cue in CONTEXT_CUES.items()}


def _described(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        *[f.cast("double").alias(name) for name, f in _features(s["value"], s["before"]).items()]))


def _numbers(text: Column, least: int = PROPOSED_DIGITS[0]) -> Column:
    """Longer numbers in any punctuation, with the words just before them."""
    return _spans(text, NUMBER, lambda v: F.length(_digits(v)) >= least, text.rlike("[0-9]"),
                  lambda between: {"before": F.substring(between, -CONTEXT_CHARS, CONTEXT_CHARS)})


def _proposals(text: Column) -> Column:
    """Whole numbers of a length that cards and phones have, with their features."""
    return _described(F.filter(_numbers(text), lambda s: F.length(_digits(s["value"])).between(*PROPOSED_DIGITS)))


def _stretches(number: Column) -> Column:
    """Every stretch of successive digit groups of a number that has as many digits as a card or phone."""
    least, most = PROPOSED_DIGITS

    def from_group(group: Column, following: Column) -> Column:
        def digits(count: Column) -> Column:
            return F.aggregate(F.slice(following, F.lit(1), count), F.lit(0), lambda total, g: total + g["digits"])

        def stretch(count: Column) -> Column:
            value = F.regexp_replace(F.array_join(F.transform(F.slice(following, F.lit(1), count), lambda g: g["value"]), ""), "[^0-9]+$", "")
            start = number["start"] + group["start"]
            # Within a number there are no words.
            before = F.when(group["start"] < CONTEXT_CHARS, F.substring(number["before"], (group["start"] - CONTEXT_CHARS).cast("int"), F.lit(CONTEXT_CHARS)))
            return F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"), F.coalesce(before, F.lit("")).alias("before"))
        return F.transform(F.filter(F.sequence(F.lit(1), F.size(following)), lambda count: digits(count).between(least, most)), stretch)

    # Each group has a digit at least, so no stretch has more groups than digits.
    def of_groups(groups: Column) -> Column:
        return F.flatten(F.transform(groups, lambda group, i: _let(F.slice(groups, i + 1, F.lit(most)), lambda following: from_group(group, following))))

    groups = _spans(number["value"], GROUP, lambda v: F.lit(True), F.lit(True))
    return _let(F.transform(groups, lambda g: g.withField("digits", F.length(_digits(g["value"])))), of_groups)


FEATURES = ["digits", "spaces", "dots", "dashes", "brackets", "longest_run", "first_digit", *CONTEXT_CUES]


@dataclass(frozen=True)
class Selector:
    """Boosted trees as (weight, nested splits) and the score that each kind needs, in general and where its rule holds."""

    trees: list[tuple[float, object]]
    thresholds: dict[str, float]
    with_rule: dict[str, float]

    def margin(self, row: Column, kind: str) -> Column:
        """Above 0: likelier of that kind than not."""
        values = [row[name] for name in FEATURES] + [F.lit(float(kind == "card"))]

        def branch(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(values[feature] <= threshold, branch(left)).otherwise(branch(right))

        total = F.lit(0.0)
        for weight, root in self.trees:
            total = total + weight * branch(root)
        return total


def _nested(node):
    """A fitted tree's nodes as (feature, threshold, left, right) tuples with numbers as leaves."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), split.threshold(), _nested(node.leftChild()), _nested(node.rightChild())


def train_selector(docs: DataFrame) -> Selector | None:
    """Fit trees and thresholds on the proposals of all texts.

    Proposals with the same features and outcome are one row with their number as its
    weight, so the trees' rounds read little however many texts there are. None when
    the texts lack proposals of either outcome; then only the patterns report spans.
    """
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    found = docs.select(held_out.alias("held_out"), F.inline(_proposals(F.coalesce("text", F.lit("")))))
    cases = F.array(F.struct(F.lit("card").alias("kind"), F.lit(1.0).alias("is_card"), _is_card(F.col("value")).cast("double").alias("label")),
                    F.struct(F.lit("phone").alias("kind"), F.lit(0.0).alias("is_card"), _is_phone(F.col("value")).cast("double").alias("label")))
    # A number without a plus may still be a phone number: it is scored, not learnt from, unless another rule claims it.
    known = (F.col("kind") == "card") | F.col("value").startswith("+") | _is_card(F.col("value"))
    rows = found.withColumn("case", F.explode(cases)).select("held_out", "value", *FEATURES, "case.*").where(known)
    rows = rows.groupBy("held_out", "kind", "is_card", "label", *FEATURES).agg(F.count("*").cast("double").alias("times"))
    rows = materialize(VectorAssembler(inputCols=[*FEATURES, "is_card"], outputCol="features").transform(rows))
    learnt = rows.where(~F.col("held_out"))
    if learnt.select("label").distinct().count() < 2:
        return None
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="times").fit(learnt.select("label", "features", "times"))
    trees = [(float(w), _nested(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees)]
    row = F.struct(*FEATURES)
    draft = Selector(trees, {}, {})
    scored = materialize(rows.where("held_out").select("kind", "label", "times", F.round(
        F.when(F.col("kind") == "card", draft.margin(row, "card")).otherwise(draft.margin(row, "phone")), 2).alias("margin")))
    above = Window.partitionBy("kind").orderBy(F.desc("margin"))
    steps = scored.groupBy("kind", "margin").agg(F.sum("times").alias("n"), F.sum(F.col("label") * F.col("times")).alias("hits"))
    selected = steps.select("kind", "margin", F.sum("n").over(above).alias("n"), F.sum("hits").over(above).alias("hits"))
    precise = selected.where((F.col("margin") > 0) & (F.col("n") >= LEAST_SELECTED) & (F.col("hits") >= LEAST_PRECISION * F.col("n")))
    thresholds = {r["kind"]: r["margin"] for r in precise.groupBy("kind").agg(F.min("margin").alias("margin")).collect()}
    with_rule = {r["kind"]: r["margin"] for r in scored.where("label = 1").groupBy("kind").agg(F.min("margin").alias("margin")).collect()}
    return Selector(trees, thresholds, with_rule)


def _overlaps(spans: Column, p: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"]))


def _best(scored: Column) -> Column:
    """Of (start, rank, end, value, kind), in one pass by start: of two that overlap, the higher rank.

    Entries without a kind only keep others away and are left out.
    """
    def step(state, s):
        last = state["last"]
        clear = last.isNull() | (last["end"] <= s["start"])
        reaching = last.withField("end", F.greatest(last["end"], F.when(s["kind"].isNull(), s["end"])))
        kept = F.when(clear & last["kind"].isNotNull(), F.array_append(state["kept"], last)).otherwise(state["kept"])
        return F.struct(kept.alias("kept"), F.when(clear | (s["rank"] > last["rank"]), s).when(last["kind"].isNull(), reaching).otherwise(last).alias("last"))

    def settled(ordered):
        none = F.filter(ordered, lambda s: F.lit(False))
        start = F.struct(none.alias("kept"), F.get(none, F.lit(0)).alias("last"))
        return F.aggregate(ordered, start, step, lambda state: F.when(
            state["last"]["kind"].isNull(), state["kept"]).otherwise(F.array_append(state["kept"], state["last"])))

    return _let(F.array_sort(scored), settled)


def _selected(text: Column, taken: Column, selector: Selector) -> Column:
    """Cards and phones among the stretches of all numbers, clear of the spans taken."""
    def entry(s: Column, kind: Column, rule: Column, margin: Column) -> Column:
        rank = F.struct(rule.alias("rule"), margin.alias("margin"), F.length(_digits(s["value"])).alias("digits"), (-s["start"]).alias("first"))
        return F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), s["value"].alias("value"), kind.alias("kind"))

    def scored(p: Column, kind: str, rule: Column) -> Column:
        margin = F.round(selector.margin(p, kind), 2)
        enough = [margin >= selector.thresholds[kind]] if kind in selector.thresholds else []
        enough += [rule & (margin >= selector.with_rule[kind])] if kind in selector.with_rule else []
        wins = enough[0] | enough[-1] if enough else F.lit(False)
        return F.when(wins, entry(p, F.lit(kind), rule, margin))

    def of_number(number: Column) -> Column:
        both = F.transform(_described(_stretches(number)), lambda p: F.array(
            scored(p, "card", _is_card(p["value"])), scored(p, "phone", _is_phone(p["value"]))))
        return F.filter(F.flatten(both), lambda s: s.isNotNull())

    # Whole spans by rule are overwritten first. A phone number takes all that could belong to it, so it goes before the kinds it may hold.
    def without(rest: Column, kind: str, pattern: str, valid) -> Column:
        return _let(rest, lambda t: F.when(F.size(kind) > 0, _masked(t, pattern, valid)).otherwise(t))

    rest = without(without(text, "phone", PHONE, _is_phone), "card", CARD, _is_card)
    rest = without(without(rest, "ip", IP, lambda v: v.rlike(OCTETS)), "email", EMAIL, lambda v: F.lit(True))
    above_all = F.transform(taken, lambda s: entry(s, F.lit(None).cast("string"), F.lit(True), F.lit(float("inf"))))
    return _best(F.concat(above_all, F.flatten(F.transform(_let(rest, _numbers), of_number))))


def _plain(value: Column) -> Column:
    """An address with its at sign and dots put back."""
    return F.regexp_replace(F.regexp_replace(value, f"(?i){AT}", "@"), f"(?i){DOT}", ".")


def _hidden(text: Column, taken: Column) -> dict[str, Column]:
    """Email and IP addresses in other forms than the usual ones, clear of the spans taken."""
    spelled = text.rlike(r"(?i)[\[({]\x20?(?:at|@|dot|\.)\x20?[\])}]|\x20dot\x20")
    email = _spans(text, HIDDEN_EMAIL, lambda v: _plain(v).rlike(r"(?i)^[a-z0-9._%+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2,}$"), spelled)
    ip = F.concat(_spans(text, HIDDEN_IP, lambda v: _plain(v).rlike(OCTETS), spelled),
                  _spans(text, IP6, lambda v: v.rlike(IP6_FULL) | v.rlike(IP6_SHORT), text.rlike("::|(?:[0-9A-Fa-f]{1,4}:){7}")))
    return {kind: F.filter(spans, lambda s: ~_overlaps(taken, s)) for kind, spans in (("email", email), ("ip", ip))}


def find_personal_data(docs: DataFrame, selector: Selector | None = None) -> DataFrame:
    """doc_id and, per kind, base spans and added spans as arrays of (start, end, value).

    Positions count characters, end exclusive. One row per input row; null and
    empty texts have empty arrays. Added spans never overlap a base span or each
    other. Without a selector no cards and phones are added.
    """
    text = F.col("text")
    found = _with_base(docs).withColumn("taken", F.concat(*KINDS))
    found = found.withColumns({f"added_{kind}": spans for kind, spans in _hidden(text, F.col("taken")).items()})
    if selector is None:
        numbers = {f"added_{kind}": F.array().cast(SPANS) for kind in ("card", "phone")}
    else:
        found = found.withColumn("selected", _selected(text, F.concat("taken", "added_email", "added_ip"), selector))
        numbers = {f"added_{kind}": F.transform(F.filter("selected", lambda s: s["kind"] == kind), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))) for kind in ("card", "phone")}
    return found.withColumns(numbers).select("doc_id", *KINDS, *[f"added_{k}" for k in KINDS])
