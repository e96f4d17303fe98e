"""Personal data in texts: regular expressions propose spans, checksums confirm them, nearby words adjust the score.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
#: Code points before a span, and after it, that are searched for context words.
CONTEXT = 60
CONTEXT_SCORE = 0.3


#: Spans of one text are worked on in parts of so many, so that the work grows with the text and not with its square.
PART = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _parts(items: Column) -> Column:
    """An array cut into arrays of up to ``PART`` items."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PART).cast("int")),
                       lambda k: F.slice(items, k * PART + 1, F.lit(PART)))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of ``match`` pass the Luhn check: every second one from the right counts doubled."""
    digits = F.reverse(_digits(match))
    value = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda t, i: t + (value(i) / 10).cast("int") + value(i) % 10)
    return (F.length(digits) > 0) & (total % 10 == 0)


def passes_mod97(match: Column) -> Column:
    """Whether an account number (IBAN), its first four characters moved to the end, leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    code = lambda i: F.ascii(F.substring(turned, i, F.lit(1)))
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), lambda rest, i: F.when(
        code(i) >= 65, rest * 100 + code(i) - 55).otherwise(rest * 10 + code(i) - 48) % 97) == 1


def _digit_count(least: int, most: int):
    return lambda match: F.length(_digits(match)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data looks.

    ``pattern`` is a Java expression whose matches ``confirm`` may reject.
    ``hint`` is a literal that every match holds; texts without it are not searched.
    ``score`` counts without context words; spans below 0.5 are dropped.
    """

    name: str
    pattern: str
    score: float
    context: str
    confirm: object = None
    hint: str | None = None


# Matches start where a run of their characters starts (or the last match ended), and runs are taken whole:
# the results are those of a plain leftmost search, in linear time also on endless runs.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7,
         "mail|contact|write to|schreib|escrib", hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "address|host|login|server",
         lambda m: m.rlike(r"^(?:0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", 0.6,
         "card|visa|credit|karte|carte|tarjeta", passes_luhn),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|mobile|tel|fax", _digit_count(8, 15), hint="+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?)(?![A-Za-z0-9])",
         0.6, "iban|account|konto|compte|cuenta", passes_mod97),
    Kind("tax_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "social security|ssn|tax"),
)


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "spans",
                       kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add an array of spans (``kind``, ``start``, ``end``, ``score``) to each text.

    Places are code points, the end exclusive.  Spans are ordered by kind as in
    ``kinds``, then by place; spans of one kind do not overlap.  A NULL text has none.
    All other columns stay; one called like ``out`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    name = lambda kind: f"_found_{kind.name}"
    none = F.array().cast("array<string>")
    found = docs.withColumns({name(k): F.when(value.contains(k.hint or ""), F.regexp_extract_all(
        value, F.lit(k.pattern), F.lit(0))).otherwise(none) for k in kinds})

    def spans(kind: Kind) -> Column:
        # The text between matches gives their places.
        pairs = F.arrays_zip(F.split(value, kind.pattern, -1).alias("gap"), F.col(name(kind)).alias("match"))

        def found_in(part: Column) -> Column:
            def step(state: Column, pair: Column) -> Column:
                start = state["at"] + F.length(pair["gap"])
                end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
                first = F.greatest(start - CONTEXT, part["from"])
                near = F.lower(F.substring(part["text"], first - part["from"] + 1, start - first)).rlike(kind.context) \
                    | F.lower(F.substring(part["text"], end - part["from"] + 1, F.lit(CONTEXT))).rlike(kind.context)
                score = F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
                span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
                holds = pair["match"].isNotNull() & (score >= 0.5)
                if kind.confirm:
                    holds = holds & kind.confirm(pair["match"])
                return F.struct(end.alias("at"), F.when(holds, F.concat(state["spans"], F.array(span)))
                                .otherwise(state["spans"]).cast(SPANS).alias("spans"))

            start = F.struct(part["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
            return F.aggregate(part["items"], start, step, lambda state: state["spans"])

        length = lambda items: F.aggregate(items, F.lit(0), lambda total, pair: total + F.length(pair["gap"])
                                           + F.coalesce(F.length(pair["match"]), F.lit(0)))

        def parts(all_pairs: Column) -> Column:
            return _with(F.transform(_parts(all_pairs), length), lambda lengths: F.flatten(F.transform(
                _parts(all_pairs), lambda items, k: _with(_total(F.slice(lengths, 1, k)), lambda at: _with(F.struct(
                    at.alias("at"), items.alias("items"), F.greatest(at - CONTEXT, F.lit(0)).alias("from"),
                    F.substring(value, F.greatest(at - CONTEXT, F.lit(0)) + 1, F.get(lengths, k) + 2 * CONTEXT).alias("text")), found_in)))))

        return F.when(F.size(name(kind)) > 0, _with(pairs, parts)).otherwise(F.array().cast(SPANS))

    return found.withColumn(out, F.concat(*[spans(k) for k in kinds])).drop(*map(name, kinds))


def redact_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets, as ``[email]``.

    Of overlapping spans the one that starts first (then the longest) names the
    replacement, which covers them all.  Texts without spans stay as they are, NULL too.
    """
    found = find_personal_data(docs, text, "_spans", kinds)
    value = F.col(text)

    def text_of(part: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            overlaps = span["start"] < state["at"]
            between = F.substring(part["text"], state["at"] - part["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(overlaps, state["text"]).otherwise(
                F.concat(state["text"], between, F.lit("["), span["kind"], F.lit("]"))).alias("text"))

        return F.aggregate(part["items"], F.struct(part["at"].alias("at"), F.lit("").alias("text")), step, lambda state: state["text"])

    def parts(ordered: Column) -> Column:
        last = lambda items: F.array_max(F.transform(items, lambda s: s["end"]))
        return _with(F.transform(_parts(ordered), last), lambda ends: F.concat(F.array_join(F.transform(
            _parts(ordered), lambda items, k: _with(F.coalesce(F.array_max(F.slice(ends, 1, k)), F.lit(0)), lambda at: _with(F.struct(
                at.alias("at"), items.alias("items"),
                F.substring(value, at + 1, F.greatest(F.get(ends, k) - at, F.lit(0))).alias("text")), text_of))), ""),
            F.substring(value, F.array_max(ends) + 1, F.length(value))))

    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("_longest"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.withColumn(text, F.when(F.size("_spans") > 0, _with(ordered, parts)).otherwise(value)).drop("_spans")
