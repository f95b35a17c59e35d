"""Find personal data: addresses, card and phone numbers, bank accounts, identity numbers.

Patterns propose spans, a check (Luhn, mod 97, ranges of digits) confirms them, and words nearby adjust
the score. Kinds that say enough by themselves start at a score that is kept without such words; the
others need one. All of it is one projection over the texts: nothing is shuffled, no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which words count as nearby.
NEARBY = 40
NEARBY_BONUS = 0.3
KEPT_FROM = 0.5
#: Places are summed up in runs of so many spans, so that a text with very many takes no quadratic time.
RUN = 256
UP_TO_255 = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
SPANS = "array<struct<start:bigint,nth:int,end:bigint,kind:string,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(low, high)


def luhn(match: Column) -> Column:
    """Whether the digits of a card number end in the right check digit."""
    return F.call_function("luhn_check", _digits(match))


def mod_97(match: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 when divided by 97."""
    plain = F.regexp_replace(match, " ", "")
    letters = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(letters, F.lit(0), lambda n, c: (n * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97) == 1


@dataclass(frozen=True)
class Finder:
    r"""A kind of personal data.

    ``pattern`` has no capturing groups. It starts only where no match could have started before, or
    at ``\G``, where the last match ended, and gives nothing back once matched; so its time grows with the text alone.
    """

    kind: str
    pattern: str
    hint: str
    check: Callable[[Column], Column] | None = None
    score: float = 0.6
    words: str = ""


BASE_FINDERS = (
    Finder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]",
        words="mail|contact|write|escri|schreib",
    ),
    Finder(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
        lambda match: match.rlike(rf"^{UP_TO_255}(?:\.{UP_TO_255}){{3}}$"),
        words="address|server|host|login|client",
    ),
    Finder(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9](?:[ -]?[0-9]){13}",
        lambda match: _digit_count(14, 19)(match) & luhn(match),
        words="card|visa|credit|karte|tarjeta|carte",
    ),
    Finder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9][ ().0-9-]",
        _digit_count(10, 15),
        words="phone|call|mobile|tel|fax",
    ),
)
FINDERS = (
    *BASE_FINDERS,
    Finder(
        "account",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        mod_97,
        words="iban|account|bank|konto|cuenta|compte",
    ),
    Finder(
        "identity",
        r"(?<![0-9])(?<![0-9][ -])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![ -]?[0-9])",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        score=0.3,
        words="ssn|social security|identity|tax",
    ),
    Finder(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9)][ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![ .-]?[0-9])",
        r"[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}",
        score=0.3,
        words="phone|call|mobile|tel|fax",
    ),
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _sums(numbers: Column) -> Column:
    """Running sums of a short array."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("sums"))

    def step(before: Column, number: Column) -> Column:
        at = before["at"] + number
        return F.struct(at.alias("at"), F.concat(before["sums"], F.array(at)).alias("sums"))

    return F.aggregate(numbers, start, step)["sums"]


def _ends(lengths: Column) -> Column:
    """Running sums of an array of any length, of the runs first, then within each."""

    def within(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(RUN))
        runs = F.transform(starts, lambda at: F.slice(numbers, at, F.lit(RUN)))
        totals = _sums(F.transform(runs, lambda run: F.aggregate(run, F.lit(0).cast("bigint"), lambda a, b: a + b)))
        placed = F.zip_with(runs, F.concat(F.array(F.lit(0).cast("bigint")), totals), lambda run, before: F.transform(_sums(run), lambda end: end + before))
        return F.flatten(F.filter(placed, lambda run: run.isNotNull()))

    return F.when(F.size(lengths) > 0, _once(lengths, within)).otherwise(F.array().cast("array<bigint>"))


def _proposed(text: Column, finder: Finder, nth: int) -> Column:
    """A finder's spans in a text, confirmed and scored."""
    whole = F.lit(f"(?s)\\G(.*?)({finder.pattern})(?=(.{{0,{NEARBY}}}))")
    part = lambda group: F.regexp_extract_all(text, whole, F.lit(group))
    told = F.arrays_zip(part(1).alias("gap"), part(2).alias("match"), part(3).alias("after"))
    sized = lambda m: (F.length(m["gap"]) + F.length(m["match"])).cast("bigint")

    def span(m: Column, end: Column) -> Column:
        near = F.concat(F.right(m["gap"], F.lit(NEARBY)), F.lit(" "), m["after"]).rlike(f"(?i){finder.words}") if finder.words else F.lit(False)
        score = F.lit(finder.score) + F.when(near, NEARBY_BONUS).otherwise(0.0)
        if finder.check is not None:
            score = F.when(finder.check(m["match"]), score).otherwise(0.0)
        return F.struct((end - F.length(m["match"])).alias("start"), F.lit(nth).alias("nth"), end.alias("end"), F.lit(finder.kind).alias("kind"), score.alias("score"))

    spans = _once(told, lambda found: F.zip_with(found, _ends(F.transform(found, sized)), span))
    kept = F.filter(spans, lambda s: s["score"] >= KEPT_FROM)
    return F.when(text.rlike(finder.hint), kept.cast(SPANS)).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, finders: Sequence[Finder] = FINDERS, *, text: str = "text", into: str = "personal") -> DataFrame:
    """Add an array of the spans of personal data in each text, sorted by place, then by the order of ``finders``.

    Places count code points; the end is exclusive. Spans of one kind don't overlap, those of different
    kinds may. NULL and empty texts have none. Every row is read for itself, repeated ones too;
    a column named like ``into`` is replaced.
    """
    spans = [_proposed(F.col(text), finder, nth) for nth, finder in enumerate(finders)]
    return docs.withColumn(into, F.coalesce(F.sort_array(F.concat(*spans)), F.array().cast(SPANS)))


def personal_report(docs: DataFrame) -> DataFrame:
    """Personal data of each document: counts by base kind, a digest of their places, and all places."""
    found = find_personal_data(docs.select("doc_id", "text"))
    kinds = [f.kind for f in BASE_FINDERS]
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("personal", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(told(base), 256).alias("base_sha256"), told(F.col("personal")).alias("spans"))
