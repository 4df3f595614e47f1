"""Quality rules suggested from a table's own values, for a person to review.

A rule is suggested if all but a small share of the rows keep it, so it describes
the usual values and catches the rest.  Numbers get round bounds.  Texts of few
values get a set, others a format: values are reduced to shapes, from exact ones
to ever more general ones, until a few shapes cover the column.  Each
suggestion comes with the number of rows that break it.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StringType, StructField, StructType

from shoplake.operators.expectations import Between, InSet, MatchesRegex, NotNull, Rule, Suite, Unique, validate
from shoplake.sources.schemas import RULE_SUITES

# Share of rows that may break a suggested rule.
TOLERANCE = 0.05
# A set lists values, not blank ones, that each hold this share of the rows; a format has up to so many shapes.
VALUE_SHARE, SHAPES = 0.01, 3

# Steps from a text to its shapes: what is replaced, and by which symbol.  Letters and digits only occur as symbols then.
_STEPS = (
    ((r"\p{Lu}", "A"), (r"[\p{L}\p{M}&&[^A]]", "a"), (r"\p{N}", "9")),
    (("A+", "A"), ("a+", "a"), ("9+", "9")),
    (("[Aa9]+", "w"),),
    (("w(?:[ ._'-]+w)*", "w"),),
)
_LETTER, _WORD = r"[\p{L}\p{M}]", r"[\p{L}\p{M}\p{N}]"
_SYMBOLS = (
    {"A": r"\p{Lu}", "a": _LETTER, "9": r"\p{N}"},
    {"A": r"\p{Lu}+", "a": f"{_LETTER}+", "9": r"\p{N}+"},
    {"w": f"{_WORD}+"},
    {"w": f"{_WORD}+(?:[ ._'-]+{_WORD}+)*"},
)


def shapes(text: Column) -> list[Column]:
    """The shapes of a text, from the most exact to the most general."""
    found = []
    for step in _STEPS:
        for pattern, symbol in step:
            text = F.regexp_replace(text, pattern, symbol)
        found.append(text)
    return found


def shape_pattern(shape: str, level: int) -> str:
    """A regular expression for the texts of a shape."""
    return "".join(_SYMBOLS[level].get(c) or re.sub(r"([^\w\s@])", r"\\\1", c) for c in shape)


def _round_out(value: float, up: bool) -> float:
    """The next number with one significant digit, away from the values inside."""
    if not value:
        return 0.0
    unit = 10.0 ** math.floor(math.log10(abs(value)))
    return (math.ceil if up else math.floor)(value / unit) * unit


def _bounds(table: DataFrame, columns: list[str], tolerance: float) -> list[Rule]:
    ends = [tolerance / 4, 1 - tolerance / 4]
    value = {c: F.col(c).cast("double") for c in columns}
    finite = [F.when(~F.isnan(v) & (F.abs(v) < float("inf")), v) for v in value.values()]
    found = table.agg(*[F.percentile_approx(v, ends, 10_000) for v in finite]).first() if columns else ()
    return [Between(c, _round_out(q[0], False), _round_out(q[1], True)) for c, q in zip(columns, found) if q]


def _formats(values: DataFrame, filled: dict[str, int], tolerance: float) -> list[Rule]:
    """For each text column, the most exact format of a few shapes that covers its values."""
    leveled = values.select("column", "n", F.posexplode(F.array(*shapes(F.col("value")))).alias("level", "shape"))
    counts = leveled.groupBy("column", "level", "shape").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("column", "level").orderBy(F.desc("n"), "shape"))
    top: dict[tuple[str, int], list] = {}
    few = F.when(F.col("level") == 0, 1).otherwise(SHAPES)  # several exact lengths would be chance
    for row in counts.withColumn("place", place).where(F.col("place") <= few).collect():
        top.setdefault((row["column"], row["level"]), []).append((row["place"], row["shape"], row["n"]))
    rules: dict[str, Rule] = {}
    for (column, level), found in sorted(top.items()):
        if column not in rules and sum(n for *_, n in found) >= (1 - tolerance) * filled[column]:
            chosen, covered = [], 0
            for _, shape, n in sorted(found):
                if covered < (1 - tolerance) * filled[column]:
                    chosen.append(shape_pattern(shape, level))
                    covered += n
            rules[column] = MatchesRegex(column, f"^(?:{'|'.join(chosen)})$")
    return list(rules.values())


def suggest_rules(table: DataFrame, suite: str, keys: tuple[str, ...] = (), tolerance: float = TOLERANCE) -> DataFrame:
    """Rules for the columns of ``table`` in the form of the rule table, with its rows and those that break the rule.

    Columns named in ``keys`` identify something: they get no bounds, set or
    format.  A table without rows, or a column without values, suggests nothing.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    texts = [c for c, t in types.items() if isinstance(t, StringType) and c not in keys]
    cells = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in types])))
    values = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    given = F.col("value").isNotNull()
    sums = values.groupBy("column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(given, F.col("n")).otherwise(0)).alias("filled"), F.sum(F.when(given & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("repeated")
    )
    counts = {r["column"]: r for r in sums.collect() if r["filled"]}
    rules: list[Rule] = [NotNull(c) for c, r in counts.items() if r["filled"] >= (1 - tolerance) * r["rows"]]
    rules += [Unique(c) for c, r in counts.items() if r["repeated"] <= tolerance * r["filled"]]
    rules += _bounds(table, [c for c, t in types.items() if isinstance(t, NumericType) and c not in keys and c in counts], tolerance)

    filled = {c: counts[c]["filled"] for c in texts if c in counts}
    texts_only = values.where(given & F.col("column").isin(list(filled)))
    if filled:
        least = F.create_map(*[F.lit(v) for c, n in filled.items() for v in (c, VALUE_SHARE * n)])
        common: dict[str, list] = {}
        for row in texts_only.where((F.col("n") >= least[F.col("column")]) & (F.btrim("value") != "")).collect():  # at most 1 / VALUE_SHARE a column
            common.setdefault(row["column"], []).append(row)
        sets = {c: InSet(c, tuple(sorted(r["value"] for r in found))) for c, found in common.items() if sum(r["n"] for r in found) >= (1 - tolerance) * filled[c]}
        rules += [*sets.values(), *_formats(texts_only.where(~F.col("column").isin(list(sets))), filled, tolerance)]

    checked = validate(table, Suite(suite, tuple(rules))).collect() if rules else []
    suggested = [
        (suite, r.column, r.name, getattr(r, "min_value", None), getattr(r, "max_value", None), getattr(r, "pattern", None), list(getattr(r, "values", ())) or None, c["row_count"], c["unexpected_count"])
        for r, c in zip(rules, checked)
        if c["unexpected_count"] <= tolerance * c["row_count"]
    ]
    form = StructType([*RULE_SUITES.fields, StructField("row_count", LongType()), StructField("unexpected_count", LongType())])
    return table.sparkSession.createDataFrame(sorted(suggested, key=lambda s: s[1:3]), form)
