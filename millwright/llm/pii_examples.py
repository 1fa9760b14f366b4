"""Synthetic labelled sentences for training the PII detector when no annotated data is available.

All values are pseudorandom. In a format, ``#`` is a digit, ``?`` a letter, ``%`` a hexadecimal digit
and a trailing ``!`` the Luhn check digit.
"""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millwright.llm.frames import with_struct_fields
from millwright.llm.pii_candidates import passes_luhn
from millwright.llm.spans import let

_NEUTRAL_PREFIXES = "|and then |it was |see: |from the\n|we had ("
_NON_PII_NUMBER_PREFIXES = (
    "order |Invoice no. |ref: |serial |part |ISBN |tracking number |total |build "
)
_SUFFIXES = "| and so on|. Next|, which|\nThe|) or|!"
# Each entry holds the PII kind (empty for negatives), its value formats and its possible prefixes.
_TEMPLATES = (
    (
        "email",
        "?????.????@??????.com|????##@????.???.org|??ü??@?????.de|????? [at] ????? [dot] com"
        "|????(at)??????.net|?????? at ????? dot org|????? @ ?????.com",
        f"{_NEUTRAL_PREFIXES}|email: |write to |Contact ",
    ),
    (
        "ip",
        "1##.##.1##.#|##.1##.#.##|1##[.]##[.]#[.]1##|2001:db8::%%%:%%%#"
        "|2%%%:%%%:%%%%:%:%%%%:%%%:%%%%:%%%%",
        f"{_NEUTRAL_PREFIXES}|IP |login from |client ",
    ),
    (
        "card",
        "4##############!|5### #### #### ###!|4###.####.####.###!|37## ###### ####!"
        "|4###/####/####/###!",
        f"{_NEUTRAL_PREFIXES}|card |Visa: ",
    ),
    ("card", "4### #### #### ####|5###############", "card number |Visa |tarjeta: "),
    (
        "phone",
        "+# (###) ###-####|+## ## #######|(###) ###-####|###-###-####|###.###.####|0## ########"
        "|0# ## ## ## ##|0###/#######|+##/###/######",
        f"{_NEUTRAL_PREFIXES}|call |Tel. |phone: ",
    ),
    (
        "phone",
        "##########|###-####|### ### ###",
        "call |Tel. |phone: |mobile number |fax ",
    ),
    ("national_id", "###-##-####", f"{_NEUTRAL_PREFIXES}|SSN: "),
    ("national_id", "#########|### ## ####", "SSN |social security no. |taxpayer id "),
    (
        "",
        "################|#############|##########|#########|#######|20##-0#-1#|1#.0#.19##"
        "|0#/1#/20##|19##-20##|1## ### ###|#.###.###|3.########|1#:3#:0#|3##.4##.#.9##"
        "|1# 2# 3# 4# 5#|?????@????|???? @ ##|???? @ #.##|?%%#########?%%|?%#######?%%%|0#########",
        f"{_NEUTRAL_PREFIXES}|{_NON_PII_NUMBER_PREFIXES}",
    ),
    (
        "",
        "###-###-####|###-####|97#-#-###-#####-#|#### #### ####",
        _NON_PII_NUMBER_PREFIXES,
    ),
)
_ALPHABETS = {"#": digits, "?": ascii_lowercase, "%": digits + "abcdef"}


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6000
) -> DataFrame:
    """Generate deterministic rows of ``text`` and ground-truth ``spans``, including hard negatives."""
    templates = [
        "\t".join([kind, value_format, prefixes])
        for kind, formats, prefixes in _TEMPLATES
        for value_format in formats.split("|")
    ]
    templates_df = spark.range(num_examples, numPartitions=1).withColumn(
        "form", split(_pick_by_hash(lit(templates), lit("form")), "\t")
    )
    kind, value_format, prefixes = (col("form")[i] for i in range(3))
    parts = struct(
        kind.alias("kind"),
        _pick_by_hash(split(prefixes, r"\|"), lit("opening")).alias("opening"),
        _fill_template(value_format).alias("value"),
        _pick_by_hash(lit(_SUFFIXES.split("|")), lit("ending")).alias("ending"),
    )
    span_expr = (
        "struct(length(opening) AS start, length(opening) + length(value) AS end, kind)"
    )
    return with_struct_fields(templates_df, parts).selectExpr(
        "concat(opening, value, ending) AS text",
        f"if(kind = '', array(), array({span_expr})) AS spans",
    )


def _pick_by_hash(options: Column, salt: Column) -> Column:
    return options[pmod(xxhash64("id", salt), size(options)).cast("int")]


def _fill_template(value_format: Column) -> Column:
    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = [
            when(char == placeholder, _pick_by_hash(split(lit(alphabet), ""), position))
            for placeholder, alphabet in _ALPHABETS.items()
        ]
        return coalesce(*replacements, char)

    def fill_check_digit(value: Column) -> Column:
        candidates = transform(
            split(lit(digits), ""), lambda digit: replace(value, lit("!"), digit)
        )
        return when(
            value.endswith("!"), F.filter(candidates, passes_luhn)[0]
        ).otherwise(value)

    return let(
        array_join(transform(split(value_format, ""), fill_placeholder), ""),
        fill_check_digit,
    )
