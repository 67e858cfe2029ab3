"""Column functions for prediction requests: spellings to the training vocabulary,
input-domain checks, risk factors and report labels.

All of them are plain Catalyst expressions, so they run inside whole-stage codegen and
work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradle.functions.recode import MISSING, PLURALITY_LABELS, PLURALITY_NAMES, label_count

FEATURES = ("is_male", "mother_age", "plurality", "gestation_weeks", "cigarette_use",
            "alcohol_use")

# Spellings clients send, after trimming spaces and lower-casing.
MALE_TRUE = ("true", "1", "boy", "male")
MALE_FALSE = ("false", "0", "girl", "female")
HABIT_TRUE = ("true", "1", "yes")
HABIT_FALSE = ("false", "0", "no")
PLURALITY_WORDS = {"single": 1, "twins": 2, "triplets": 3, "quadruplets": 4,
                   "quintuplets": 5}

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
WHOLE_TEXT = r"^([0-9]+)(\.0*)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalized(col: Column | str) -> Column:
    """Value without leading or trailing U+0020 spaces, lower-cased."""
    return F.lower(F.trim(_c(col)))


def encode_sex(col: Column | str) -> Column:
    n = normalized(col)
    return (F.when(n.isin(*MALE_TRUE), F.lit("true"))
            .when(n.isin(*MALE_FALSE), F.lit("false")))


def encode_number(col: Column | str) -> Column:
    """ASCII decimal text with optional sign and fraction as a double, else null."""
    t = F.trim(_c(col))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def plurality_count(col: Column | str) -> Column:
    """Count named by a plurality spelling: "(k)", a leading name, or a whole number.

    Counts are digits without leading zeros, of any length.
    """
    n = normalized(col)
    inside = F.regexp_extract(n, r"\(([0-9]+)\)", 1)
    word = F.regexp_extract(n, "^(" + "|".join(PLURALITY_WORDS) + ")", 1)
    by_word = None
    for name, count in PLURALITY_WORDS.items():
        by_word = (F.when(word == name, F.lit(str(count))) if by_word is None
                   else by_word.when(word == name, F.lit(str(count))))
    digits = (F.when(inside != "", inside).when(word != "", by_word)
              .when(n.rlike(WHOLE_TEXT), F.regexp_extract(n, WHOLE_TEXT, 1)))
    return F.regexp_replace(digits, "^0+(?=[0-9])", "")


def count_label(count: Column | str) -> Column:
    """Counts 1 to 5 as their category labels, other counts as digits."""
    k = _c(count)
    out = None
    for code, label in PLURALITY_LABELS.items():
        out = (F.when(k == str(code), F.lit(label)) if out is None
               else out.when(k == str(code), F.lit(label)))
    return out.otherwise(k)


def encode_plurality(col: Column | str) -> Column:
    return count_label(plurality_count(col))


def encode_habit(col: Column | str) -> Column:
    n = normalized(col)
    return (F.when(n.isin(*HABIT_TRUE), F.lit("true"))
            .when(n.isin(*HABIT_FALSE), F.lit("false"))
            .otherwise(F.lit(MISSING)))


ENCODED_COLUMNS = ("is_male", "mother_age", "plurality_category", "gestation_weeks",
                   "cigarette_use_str", "alcohol_use_str")


def encode_requests(df: DataFrame, keep: tuple[str, ...] = ("request_id", "endpoint_id",
                                                             "client")) -> DataFrame:
    """Raw request strings to the encoded training columns."""
    return df.select(
        *keep,
        encode_sex("is_male").alias("is_male"),
        encode_number("mother_age").alias("mother_age"),
        encode_plurality("plurality").alias("plurality_category"),
        encode_number("gestation_weeks").alias("gestation_weeks"),
        encode_habit("cigarette_use").alias("cigarette_use_str"),
        encode_habit("alcohol_use").alias("alcohol_use_str"),
    )


@dataclass(frozen=True)
class Domains:
    """Inclusive input domains of the request form."""

    age: tuple[float, float] = (12, 60)
    gestation: tuple[float, float] = (20, 45)
    plurality: tuple[int, int] = (1, 5)


CURRENT_FORM = Domains()
# The older apps' domains.
OLDER_FORM = Domains(age=(10, 100), gestation=(10, 50), plurality=(1, 4))


def violations(domains: Domains = CURRENT_FORM, is_male: str = "is_male",
               mother_age: str = "mother_age", plurality: str = "plurality_category",
               gestation: str = "gestation_weeks") -> Column:
    """Ordered list of the rules an encoded request breaks; empty when valid."""
    age, ges = F.col(mother_age), F.col(gestation)
    lo, hi = domains.plurality
    allowed = [PLURALITY_LABELS[k] for k in range(lo, hi + 1) if k in PLURALITY_LABELS]
    p = F.col(plurality)
    return F.array_compact(F.array(
        F.when(F.col(is_male).isNull(), F.lit("is_male")),
        F.when(age.isNull() | ~age.between(*domains.age), F.lit("mother_age")),
        F.when(p.isNull() | ~p.isin(*allowed), F.lit("plurality")),
        F.when(ges.isNull() | ~ges.between(*domains.gestation), F.lit("gestation_weeks")),
    ))


def validate_requests(encoded: DataFrame, domains: Domains = CURRENT_FORM) -> DataFrame:
    """Adds ``violations`` and ``valid`` to encoded requests."""
    return (encoded.withColumn("violations", violations(domains))
            .withColumn("valid", F.size("violations") == 0))


def risk_flags(cigarette: str = "cigarette_use_str", alcohol: str = "alcohol_use_str",
               gestation: str = "gestation_weeks",
               plurality: str = "plurality_category") -> Column:
    """The app's risk factors in its fixed order; an empty array when none apply."""
    k = label_count(plurality)
    name = None
    for code, label in PLURALITY_NAMES.items():
        if code < 2:
            continue
        name = (F.when(k == code, F.lit(label)) if name is None
                else name.when(k == code, F.lit(label)))
    name = name.otherwise(F.col(plurality))
    return F.array_compact(F.array(
        F.when(F.col(cigarette) == "true", F.lit("Cigarette use during pregnancy")),
        F.when(F.col(alcohol) == "true", F.lit("Alcohol use during pregnancy")),
        F.when(F.col(gestation) < 37, F.lit("Premature birth (< 37 weeks)")),
        F.when(k > 1, F.concat(F.lit("Multiple birth ("), name, F.lit(")"))),
    ))


def describe_labels(df: DataFrame) -> DataFrame:
    """Encoded features as the upper-case labels of the explanation report."""
    def habit(col: str, word: str) -> Column:
        c = F.col(col)
        return (F.when(c == "true", F.lit(word)).when(c == "false", F.lit("NO " + word))
                .when(c == MISSING, F.lit("UNKNOWN")))

    sex = F.col("is_male")
    return df.select(
        "request_id",
        F.when(sex == "true", F.lit("BOY")).when(sex == "false", F.lit("GIRL"))
        .alias("sex_label"),
        habit("cigarette_use_str", "SMOKING").alias("smoking_label"),
        habit("alcohol_use_str", "DRINKING").alias("drinking_label"),
        F.upper("plurality_category").alias("plurality_label"),
    )
