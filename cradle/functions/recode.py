"""Column functions that recode birth-record fields into training categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cradle.functions.fingerprint import fingerprint64

# Plurality codes 1 to 5 and the category labels the models train on.
PLURALITY_LABELS = {1: "Single(1)", 2: "Twins(2)", 3: "Triplets(3)", 4: "Quadruplets(4)",
                    5: "Quintuplets(5)"}
# The same five as they appear in risk messages, without the count.
PLURALITY_NAMES = {1: "Single", 2: "Twins", 3: "Triplets", 4: "Quadruplets", 5: "Quintuplets"}

MISSING = "Unknown"
SPLITS = ("TRAIN", "VALIDATE", "TEST")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_category(col: Column | str) -> Column:
    """Boolean to "true" / "false"; null stays null."""
    return _c(col).cast("string")


def label_codes(col: Column | str, labels: dict[int, str] = PLURALITY_LABELS,
                keep_other: bool = True) -> Column:
    """Named label for known codes; other codes as their digits, or null."""
    c = _c(col)
    out = None
    for code, label in labels.items():
        out = (F.when(c == code, F.lit(label)) if out is None
               else out.when(c == code, F.lit(label)))
    return out.otherwise(c.cast("string") if keep_other else F.lit(None).cast("string"))


def fill_category(col: Column | str, missing: str = MISSING) -> Column:
    """Cast to string and make null a category of its own."""
    return F.coalesce(_c(col).cast("string"), F.lit(missing))


def label_count(label: Column | str) -> Column:
    """Plurality count of a category label: k in "Name(k)", else the label as a number."""
    c = _c(label)
    inside = F.regexp_extract(c, r"\(([0-9]+)\)$", 1)
    return F.when(inside != "", inside.try_cast("bigint")).otherwise(c.try_cast("bigint"))


def split_key(year: Column | str = "year", month: Column | str = "month",
              wday: Column | str = "wday", state: Column | str = "state",
              birth_state: Column | str = "mother_birth_state") -> Column:
    """Key the split is hashed from: year, month, weekday (null as 0), two states
    (null as "Unknown"), joined without separator; null when year or month is null."""
    return F.concat(
        _c(year).cast("string"), _c(month).cast("string"),
        F.coalesce(_c(wday).cast("string"), F.lit("0")),
        F.coalesce(_c(state), F.lit(MISSING)),
        F.coalesce(_c(birth_state), F.lit(MISSING)),
    )


def split_remainder(fingerprint: Column | str) -> Column:
    """|h| mod 10 as an int. ``abs(h % 10)`` avoids the overflow of ``abs`` at the
    smallest long and the sign flip that ``pmod`` would give for negative hashes."""
    return F.abs(_c(fingerprint) % 10).cast("int")


def assign_split(remainder: Column | str, weights: tuple[int, int, int] = (8, 1, 1)) -> Column:
    """Remainders below the first weight go to TRAIN, the next to VALIDATE, the rest
    (and null) to TEST."""
    r = _c(remainder)
    train, validate, _ = weights
    return (F.when(r < train, F.lit("TRAIN"))
            .when(r < train + validate, F.lit("VALIDATE"))
            .otherwise(F.lit("TEST")))


def data_split(key: Column | str) -> Column:
    """Split of a key, by its Fingerprint64 remainder; a null key goes to TEST."""
    return assign_split(split_remainder(fingerprint64(_c(key))))
