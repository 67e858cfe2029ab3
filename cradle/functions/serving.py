"""Column functions of the prediction app: the fixed reference model, weight band,
unit conversions and position within the normal range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cradle.functions.recode import label_count

# Normal birth-weight range of the app, in pounds.
NORMAL_LOW = 5.5
NORMAL_HIGH = 8.5
KG_PER_LB = 0.453592
OZ_PER_LB = 16

BAND_MESSAGES = {
    "Low": "This weight is below the normal range (5.5-8.5 lbs).",
    "High": "This weight is above the normal range (5.5-8.5 lbs).",
    "Normal": "This weight is within the normal range (5.5-8.5 lbs).",
}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def reference_model(gestation: Column | str = "gestation_weeks",
                    age: Column | str = "mother_age",
                    plurality: Column | str = "plurality_category",
                    is_male: Column | str = "is_male",
                    cigarette: Column | str = "cigarette_use_str") -> Column:
    """The fixed linear model M over encoded features, in pounds.

    (800 + 30 (g - 39) + 2 (a - 30) - 50 (k - 1) + 25 [boy] - 40 [smoker]) / 100
    """
    g, a, k = _c(gestation), _c(age), label_count(plurality)
    boy = F.when(_c(is_male) == "true", F.lit(25)).otherwise(F.lit(0))
    smoker = F.when(_c(cigarette) == "true", F.lit(40)).otherwise(F.lit(0))
    return ((F.lit(800) + F.lit(30) * (g - 39) + F.lit(2) * (a - 30) - F.lit(50) * (k - 1)
             + boy - smoker) / F.lit(100)).cast("double")


def _usable(p: Column) -> Column:
    return p.isNotNull() & ~F.isnan(p)


def band(col: Column | str, low: float = NORMAL_LOW, high: float = NORMAL_HIGH) -> Column:
    """"Low" below ``low``, "High" above ``high``, "Normal" between (both inclusive)."""
    p = _c(col)
    return F.when(_usable(p), F.when(p < low, F.lit("Low")).when(p > high, F.lit("High"))
                  .otherwise(F.lit("Normal")))


def band_status(band_col: Column | str) -> Column:
    b = _c(band_col)
    return F.when(b.isin("Low", "High"), F.lit("warning")).when(b == "Normal",
                                                                 F.lit("success"))


def band_message(band_col: Column | str) -> Column:
    b = _c(band_col)
    out = None
    for name, text in BAND_MESSAGES.items():
        out = (F.when(b == name, F.lit(text)) if out is None
               else out.when(b == name, F.lit(text)))
    return out


def _guarded(p: Column, value: Column) -> Column:
    return F.when(_usable(p), value)


def weight_lb(col: Column | str) -> Column:
    p = _c(col)
    return _guarded(p, F.round(p, 2))


def weight_kg(col: Column | str) -> Column:
    p = _c(col)
    return _guarded(p, F.round(p * KG_PER_LB, 2))


def weight_oz(col: Column | str) -> Column:
    p = _c(col)
    return _guarded(p, F.round(p * OZ_PER_LB, 1))


def range_position(col: Column | str, low: float = NORMAL_LOW,
                   span: float = NORMAL_HIGH - NORMAL_LOW) -> Column:
    """min(max(p - low, 0), span) / span; null for null or NaN, which ``least`` and
    ``greatest`` would otherwise skip."""
    p = _c(col)
    return _guarded(p, F.least(F.greatest(p - low, F.lit(0.0)), F.lit(span)) / F.lit(span))


def reference_terms() -> dict[str, callable]:
    """The fixed model's additive term of each request feature, in pounds.

    The model is their sum plus 8; ``alcohol_use`` has no term. Each value maps a
    column (encoded as in training) to the term's value.
    """
    def boy(c: Column) -> Column:
        return F.when(c == "true", F.lit(0.25)).otherwise(F.lit(0.0))

    def smoker(c: Column) -> Column:
        return F.when(c == "true", F.lit(-0.40)).otherwise(F.lit(0.0))

    return {
        "is_male": boy,
        "mother_age": lambda c: (c - 30) * F.lit(0.02),
        "plurality_category": lambda c: (label_count(c) - 1) * F.lit(-0.5),
        "gestation_weeks": lambda c: (c - 39) * F.lit(0.30),
        "cigarette_use_str": smoker,
        "alcohol_use_str": lambda c: F.lit(0.0),
    }


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of an instant, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / day).cast("int"))
