"""Domain rules of the risk register as Column expressions: plant codes,
record ids, risk levels and lifecycle codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk labels and their levels, tested as case-sensitive substrings in this
# order; 1 is the most severe.
RISK_SCALE = (("Very High", 1), ("High", 2), ("Medium", 3), ("Low", 4))

# Plant code rules: a whole word in the trimmed, uppercased plant name, tried
# in this order; anything else (NULL too) is UNK.
PLANT_CODE_RULES = ((r"\bA\b", "PLA"), (r"\bB\b", "PLB"))
UNKNOWN_PLANT_CODE = "UNK"

# Lifecycle statuses with their codes and weights.
STATUS_CODES = {"NEW": 1, "UNCHANGED": 2, "MITIGATED": 3, "DELETED": 4}
STATUS_WEIGHTS = {"NEW": 1, "UNCHANGED": 1, "MITIGATED": -1, "DELETED": -1}

# Levels 1 and 2 count as critical.
CRITICAL_LEVELS = (1, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_level(c: Column | str, scale=RISK_SCALE) -> Column:
    """Level of a risk label: first label of ``scale`` contained in it."""
    c = _col(c)
    expr = None
    for label, level in scale:
        cond = c.contains(label)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.cast("int")


def is_critical(level: Column | str) -> Column:
    return _col(level).isin(*CRITICAL_LEVELS)


def plant_code(c: Column | str, rules=PLANT_CODE_RULES, default: str = UNKNOWN_PLANT_CODE,
               substring: bool = False) -> Column:
    """Plant code of a free-typed unit name.

    ``rules`` are (regex, code) pairs tried in order against the trimmed,
    uppercased name. With ``substring=True`` a rule's letter only has to occur
    somewhere, which makes every name containing ``PLANT`` match ``A``.
    """
    name = F.upper(F.trim(_col(c)))
    expr = None
    for pattern, code in rules:
        if substring:
            pattern = pattern.replace(r"\b", "")
        cond = name.rlike(pattern)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default))


def record_id(code: Column | str, item: Column | str) -> Column:
    """``code || '_' || item``; NULL when either part is NULL."""
    return F.concat(_col(code), F.lit("_"), _col(item))


def effective_risk(after: Column | str, before: Column | str) -> Column:
    """Residual risk when rated, else the inherent one."""
    return F.coalesce(_col(after), _col(before))


def code_category(c: Column | str, n: int = 3) -> Column:
    """The first ``n`` characters of a safety code."""
    return F.substring(_col(c), 1, n)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month) as a date."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def status_code(status: Column | str) -> Column:
    s = _col(status)
    expr = None
    for name, code in STATUS_CODES.items():
        expr = F.when(s == name, F.lit(code)) if expr is None else expr.when(s == name, F.lit(code))
    return expr.cast("int")


def status_weight(status: Column | str) -> Column:
    s = _col(status)
    plus = [k for k, v in STATUS_WEIGHTS.items() if v > 0]
    minus = [k for k, v in STATUS_WEIGHTS.items() if v < 0]
    return F.when(s.isin(*plus), 1).when(s.isin(*minus), -1).otherwise(0).cast("int")
