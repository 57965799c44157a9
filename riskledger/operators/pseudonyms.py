"""Replacing names and identifiers by pseudonyms that still join and count."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns with names, identifiers or free text, and the domain of each: equal
# values of one domain get equal pseudonyms in every table.
PRIVATE_COLUMNS = {c: c for c in ("record_id", "plant", "plant_code", "area", "plan_id", "owner", "objective", "action")} | {
    "join_plan_id": "plan_id"}

# Values that say that nothing is known; they name nobody and stay.
PLACEHOLDERS = {"plan_id": ("unknown",)}


def pseudonymize(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with the private columns replaced; NULL stays NULL.

    A pseudonym is a keyed hash (HMAC-SHA-256, cut to 128 bits) of domain and
    value, so nobody can find a value by trying without the secret. The secret
    travels inside the function, not as a literal, which would show in plans
    and event logs."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()

    def replacement(domain: str):
        keep = PLACEHOLDERS.get(domain, ())

        def pseudonym(values: pd.Series) -> pd.Series:
            names = {v: v if v in keep else hmac.new(key, f"{domain}:{v}".encode(), hashlib.sha256).hexdigest()[:32]
                     for v in values.dropna().unique()}
            return values.map(names).astype(object).where(values.notna(), None)

        return F.pandas_udf(pseudonym, "string")

    return df.withColumns({c: replacement(domain)(F.col(c)) for c, domain in PRIVATE_COLUMNS.items() if c in df.columns})
