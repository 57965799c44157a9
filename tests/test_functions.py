"""Column functions on hand-picked values, including dirty ones."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskledger.functions import (
    ascii_header_key,
    clean_key,
    collapse_whitespace,
    parse_decimal_comma,
    parse_register_timestamp,
    plant_code,
    record_id,
    risk_level,
    slugify,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_slugify(spark):
    got = one_col(spark, ["Ação / Área", "Nº", "Risk Score (%)", "  Creation  Date ", None, "Item Nº"], slugify)
    assert got == ["acao_area", "n", "risk_score", "creation_date", None, "item_n"]


def test_ascii_header_key(spark):
    got = one_col(spark, ["Plánt ", "AÇÃO", "Due Date", "personincharge", "Nº"], ascii_header_key)
    assert got == ["PLANT", "ACAO", "DUE DATE", "PERSONINCHARGE", "NO"]


def test_clean_key(spark):
    got = one_col(spark, [" pla_1.024\t", "PLA_10\r\n", "pla_1\u00a0000", "PLA_1,5", "pla 2"], clean_key)
    assert got == ["PLA_1024", "PLA_10", "PLA_1000", "PLA_15", "PLA 2"]


def test_collapse_whitespace(spark):
    got = one_col(spark, ["In  progress ", "Completed\tearly", " Manager  34", "a b"], collapse_whitespace)
    assert got == ["In progress", "Completed early", "Manager 34", "a b"]


def test_risk_level(spark):
    got = one_col(spark, ["1 - Very High", "Very Low", "high", "2 - High", "Medium", "Alto", None, " Low "],
                  risk_level)
    assert got == [1, 4, None, 2, 3, None, None, 4]


def test_plant_code_whole_word_and_substring(spark):
    values = ["Plant B", "Plant C", None, "Planta A", "plant a", "Delta Assembly", " PLANT  B "]
    assert one_col(spark, values, plant_code) == ["PLB", "UNK", "UNK", "PLA", "PLA", "UNK", "PLB"]
    assert one_col(spark, values, lambda c: plant_code(c, substring=True)) == \
        ["PLA", "PLA", "UNK", "PLA", "PLA", "PLA", "PLA"]


def test_record_id_null_item(spark):
    df = spark.createDataFrame([("PLA", None), ("PLA", "10")], "c string, i string")
    assert [r[0] for r in df.select(record_id("c", "i")).collect()] == [None, "PLA_10"]


def test_decimal_comma(spark):
    got = one_col(spark, ["12,5", "87", "1.234,5", "n/a", "", "-", None, "-3,25", " 4"], parse_decimal_comma)
    assert got == [12.5, 87.0, None, None, None, None, None, -3.25, None]
    thousands = one_col(spark, ["1.234,5"], lambda c: parse_decimal_comma(c, thousands="."))
    assert thousands == [1234.5]


def test_register_timestamp(spark):
    values = ["2025-03-04", "04/03/2025", "31/02/2025", "None", "2024-02-10 10:11:12", "2024-02-10T10:11:12",
              " 2024-01-05 ", "1/3/2024", "N/A", "", None, "2024-02-30"]
    got = one_col(spark, values, parse_register_timestamp)
    assert got == [dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 4), None, None, dt.datetime(2024, 2, 10, 10, 11, 12),
                   dt.datetime(2024, 2, 10, 10, 11, 12), dt.datetime(2024, 1, 5), None, None, None, None, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aáàâãäçéèêëíìîïñóòôõöúùûüAÁÇÉÑÖÜ _-/%()º0123456789", max_size=12),
                min_size=1, max_size=8))
def test_slugify_agrees_with_unicodedata(spark, words):
    import re

    def py(s):
        t = unicodedata.normalize("NFD", s.lower())
        t = "".join(c for c in t if not unicodedata.combining(c))
        return re.sub(r"[^a-z0-9]+", "_", t).strip("_")

    assert one_col(spark, words, slugify) == [py(w) for w in words]


@pytest.mark.parametrize("value", ["PLA_ 1.0\t2", "x"])
def test_clean_key_idempotent(spark, value):
    once = one_col(spark, [value], clean_key)
    assert one_col(spark, once, clean_key) == once
