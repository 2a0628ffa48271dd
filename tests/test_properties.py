"""Property checks of the text functions against independent Python statements of them."""

from __future__ import annotations

import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions import mask_phone, tokens

# Made-up text drawn from Latin and full-width letters, digits, Han characters,
# separators and phone-like punctuation.
ALPHABET = st.sampled_from(list("abcXYZ0123456789 +-_,.") + ["手", "机", "云", "岚", "Ａ", "ｂ", "é", "ß", "\t"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)

HAN_OR_RUN = regex.compile(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", flags=regex.V1)


def python_tokens(text: str) -> list[str]:
    return HAN_OR_RUN.findall(text.lower())


def python_mask(text: str) -> str:
    return re.sub(r"([0-9]{3})[0-9]{4}([0-9]{4})", r"\1****\2", text)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_tokens_and_masks_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", tokens("t").alias("tok"), mask_phone("t").alias("masked")).collect()
    for row in rows:
        assert row.tok == python_tokens(row.t)
        assert row.masked == python_mask(row.t)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(digits=st.text(alphabet="0123456789", min_size=0, max_size=40))
def test_phone_mask_keeps_length_and_hides_four_per_group(spark, digits):
    masked = spark.createDataFrame([(digits,)], "t string").select(mask_phone(F.col("t"))).first()[0]
    assert len(masked) == len(digits)
    assert masked.count("*") == 4 * (len(digits) // 11)
