"""Cleaning typed taxon labels to known taxon codes.

A typed label is put in Unicode NFC, stripped of surrounding white space
(no-break space included), lower-cased, and each run of spaces or
underscores becomes a hyphen; it is kept only when it equals a known code.

Spark has no Unicode normalisation function, so the cleaning runs in a
vectorised pandas UDF. It is only ever applied to the *distinct* labels of
a table (a few hundred spellings), never per row: callers aggregate by the
raw label first and map the aggregate.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from calyx.session import write_table

_RUNS = re.compile(r"[ _]+")


def clean_label_text(value: str | None) -> str | None:
    """The cleaned spelling of one label (before matching known codes)."""
    if value is None:
        return None
    return _RUNS.sub("-", unicodedata.normalize("NFC", value).strip().lower())


def _clean_label_udf():
    """The vectorised cleaner, built as a closure so executors need no copy of this package."""
    def clean(labels: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud
        runs = _re.compile(r"[ _]+")
        return labels.map(lambda v: runs.sub("-", _ud.normalize("NFC", v).strip().lower()), na_action="ignore")
    return F.pandas_udf(clean, StringType())


def clean_label(labels: Column) -> Column:
    """Column of cleaned spellings (see :func:`clean_label_text`)."""
    return _clean_label_udf()(labels)


def label_code_map(labels: DataFrame, taxa: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, taxon_code)`` for every distinct non-null label in ``labels``.

    ``taxon_code`` is null when the cleaned label is not a code of ``taxa``.
    Pass the raw delivery table: its distinct labels cover every derived
    frame, and finding them is one light scan with map-side distinct. The
    map is written once; Spark broadcasts it when the files are small enough.
    """
    distinct = labels.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    codes = taxa.select(F.col("taxon_code").alias("_code")).distinct()
    cleaned = distinct.withColumn("_clean", clean_label(F.col("label")))
    mapped = cleaned.join(codes, cleaned["_clean"] == codes["_code"], "left") \
        .select("label", F.col("_code").alias("taxon_code"))
    return write_table(mapped, "label-codes")


def with_taxon_code(df: DataFrame, code_map: DataFrame, label_col: str = "label",
                    out: str = "taxon_code") -> DataFrame:
    """Attach the canonical code of ``df[label_col]`` (null when unknown)."""
    m = code_map.select(F.col("label").alias("_lbl"), F.col("taxon_code").alias(out))
    # The map holds non-null labels only, so a null label finds no code.
    return df.join(m, df[label_col] == m["_lbl"], "left").drop("_lbl")


def strip_cr(col: Column) -> Column:
    """Drop one trailing carriage return (text of CRLF origin)."""
    return F.regexp_replace(col, "\r$", "")
