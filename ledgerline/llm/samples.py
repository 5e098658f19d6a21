"""Bounded samples of labelled rows to fit classifiers on, and the split into folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no classifier learns from.

    The fold is the CRC-32 of the id's decimal text; a null id counts as an
    empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


def bounded_sample(rows: DataFrame, label: str, key: Column, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all of them where there are fewer.

    Rows are chosen by a hash of ``key``, so the same ones each time. Labels
    are counted first; a classifier's labels are few. Null labels are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    chance = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.lit(0.0)
    for r in counts:
        share = F.when(F.col(label) == r[label], F.lit(most / r["count"])).otherwise(share)
    return rows.where(chance < share)
