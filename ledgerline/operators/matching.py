"""Find the clients of a bank taken over among our own clients.

Names are matched through deletion variants: two names that differ by at most
one character share a text if at most one character is left out of each. So
an equi-join on variants finds them, without comparing people pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def social_digits(social: str = "social") -> Column:
    """The ASCII digits of an identity number; null if it has none."""
    digits = F.regexp_replace(social, "[^0-9]", "")
    return F.when(digits != "", digits)


def deletion_variants(name: Column) -> Column:
    """``array<struct<cut, rest>>``: the name without its character at ``cut``, and whole with ``cut`` 0."""
    return F.transform(
        F.sequence(F.lit(0), F.length(name)),
        lambda cut: F.struct(
            cut.alias("cut"),
            F.when(cut == 0, name)
            .otherwise(F.concat(F.substring(name, F.lit(1), cut - 1), F.substring(name, cut + 1, F.length(name))))
            .alias("rest"),
        ),
    )


def _with_social(people: DataFrame, id_name: str) -> DataFrame:
    return people.select(F.col("client_id").alias(id_name), social_digits().alias("digits")).dropna(subset="digits").distinct()


def _by_variants(people: DataFrame, id_name: str, side: str) -> DataFrame:
    """People with a birth date, once for each pair of variants of their first and last name."""
    tidy = lambda name: F.lower(F.trim(name))
    named = people.select(
        F.col("client_id").alias(id_name),
        F.col("fulldate").alias(f"born_{side}"),
        tidy("first").alias(f"first_{side}"),
        tidy("last").alias(f"last_{side}"),
    ).dropna(subset=[f"born_{side}", f"first_{side}", f"last_{side}"]).distinct()
    return (
        named.select("*", F.explode(deletion_variants(F.col(f"first_{side}"))).alias("f"))
        .select("*", F.explode(deletion_variants(F.col(f"last_{side}"))).alias("l"))
        .select(
            *named.columns,
            # A short key; the join compares the dates and names themselves as well.
            F.xxhash64(f"born_{side}", "f.rest", "l.rest").alias("variant"),
            F.col("f.cut").alias(f"first_cut_{side}"),
            F.col("l.cut").alias(f"last_cut_{side}"),
        )
    )


def _same_name(name: str) -> Column:
    """Names equal or one character apart. Equal names share all their variants, and only the whole ones count."""
    ours, theirs = F.col(f"{name}_ours"), F.col(f"{name}_theirs")
    whole = (F.col(f"{name}_cut_ours") == 0) & (F.col(f"{name}_cut_theirs") == 0)
    return F.when(ours == theirs, whole).otherwise(F.levenshtein(ours, theirs) == 1)


def match_acquired_clients(acquired: DataFrame, clients: DataFrame) -> DataFrame:
    """Pairs of an acquired client and a client here that are one person.

    Both tables have the clients' columns. Two rows are one person if their
    ``social`` has the same digits, or if they were born on the same day and
    first and last name, trimmed and in lower case, each differ by at most one
    character. Returns each distinct pair of ids once: ``acquired_id``,
    ``client_id``, ``same_social`` and ``same_name``. Acquired clients without
    a match have one row, with a null ``client_id``. Rows without a
    ``client_id`` here match nothing.
    """
    known = clients.where(F.col("client_id").isNotNull())
    socials = _with_social(acquired, "acquired_id").join(_with_social(known, "client_id"), "digits")
    names = _by_variants(acquired, "acquired_id", "theirs").join(_by_variants(known, "client_id", "ours"), "variant")
    names = names.where((F.col("born_ours") == F.col("born_theirs")) & _same_name("first") & _same_name("last"))
    flagged = lambda found, social: found.select(
        "acquired_id", "client_id", F.lit(social).alias("same_social"), F.lit(not social).alias("same_name")
    )
    # Every acquired client is there once without a match, which gives way to its matches.
    none = acquired.select(
        F.col("client_id").alias("acquired_id"), F.lit(None).cast("string").alias("client_id"),
        F.lit(False).alias("same_social"), F.lit(False).alias("same_name"),
    )
    pairs = flagged(socials, True).unionByName(flagged(names, False)).groupBy("acquired_id", "client_id").agg(
        F.max("same_social").alias("same_social"), F.max("same_name").alias("same_name")
    )
    matched = pairs.select(F.col("acquired_id").alias("_matched")).distinct()
    unmatched = none.distinct().join(matched, F.col("acquired_id").eqNullSafe(F.col("_matched")), "left_anti")
    return pairs.unionByName(unmatched)
