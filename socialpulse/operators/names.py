"""One display name per user from the spellings in posts and comments."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "".join(map(chr, [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))


@F.pandas_udf(StringType())
def spelling(names: pd.Series) -> pd.Series:
    """Composed Unicode form (NFC) without white space at either end."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).strip(WHITE_SPACE), na_action="ignore")


def display_names(*tables: DataFrame) -> DataFrame:
    """(user_id, display_name): each user's most frequent spelling over all rows.

    Tables have user_id and user_name. Equally frequent spellings are ordered by code
    points; a user whose names are all empty has a null. Rows are counted per name
    first, so only distinct names of a user leave the JVM to be normalised.
    """
    votes = None
    for table in tables:
        rows = table.select("user_id", "user_name")
        votes = rows if votes is None else votes.unionByName(rows)
    counted = votes.groupBy("user_id", "user_name").agg(F.count(F.lit(1)).alias("n"))
    spelt = counted.select("user_id", "n", spelling("user_name").alias("name"))
    totals = spelt.groupBy("user_id", "name").agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col("name") != "", F.struct((-F.col("n")).alias("order"), F.col("name"))))
    return totals.groupBy("user_id").agg(best.alias("best")).select("user_id", F.col("best.name").alias("display_name"))
