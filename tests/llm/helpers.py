"""Odd documents that the tests of several operators share."""

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "two words",
    "one",
    "É è ñ 漢字 emoji 👩‍👩‍👧 ñandú x y\x85z",
    "it's we'll they've I'd 's 't're ''s don't 'S x'",
    "a  b   c\n\n d\r\n\te \n",
    "the cat sat on the mat " * 40,
    "\x00\x01 control \x7f",
    "word " * 30000,
    "x" * 70000,
]


def documents(spark: SparkSession, texts=ODD_TEXTS, **extra) -> DataFrame:
    """Documents with ids from 0 in steps of 10, and columns whose names may clash."""
    rows = [(10 * i, t, "en" if i % 2 else None, "web", 0, True) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, kept boolean"
    )
