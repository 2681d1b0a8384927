"""Finding patients' names that masking left readable in the raw layer.

Names and texts are compared as sequences of lower-case words, so case,
punctuation and spacing don't matter. Only digests of word sequences are
shuffled; clear names never leave the scan's projection.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Searched raw tables and the column that identifies a row.
SEARCHED_TABLES = {"raw_appointments": "Nr", "raw_receipts": "Nr", "raw_invoices": "Id", "raw_invoice_line_items": "Nr"}
WORD = r"[\p{L}\p{Nd}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _digest(words: Column) -> Column:
    return F.sha2(F.lower(F.array_join(words, " ")), 256)


def name_digests(names: DataFrame) -> DataFrame:
    """``words`` (their number) and ``digest`` of every name in column ``PAT_Name``.

    'Last, First' also gives 'First Last'. Names of one word are left out, as
    they could be any word.
    """
    name = F.col("PAT_Name")
    comma = F.instr(name, ",")
    turned = F.concat(F.substring(name, comma + 1, F.length(name)), F.lit(" "), F.substring(name, F.lit(1), comma - 1))
    forms = names.select(F.explode(F.array(_words(name), F.when(comma > 0, _words(turned)))).alias("form"))
    return forms.where(F.size("form") >= 2).select(F.size("form").alias("words"), _digest(F.col("form")).alias("digest")).distinct()


def _texts(raw: DataFrame, table: str) -> DataFrame:
    """Every string value of a raw table that has at least two words."""
    strings = [f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _words(F.col(c)).alias("words")) for c in strings]))
    found = raw.select(F.lit(table).alias("table_name"), F.col(SEARCHED_TABLES[table]).alias("row_id"), values.alias("value"))
    return found.select("table_name", "value.column_name", "row_id", F.col("value.words").alias("text")).where(F.size("text") >= 2)


def unmasked_patient_names(raw: Mapping[str, DataFrame], *names: DataFrame) -> DataFrame:
    """``table_name``, ``column_name`` and ``row_id`` of every text that shows a name of any patient in ``names``.

    A text shows a name if the name's words stand in it side by side. Every
    run of as many words as some name has is looked up among the names; only
    these few numbers of words reach the driver. The names are the hashed side
    of the lookup and the texts stream past them unsorted, so words that very
    many rows share, such as an insurer's name, need no memory for each row.
    """
    known = name_digests(reduce(DataFrame.unionByName, [n.select("PAT_Name") for n in names]))
    lengths = [r["words"] for r in known.select("words").distinct().collect()]
    texts = reduce(DataFrame.unionByName, [_texts(df, table) for table, df in raw.items()])

    def runs(length: int) -> Column:
        starts = F.when(F.size("text") >= length, F.sequence(F.lit(1), F.greatest(F.size("text") - length + 1, F.lit(1))))
        return F.coalesce(F.transform(starts, lambda at: _digest(F.slice("text", at, length))), F.array().cast("array<string>"))

    none = F.array().cast("array<string>")
    looked_up = texts.select("table_name", "column_name", "row_id", F.explode(F.array_distinct(F.concat(none, *map(runs, lengths)))).alias("digest"))
    return looked_up.join(known.select("digest").hint("shuffle_hash"), "digest", "left_semi").select("table_name", "column_name", "row_id").distinct()
