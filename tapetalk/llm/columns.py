"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    explode_outer,
    lit,
    make_valid_utf8,
    replace,
    split,
)


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_lines(text: Column | str) -> Column:
    return split(coalesce(text, lit("")), "\n")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Literal replacements and a single-character split avoid the regex engine."""
    for whitespace_char in "\t\n\x0b\x0c\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is wrapped in a generator expression so that it is evaluated once per row and Spark
    does not inline it into every downstream filter and projection.
    """
    temp_name = unique_column_name(df, "fields")
    df_with_struct = df.select("*", explode_outer(array(struct_col)).alias(temp_name))
    return df_with_struct.withColumns(
        {
            field: df_with_struct[temp_name][field]
            for field in df_with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
