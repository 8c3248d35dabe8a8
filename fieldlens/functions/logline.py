"""Splitting of space-separated page-view log lines.

A line carries project, page title, request count and byte count separated
by single spaces.  Every single space separates two fields, so two spaces in
a row make an empty field; empty fields at the end of the line are dropped
(the rule of Java's ``String.split``), and an empty line is one empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlens.functions.casts import strict_long
from fieldlens.functions.columns import as_column

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"


def split_fields(line: str | Column) -> Column:
    """Array of the line's fields, trailing empty fields removed."""
    text = as_column(line)
    return F.split(F.rtrim(text), " ", -1)


def field(fields: Column, position: int) -> Column:
    """1-based field of a split line, or null when the line is shorter."""
    return F.get(fields, position - 1)


def line_problem(fields: Column) -> Column:
    """Why a split line is malformed, or null when it is well formed."""
    return problem_of(F.size(fields), strict_long(field(fields, 3)), strict_long(field(fields, 4)))


def problem_of(field_count: Column, requests: Column, size: Column) -> Column:
    """The reason from the field count and the two parsed numbers."""
    return (
        F.when(field_count < 4, F.lit(TOO_FEW_FIELDS))
        .when(requests.isNull() | size.isNull(), F.lit(BAD_NUMBER))
    )
