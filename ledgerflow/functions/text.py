"""Text columns of the published record: phone, order codes and product codes.

Composition uses ``concat``, so one null part makes the whole value null, as the
record demands; nothing is trimmed or case-folded unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.columns import col_of


def format_phone(ddd: Column | str, tel: Column | str) -> Column:
    """``(`` + first 2 characters of the area code + ``)`` + first 9 of the number.

    No trimming: ``'011'`` and ``'98765-4321'`` give ``'(01)98765-432'``; an empty area
    code gives ``'()'`` before the number; a null part gives null.
    """
    return F.concat(
        F.lit("("),
        F.substring(col_of(ddd), 1, 2),
        F.lit(")"),
        F.substring(col_of(tel), 1, 9),
    )


def order_code_from_invoice(nfno: Column | str, nfse: Column | str) -> Column:
    """Invoice number in plain decimal, ``/``, then the whole series unchanged."""
    return F.concat(col_of(nfno).cast("string"), F.lit("/"), col_of(nfse))


def order_code_from_doc(doc: Column | str) -> Column:
    """The return order code derived from a movement's document text.

    Text before the first ``/``, then ``/``, then at most 2 characters after it. A
    document without a slash gives ``/`` plus its first 2 characters (``'777'`` gives
    ``'/77'``). Spaces and case are kept; a null document gives null.
    """
    d = col_of(doc)
    slash = F.locate("/", d)
    with_slash = F.concat(
        d.substr(F.lit(1), slash - 1), F.lit("/"), d.substr(slash + 1, F.lit(2))
    )
    without_slash = F.concat(F.lit("/"), d.substr(F.lit(1), F.lit(2)))
    return F.when(slash > 0, with_slash).otherwise(without_slash)


def trim_sku(prdno: Column | str) -> Column:
    """A product code without outer spaces; leading zeros and inner text are kept."""
    return F.trim(col_of(prdno))


def sku_number(prdno: Column | str) -> Column:
    """The integer a product code stands for, or null.

    Outer spaces are ignored; the rest must be decimal digits only (leading zeros
    allowed). Letters, signs, slashes, line breaks or an empty code give null, as does a
    number too large for a 64-bit integer.
    """
    return sku_digits(prdno).try_cast("bigint")


def sku_digits(prdno: Column | str) -> Column:
    """A product code of digits only, of any length, without outer spaces and leading zeros; else null."""
    t = F.trim(col_of(prdno))
    return F.when(t.rlike(r"\A[0-9]+\z"), F.regexp_replace(t, "^0+(?=[0-9])", ""))


def digits_only(text: Column | str) -> Column:
    """Keep only the digits 0-9, dropping dots, dashes, slashes and spaces."""
    return F.regexp_replace(col_of(text), "[^0-9]", "")
