"""Protein-change names: short form (``N501Y``) to HGVS protein notation
(``p.Asn501Tyr``), codon numbers, and comma-separated request lists."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 20 standard amino acids: one-letter code and three-letter symbol.
AMINO_ACIDS = {
    "A": "Ala", "R": "Arg", "N": "Asn", "D": "Asp", "C": "Cys",
    "Q": "Gln", "E": "Glu", "G": "Gly", "H": "His", "I": "Ile",
    "L": "Leu", "K": "Lys", "M": "Met", "F": "Phe", "P": "Pro",
    "S": "Ser", "T": "Thr", "W": "Trp", "Y": "Tyr", "V": "Val",
}

# Searched when a request names no mutation to include.
DEFAULT_INCLUDED = ("p.Asp80Ala", "p.Asp215Gly", "p.Lys417Asn", "p.Glu484Lys",
                    "p.Asn501Tyr", "p.Asp614Gly", "p.Ala701Val")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _aa_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(AMINO_ACIDS.items())])


def _three_letter(ch: Column) -> Column:
    # An unknown letter passes through unchanged.
    return F.coalesce(F.element_at(_aa_map(), ch), ch)


def to_hgvs_p(short: str | Column) -> Column:
    """``A63T`` gives ``p.Ala63Thr``: the first and last characters are
    converted by position, the middle is kept; ``n501y`` gives ``p.n501y``."""
    s = _col(short)
    n = F.length(s)
    first = F.substring(s, 1, 1)
    last = F.substring(s, -1, 1)
    middle = F.when(n > 2, F.substring(s, F.lit(2), n - 2)).otherwise(F.lit(""))
    return F.when(s.isNotNull(),
                  F.concat(F.lit("p."), _three_letter(first), middle, _three_letter(last)))


def codon_of(hgvs_p: str | Column) -> Column:
    """Codon number of a protein change: its digits (``p.Asn501Tyr`` gives 501)."""
    return F.regexp_extract(_col(hgvs_p), r"([0-9]+)", 1).try_cast("int")


def split_list(text: str | Column) -> Column:
    """Comma-separated request list to an array of distinct pieces, each
    stripped of spaces; empty pieces are dropped."""
    pieces = F.transform(F.split(F.coalesce(_col(text), F.lit("")), ","),
                         lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))


def convert_single_aa_sql() -> str:
    """SQL body of the ``convert_single_aa`` function registered for ad-hoc SQL;
    the same rule as :func:`to_hgvs_p`."""
    pairs = ", ".join(f"'{k}', '{v}'" for k, v in AMINO_ACIDS.items())
    m = f"map({pairs})"
    return (
        "CASE WHEN x IS NULL THEN NULL ELSE concat('p.', "
        f"coalesce(element_at({m}, substring(x, 1, 1)), substring(x, 1, 1)), "
        "CASE WHEN length(x) > 2 THEN substring(x, 2, length(x) - 2) ELSE '' END, "
        f"coalesce(element_at({m}, substring(x, -1, 1)), substring(x, -1, 1))) END"
    )
