"""Free-text extraction from payroll segment notes.

A segment note normally reads ``Contrato:<number>,CNPJ:<tax id>``. The billing rules take the
contract as the ``(position of the first comma) - 10`` characters starting 9 characters after
``Contrato:``, and the tax id as everything from 5 characters after ``CNPJ:``. The arithmetic is
kept exactly, even where it gives odd results for unusual notes, because billed units are keyed
by it. Positions are 1-based character positions; a missing substring has position 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTRACT_MARK = "Contrato:"
TAX_ID_MARK = "CNPJ:"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def note_contract(note) -> Column:
    """Contract number from a note; NULL for a NULL note or when the length would be negative."""
    note = _col(note)
    start = F.instr(note, CONTRACT_MARK) + F.lit(len(CONTRACT_MARK))
    length = F.instr(note, ",") - F.lit(10)
    return F.when(length >= 0, note.substr(start, length))


def note_cnpj(note) -> Column:
    """Tax id from a note: the rest of the text after ``CNPJ:`` (from character 5 without it)."""
    note = _col(note)
    return F.substr(note, F.instr(note, TAX_ID_MARK) + F.lit(len(TAX_ID_MARK)))


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces only; tabs and other whitespace are kept."""
    return F.trim(_col(c))
