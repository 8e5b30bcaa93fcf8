"""Column expressions used by the table builds. All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python evaluation."""

from tallyhouse.functions.codes import (account_level, account_levels, boolean_flag,
                                        document_number, numbered_label_id,
                                        numbered_label_text, payment_key)
from tallyhouse.functions.dates import (calendar_days, fetch_window_start, previous_month,
                                        request_date_text, rolling_window_start)
from tallyhouse.functions.text import note_cnpj, note_contract, trim_spaces

__all__ = [
    "account_level", "account_levels", "boolean_flag", "document_number", "numbered_label_id",
    "numbered_label_text", "payment_key", "calendar_days", "fetch_window_start", "previous_month",
    "request_date_text", "rolling_window_start", "note_cnpj", "note_contract", "trim_spaces",
]
