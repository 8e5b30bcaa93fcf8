"""tallyhouse: a PySpark library that loads and reconciles an accounting firm's warehouse.

Three jobs feed the warehouse:

* ``ledger`` - a condominium register and daily revenue/expense replies of a REST API become a
  condominium dimension, an expense-account dimension and a rolling-window revenue/expense fact.
* ``clients`` - snapshots of the firm's client views become eight client, regime, attribute,
  department and service dimensions.
* ``payroll`` - stamped snapshots of the payroll system become eight dimensions and a monthly
  billing fact (billable payslips per client contract), which is then reconciled against the
  contracts of a billing API, with one outcome per fact row.

Every transform is a plain function from DataFrames to a DataFrame. Load strategies live in
``tallyhouse.operators.loads``; Parquet folders, JDBC readers and targets and REST fetches in
``tallyhouse.sources``; the structured-streaming reply reader in ``tallyhouse.streaming``; and
ready-made runs of each job over a folder of source tables in ``tallyhouse.runs``.
"""

__all__ = ["session"]
