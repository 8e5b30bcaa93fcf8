"""Client dimensions on hand-built rows: numbered labels, 0/1 flags and department numbering."""

from __future__ import annotations

from tallyhouse.plans import clients


def test_numbered_labels(spark):
    rows = spark.createDataFrame([(1, 10, "3. Fiscal", "a"), (1, 11, "10.Folha v1.2", "b"),
                                  (2, 12, "7", "c"), (2, 12, "7", "c"), (3, 13, None, "d")],
                                 "idempresa long, idcaracteristica int, "
                                 "grupocaracteristica string, caracteristica string")
    groups = sorted(((r["id"] if r["id"] is not None else -1), r["id_empresa"], r["descricao"])
                    for r in clients.dim_attribute_group(rows).collect())
    assert groups == [(-1, 3, None), (3, 1, "Fiscal"), (7, 2, "7"), (10, 1, "Folha v1.2")]
    bridge = clients.bridge_client_attribute(rows).collect()
    assert len(bridge) == 5


def test_flags(spark):
    rows = spark.createDataFrame([(1, 5, True, None, "s"), (1, 6, False, 10, "s"),
                                  (1, 7, None, None, "s")],
                                 "idempresa long, idservico int, ativo boolean, "
                                 "vencimento_alternativo int, servico string")
    got = sorted((r["id_servico"], r["ativo"]) for r in
                 clients.bridge_client_service(rows).collect())
    assert got == [(5, 1), (6, 0), (7, 0)]


def test_departments_numbered_in_byte_order_null_last(spark):
    rows = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "b"), (5, "B")],
                                 "idempresa long, departamento string")
    got = [(r["id"], r["descricao"]) for r in
           clients.dim_department(rows).orderBy("id").collect()]
    assert got == [(1, "B"), (2, "a"), (3, "b"), (4, None)]


def test_one_id_with_two_descriptions_gives_two_rows(spark):
    rows = spark.createDataFrame([(1, 9, True, None, "Folha"), (2, 9, True, None, "folha"),
                                  (3, 9, True, None, "Folha")],
                                 "idempresa long, idservico int, ativo boolean, "
                                 "vencimento_alternativo int, servico string")
    assert sorted(r["descricao"] for r in clients.dim_service(rows).collect()) == ["Folha", "folha"]


def test_rerun_gives_the_same_tables(spark, sf001, tmp_path):
    from tallyhouse.runs.clients import clients_load

    root = str(tmp_path / "clients")
    first = sorted(map(tuple, clients_load(spark, sf001, root).collect()), key=str)
    names = ["dim_tax_regime", "dim_department", "dim_service", "bridge_client_attribute"]
    before = {n: sorted(map(tuple, spark.read.parquet(f"{root}/dimensions/{n}").collect()), key=str)
              for n in names}
    second = sorted(map(tuple, clients_load(spark, sf001, root).collect()), key=str)
    after = {n: sorted(map(tuple, spark.read.parquet(f"{root}/dimensions/{n}").collect()), key=str)
             for n in names}
    assert first == second and before == after
    staged = spark.read.parquet(f"{root}/staging/firm_clients")
    source = spark.read.parquet(f"{sf001}/firm_clients.parquet")
    assert staged.schema == source.schema and staged.count() == source.count()


def test_departments_in_a_locale_order(spark):
    rows = spark.createDataFrame([(1, "b"), (2, "Á"), (3, "a"), (4, "B"), (5, None)],
                                 "idempresa long, departamento string")
    got = [r["descricao"] for r in
           clients.dim_department(rows, collation="pt").orderBy("id").collect()]
    assert got[:2] == ["a", "Á"] and got[-1] is None and len(got) == 5
