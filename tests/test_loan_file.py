"""Loan exports: arrays split among tasks, and bad objects set aside. All rows are made up for the test."""

import json
import random

import pytest

from folhacheck.sources import json_array
from folhacheck.sources.loan_file import load_loan_file, read_loan_file

GOOD = {"Id": 1, "Year": 2025, "Month": 1, "Matricula": "M{1", "Cpf": "1", "ValorParcela": "10.50", "NomeTrabalhador": 'A "}" \\', "DataCadastro": "2025-01-02T03:04:05.678901"}


@pytest.fixture
def small_splits(spark):
    """Files are cut every 300 bytes, as large ones are every 128 MB."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k, v in zip(kept, ("300", "300")):
        spark.conf.set(k, v)
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def value(rng, depth=0):
    kind = rng.choice("snol" if depth < 3 else "sn")
    if kind == "s":
        return "".join(rng.choices('ab{}[]",\\ \né', k=rng.randint(0, 12)))
    if kind == "n":
        return rng.choice([None, 1, 2.5, True])
    if kind == "o":
        return {f"k{i}": value(rng, depth + 1) for i in range(rng.randint(0, 3))}
    return [value(rng, depth + 1) for _ in range(rng.randint(0, 3))]


@pytest.mark.parametrize("indent", [None, 2])
def test_split_arrays_give_the_same_objects(spark, small_splits, tmp_path, indent):
    rng = random.Random(6)
    files = [[{"id": i, "x": value(rng), "y": value(rng)} for i in range(n)] for n in (60, 1, 0)] + [[{}, {"a": {}}]]
    for i, objects in enumerate(files):
        (tmp_path / f"{i}.json").write_text(json.dumps(objects, indent=indent, ensure_ascii=bool(i % 2)), encoding="utf-8")
    assert spark.read.option("lineSep", "}").text(str(tmp_path)).rdd.getNumPartitions() > 10
    rows = json_array.array_objects(spark, str(tmp_path)).collect()
    assert all(r.whole for r in rows)
    assert sorted(json.dumps(json.loads(r.text)) for r in rows) == sorted(json.dumps(o) for objects in files for o in objects)


def test_other_layouts_and_torn_files(spark, small_splits, tmp_path, monkeypatch):
    def read(text):
        (tmp_path / "f.json").write_text(text, encoding="utf-8")
        spark.catalog.refreshByPath(str(tmp_path))
        return sorted((r.text, r.whole) for r in json_array.array_objects(spark, f"{tmp_path}/f.json").collect())

    assert read('{"a": 1}') == [('{"a": 1}', True)]
    assert read('{"a": 1}\n{"a": {"b": 2}}\n') == [('{"a": 1}', True), ('{"a": {"b": 2}}', True)]
    assert read('[{"a": 1}, {"a": 2') == [('{"a": 1}', True), ('{"a": 2', False)]
    assert read('[{"a": 1}, {"a": {"b": 2}, "c') == [('"c', False), ('{"a": 1}', True), ('{"a": {"b": 2}', False)]
    assert read("") == read("[ ]\n") == []
    monkeypatch.setattr(json_array, "MOST_PIECES", 2)
    assert read('[{"a": [{}, {}]}, {"b": {}}]') == [("]}", False), ('{"a": [{}', False), ('{"b": {}}', True), ("{}", False)]


def test_bad_objects_are_set_aside_with_their_text(spark, small_splits, tmp_path):
    bad = {"missing Id": {**GOOD, "Id": None}, "bad ValorParcela": {**GOOD, "ValorParcela": "ten"}, "missing Cpf": {**GOOD, "Cpf": " "}}
    text = json.dumps([GOOD, *bad.values(), {**GOOD, "Id": 2, "Other": {"x": 1}}])
    (tmp_path / "in.json").write_text(text[:-1] + ', {"Id": 3, oops}, {"Id": 4', encoding="utf-8")
    loaded, aside = read_loan_file(spark, f"{tmp_path}/in.json")
    got = {r.Id: r for r in loaded.collect()}
    assert set(got) == {1, 2} and got[1].NomeTrabalhador == GOOD["NomeTrabalhador"] and str(got[1].ValorParcela) == "10.50"
    assert got[1].DataCadastro.microsecond == 678901
    reasons = {r.Reason: r.Text for r in aside.collect() if r.Reason != "malformed object"}
    assert {k: json.loads(v) for k, v in reasons.items()} == bad
    assert sorted(r.Text for r in aside.collect() if r.Reason == "malformed object") == ['{"Id": 3, oops}', '{"Id": 4']

    tables = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    for _ in range(2):  # loading again replaces the batch
        assert load_loan_file(spark, f"{tmp_path}/in.json", *tables).count() == 2
    assert spark.read.parquet(tables[0]).count() == 2 and spark.read.parquet(tables[1]).count() == 5
