"""Tests for parsing raw registry downloads, reporting registry changes and enriching the ledger."""

from quarterbook.operators.enrichment import enrich
from quarterbook.plans import registry, validation, warehouse
from quarterbook.sources.tables import read_table
from tests import brute_force
from tests.brute_force import stripped
from tests.helpers import (
    assert_same_rows,
    csv_rows,
    read_reported_counts,
    read_table_rows,
    read_table_tuples,
    write_tables,
)
from tests.odd_tables import REGISTRY_FILES


def group_by_key(rows) -> dict[str, list[tuple]]:
    groups = {}
    for key, *values in rows:
        if key is not None:
            groups.setdefault(key, []).append(tuple(values))
    return groups


def get_latest_registrations_by_key(data_dir) -> dict[str, list[tuple]]:
    return group_by_key(
        row[3:] for row in brute_force.registrations(data_dir, newest_only=True)
    )


def test_read_registry_files(spark, data_dir):
    assert_same_rows(
        registry.read_registry_files(spark, data_dir),
        brute_force.registrations(data_dir),
    )


def test_reports_files_with_missing_columns(spark, odd_dir, tmp_path):
    registry.read_registry_files(spark, odd_dir, tmp_path)
    assert_same_rows(
        csv_rows(tmp_path / "reports/skipped_registry_files"),
        [
            ("5", "2026-03-09", "Razao_Social Modalidade UF"),
            ("7", "2026-03-09", "REGISTRO_OPERADORA CNPJ Razao_Social Modalidade UF"),
        ],
    )


def test_registry_encoding_is_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, registry_files=[file for file in REGISTRY_FILES if file[0] == 6]
    )
    names_df = registry.read_registry_files(
        spark, data_dir, registry_encoding="UTF-8"
    ).select("legal_name")
    assert_same_rows(names_df, [("Saúde em UTF-8",), ("Vazia",)])


def test_skips_non_utf8_files_when_encoding_is_utf8(spark, odd_dir, tmp_path):
    parsed_ids = {
        row.file_id
        for row in registry.read_registry_files(
            spark, odd_dir, tmp_path, "UTF-8"
        ).collect()
    }
    skipped_ids = {
        int(row["file_id"])
        for row in csv_rows(tmp_path / "reports/skipped_registry_files")
    }
    assert (parsed_ids, skipped_ids) == ({1, 3, 4, 6}, {2, 5, 7})


def test_load_registry_by_position(spark, data_dir, tmp_path):
    expected = [
        tuple(brute_force.field(record, position) for position in (1, 2, 3, 4, 5, 11))
        for file in brute_force.registry_files(data_dir, newest_only=True)
        for record in brute_force.records(file["file_bytes"].decode("latin-1"))[1:]
    ]
    for _ in range(2):
        assert_same_rows(
            warehouse.load_registry_by_position(spark, data_dir, tmp_path), expected
        )
    assert_same_rows(spark.sql("SELECT * FROM quarterbook.registrations"), expected)


def test_registry_change_report(spark, data_dir):
    detail_columns = ("tax_id", "legal_name", "modality", "state_code")
    before = group_by_key(
        (
            stripped(row["reg_id"] or None),
            *(row[column] or None for column in detail_columns),
        )
        for row in read_table_rows(data_dir, "registry")
    )
    after = get_latest_registrations_by_key(data_dir)
    expected = []
    for key in before.keys() | after.keys():
        old, new = before.get(key, []), after.get(key, [])
        if set(old) != set(new):
            expected.append(
                (
                    key,
                    "changed" if old and new else "added" if new else "removed",
                    len(old),
                    len(new),
                )
            )
    assert_same_rows(registry.registry_change_report(spark, data_dir), expected)


def test_enrich_ledger(spark, data_dir, tmp_path):
    companies = get_latest_registrations_by_key(data_dir)
    expected = []
    for key, *line in read_table_tuples(data_dir, "ledger_lines"):
        matches = companies.get(stripped(key), [(None,) * 4])
        expected.extend(
            (stripped(key), *line, *match, match[0] is None, len(matches) > 1)
            for match in matches
        )

    assert_same_rows(validation.enrich_ledger(spark, data_dir, tmp_path), expected)
    counts = read_reported_counts(tmp_path)
    assert counts["lines"] == len(expected) == len(csv_rows(tmp_path / "enriched"))
    assert counts["unregistered"] == sum(row[-2] for row in expected)
    assert counts["duplicate_key"] == sum(row[-1] for row in expected)


def test_enrich_keeps_both_columns_on_name_collision(spark, odd_dir):
    ledger_df = spark.createDataFrame(
        [("011", "XX")], "reg_id string, state_code string"
    )
    enriched_df = enrich(ledger_df, read_table(spark, odd_dir, "registry"))
    assert_same_rows(
        enriched_df.select("legal_name", "state_code", "state_code_cad"),
        [("Uma Linha", "XX", "AC")],
    )
