"""End-to-end tests for the CLI commands, from argument parsing to exit status."""

import pytest
import yaml

from standin import FolderDatabase
from standin.cli import main
from standin.sources.jdbc import create_embedded_database
from tests.schemas import make_catalog
from tests.support import rows_of


def run(command):
    return main(command.split())


def test_auto_top_up_deliver_and_import_csv_commands(spark, tmp_path, capsys):
    catalog_path = tmp_path / "catalog.yaml"
    delivery_dir = tmp_path / "delivery"
    catalog_path.write_text(
        yaml.safe_dump(
            make_catalog(shop={}, sale={"up": "shop"}).to_document(), sort_keys=False
        )
    )
    delivery_dir.mkdir()
    (delivery_dir / "sale.csv").write_text("id,up\n1,1\n50,3\n50,2\n51,404\n")
    (tmp_path / "shops.csv").write_text("id\n70\n71\n")

    common_args = f"{catalog_path} --target {tmp_path}/target"
    assert run(f"auto {common_args} --root-rows 2 --workspace {tmp_path}/work") == 0
    assert (
        run(
            f"top-up {common_args} --settings {tmp_path}/work/settings.yaml --rows sale=4 shop=1"
        )
        == 0
    )
    quarantine_args = f"--quarantine {tmp_path}/refused --precedence sale.up"
    assert (
        run(
            f"deliver {common_args} --delivery {delivery_dir} --name monday {quarantine_args}"
        )
        == 0
    )
    assert capsys.readouterr().out.endswith("shop\t1\nsale\t4\nsale\t1\n")
    assert (
        run(
            f"import-csv {common_args} --file {tmp_path}/shops.csv --table shop --pieces {tmp_path}/pieces"
        )
        == 0
    )

    shops, sales = map(
        rows_of,
        FolderDatabase(spark, tmp_path / "target").read(["shop", "sale"]).values(),
    )
    assert shops == [(1,), (2,), (3,), (70,), (71,)] and (len(sales), sales[-1]) == (
        15,
        (50, 2),
    )
    quarantined_rows = rows_of(
        FolderDatabase(spark, tmp_path / "refused").table("sale").read()
    )
    assert quarantined_rows == [
        (1, 1, "stored_key"),
        (50, 3, "repeated_key"),
        (51, 404, "orphan"),
    ]


def test_learn_profiles_database_and_refresh_builds_synthetic_copy(spark, tmp_path):
    source_db = create_embedded_database(spark)
    source_db.execute("CREATE TABLE t (id INT PRIMARY KEY, a VARCHAR(9), b VARCHAR(9))")
    source_db.execute("INSERT INTO t VALUES (7, 'x', 'y')")
    source_args = f"{source_db.url} --profile {tmp_path}/profile"
    assert run(f"learn {source_args} --exclude T.B") == 0
    assert (
        run(
            f"refresh {source_args} --workspace {tmp_path}/work --target {tmp_path}/twin"
        )
        == 0
    )
    [(key, profiled_value, excluded_value)] = rows_of(
        FolderDatabase(spark, tmp_path / "twin").table("T").read()
    )
    assert (key, profiled_value) == (1, "x") and excluded_value != "y"


def test_preflight_fails_on_dirty_extracts(spark, data_dir, capsys):
    assert run(f"preflight {data_dir} --schema bank") == 1
    assert "duplicate_key" in capsys.readouterr().out


def test_dry_run_uses_domain_values_from_extracts(spark, data_root, tmp_path):
    options = f"--domain retail_bank --auto-size --dry-run --format parquet --target {tmp_path}/target"
    assert (
        run(
            f"generate {data_root}/sf0.001 --schema bank --workspace {tmp_path} {options}"
        )
        == 0
    )
    genders_df = (
        FolderDatabase(spark, tmp_path / "files")
        .table("bank_customer")
        .read()
        .select("gender")
        .dropna()
    )
    assert (
        set(rows_of(genders_df)) == {("F",), ("M",), ("X",)}
        and not (tmp_path / "target").exists()
    )


def test_missing_settings_file_raises_error(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(f"preflight {data_dir} --schema bank --settings {tmp_path}/absent.yaml")
